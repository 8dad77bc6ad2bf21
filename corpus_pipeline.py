"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns and keep ``n_chars`` equal to the text length.

Usage: ``spark-submit corpus_pipeline.py <data_dir> <output_dir>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, mixing
from shelfwise.llm.inputs import (
    BYTE_BPE_RANKS_FILE,
    read_input,
    resolve_vocabulary_path,
)
from shelfwise.llm.jobs import SOURCE_WEIGHTS
from shelfwise.llm.near_dedup import drop_near_duplicates
from shelfwise.llm.quality import filter_quality
from shelfwise.llm.secret_scan import mask_secrets
from shelfwise.session import build_session
from shelfwise.sources.scratch import scratch_scope
from shelfwise.sources.store import Store


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or over-stripped."""
    return _update_char_count(filter_quality(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and other high-entropy strings without dropping any documents."""
    return _update_char_count(mask_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; repeated documents share an id."""
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    plan_df = mixing.plan_mix(
        packed_df, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return mixing.explode_copies(plan_df).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and of the decoded bytes."""
    return byte_bpe.round_trip(
        docs, resolve_vocabulary_path(BYTE_BPE_RANKS_FILE)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written as a Parquet table named after its stage and read back for the next. The
    five tables are committed together as a new version of ``output_dir``.
    """
    docs = read_input(spark, sf_dir, "documents")
    with Store(spark, output_dir).new_version() as version:
        for name, stage in STAGES:
            with scratch_scope():
                docs = version.write(name, stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="where documents.parquet lies")
    parser.add_argument("output_dir", help="where to save the result of every stage")
    given = parser.parse_args()
    run(build_session("corpus pipeline"), given.data_dir, given.output_dir)
