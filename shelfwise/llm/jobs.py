"""Jobs that run the corpus operators on a data directory and return one report row per input row.

The directory contains ``documents.parquet``, ``embeddings.parquet`` or ``pages.parquet``.
Vocabularies are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    byte_bpe,
    embedding_dedup,
    mixing,
    quality,
    secret_scan,
    token_files,
    warc,
)
from shelfwise.llm.columns import text_or_empty
from shelfwise.llm.inputs import (
    BYTE_BPE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    read_input,
    resolve_vocabulary_path,
)
from shelfwise.llm.license_scan import scan_licenses
from shelfwise.llm.near_dedup import cluster_near_duplicates
from shelfwise.llm.sharding import shuffle_into_shards

END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
RECORD_OVERHEAD_BYTES = 16


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE and return checksums of both results."""
    ranks_path = resolve_vocabulary_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    return byte_bpe.round_trip(
        read_input(spark, data_dir, "documents"), ranks_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values.

    ``spans`` lists every match as ``kind:start:end``. ``base_sha256`` is the checksum of that list
    restricted to the pattern-based kinds.
    """

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then read back each document's location and checksum."""
    docs = read_input(spark, data_dir, "documents")
    tokenizer_path = resolve_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    written_files = token_files.write_token_files(
        docs, tokenizer_path, END_ID, output_dir, wordwise=True
    )
    return token_files.read_token_files(written_files, with_ids=False)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses. The ``base`` columns cover fixed phrases only."""
    phrase_labels = F.sort_array(F.array_distinct("phrases.label"))
    return scan_licenses(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        F.array_join(phrase_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Shuffle the documents into shards of equal row count and report each one's shard and slot."""
    text_bytes = text_or_empty().cast("binary")
    return shuffle_into_shards(
        read_input(spark, data_dir, "documents"), n_shards
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition and boilerplate metrics and whether it is kept."""
    return quality.assess_quality(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *quality.STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_share",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the sources 5, 2 and 1 round-robin and report the words sampled from each document."""
    docs = read_input(spark, data_dir, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of at least 0.98."""
    return embedding_dedup.find_embedding_duplicates(
        read_input(spark, data_dir, "embeddings")
    )


def warc_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and report each record."""
    written_files = warc.write_warc(read_input(spark, data_dir, "pages"), output_dir)
    return warc.read_warc(written_files, with_payloads=False).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a similarity of at least 0.8."""
    return cluster_near_duplicates(read_input(spark, data_dir, "documents")).drop(
        "n_rows"
    )
