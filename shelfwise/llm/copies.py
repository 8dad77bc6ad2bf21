"""Number exact duplicate rows so that a heavily skewed row can be split across partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import get_stable_parallelism
from shelfwise.sources.scratch import materialize

DUPLICATES_PER_CHUNK = 10_000

_ADDED_COLUMNS = ("copy", "n_copies")
_LOSSLESS_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def number_duplicates(
    df: DataFrame, chunk_size: int = DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Add a zero-based ``copy`` index and an ``n_copies`` count to each group of identical rows.

    A window would shuffle all duplicates of a row into one task. Instead, they are counted with
    partial aggregation and regenerated in small chunks that are distributed across partitions.
    The numbering is deterministic across task retries.
    """
    packed_df = df.select(F.struct("*").alias("whole"))
    # Unlike grouping on the columns directly, JSON supports variants and preserves signed zeros.
    counts_df = packed_df.groupBy(
        F.sha2(F.to_json("whole", _LOSSLESS_TIMESTAMP_FORMATS), 256)
    ).agg(F.first("whole").alias("whole"), F.count("*").alias("n_copies"))
    chunk_start = F.col("first")
    last_index = F.col("n_copies") - 1
    chunks_df = counts_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(last_index, chunk_start + chunk_size - 1))
    ).alias("copy")
    repartitioned_df = chunks_df.repartition(get_stable_parallelism(df.sparkSession))
    return materialize(repartitioned_df.select("whole", copy_index, "n_copies")).select(
        "whole.*", *_ADDED_COLUMNS
    )
