"""Equi-joins that keep partitions balanced when the join key is skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast threshold for narrow tables (an id and one or two numbers) with a known row count.
BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 500_000

_SLICES_PER_TASK = 10


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, on, how)`` so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator reuses the join's partitioning. The most common join here, ratings against
    an aggregate on the same key, meets neither condition. Adding the key's hash to the join keys
    matches the same rows but forces dedicated shuffles for the join. A side that turns out to be
    small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"The join key {key} must have the same type on both sides")
    left, right = (df.withColumn("key_hash", F.hash(*keys)) for df in (left, right))
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def counted_join(
    left: DataFrame,
    right: DataFrame,
    right_rows: int,
    on: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow table with a known row count: broadcast if small, else use :func:`skew_join`.

    AQE makes the same choice only after shuffling ``left``, a cost that a loop would pay on every
    iteration.
    """
    if right_rows <= BROADCAST_ROWS:
        return left.join(F.broadcast(right), on, how)
    return skew_join(left, right, on, how)


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count that uses all cores and averages at most ``ROWS_PER_TASK`` rows each."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))


def balanced_join(
    left: DataFrame, right: DataFrame, on: str, salt_col: str, n_tasks: int
) -> DataFrame:
    """Run a salted inner join that spreads ``left``, which should be materialized, across tasks.

    AQE splits a hot key only at hundreds of compressed megabytes, which for narrow rows means
    gigabytes in memory. Here each hot key is salted with a hash of ``salt_col``, and its rows in
    ``right`` are replicated for every salt value, so tasks get roughly equal row counts.
    """
    n_slices = F.ceil(F.count("*") * _SLICES_PER_TASK / ROWS_PER_TASK).alias("n_slices")
    hot_keys = F.broadcast(left.groupBy(on).agg(n_slices).filter(F.col("n_slices") > 1))
    n_salts = F.coalesce("n_slices", F.lit(1))
    salts = (
        F.pmod(F.xxhash64(salt_col), n_salts),
        F.explode(F.sequence(F.lit(0), n_salts - 1)),
    )
    left, right = (
        df.join(hot_keys, on, "left")
        .select(*df.columns, salt.alias("slice"))
        .repartition(n_tasks, on, "slice")
        for df, salt in zip((left, right), salts)
    )
    return left.join(right, [on, "slice"]).drop("slice")
