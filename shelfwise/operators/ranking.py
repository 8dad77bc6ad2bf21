"""Ranking and running totals that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfwise.sources.scratch import materialize

Columns = Sequence[Column | str]


def top_k(df: DataFrame, group: Sequence[str], order: Columns, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in each map task before the shuffle, so even a skewed group shuffles
    at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def number_rows(
    df: DataFrame, order: Columns, output_col: str, group: str | None = None
) -> DataFrame:
    """Add 0-based row numbers in a total order, restarting for each value of ``group``.

    Rows are range-partitioned, and each partition is offset by the row count of those before it.
    Only the counts per partition and group are collected to the driver, so ``group`` must be a
    low-cardinality column, such as the model name.
    """
    group_cols = [group] if group else []
    partitioned = _range_partition(df, [*group_cols, *order])
    partition_stats = partitioned.groupBy("range_no", *group_cols).agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    offsets, group_starts, n_preceding = {}, {}, 0
    for stats in sorted(partition_stats.collect(), key=lambda row: row["first"]):
        offsets.setdefault(stats["range_no"], n_preceding - stats["first"])
        group_starts.setdefault(stats[group] if group else None, n_preceding)
        n_preceding += stats["size"]

    group_start = F.lit(0)
    for value, start in list(group_starts.items())[1:]:
        group_start = F.when(F.col(group).eqNullSafe(value), start).otherwise(
            group_start
        )
    row_number = F.col("serial") + _lookup_by_partition(offsets, "bigint") - group_start
    return partitioned.select(*df.columns, row_number.alias(output_col))


def with_running_totals(df: DataFrame, order: Columns, *value_cols: str) -> DataFrame:
    """Add ``<column>_before`` for each integer column: its exact sum over all preceding rows."""
    decimal_type = "decimal(38,0)"
    partitioned = _range_partition(df, order)
    sums = {name: F.sum(F.col(name).cast(decimal_type)) for name in value_cols}
    partition_totals = partitioned.groupBy("range_no").agg(
        *(sums[name].alias(name) for name in value_cols)
    )
    partition_totals = sorted(partition_totals.collect())
    partition_window = Window.partitionBy("range_no").orderBy("serial")
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = (
        F.coalesce(sums[name].over(preceding_window), F.lit(0))
        + _lookup_by_partition(_partition_offsets(partition_totals, name), decimal_type)
        for name in value_cols
    )
    return partitioned.select(
        *df.columns,
        *(
            total.alias(f"{name}_before")
            for total, name in zip(running_totals, value_cols)
        ),
    )


def _range_partition(df: DataFrame, order: Columns) -> DataFrame:
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range bounds are sampled, so materialize to ensure both reads see the same partitioning.
    return materialize(
        partitioned.withColumns(
            {
                "range_no": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )


def _partition_offsets(
    partition_totals: Sequence[Row], value_col: str
) -> dict[int, int]:
    offsets = accumulate(
        (int(row[value_col] or 0) for row in partition_totals), initial=0
    )
    return {row["range_no"]: offset for row, offset in zip(partition_totals, offsets)}


def _lookup_by_partition(values: dict[int, int], data_type: str) -> Column:
    serialized = ",".join(
        str(values.get(partition_id, 0))
        for partition_id in range(max(values, default=0) + 1)
    )
    return F.split(F.lit(serialized), ",").cast(f"array<{data_type}>")[
        F.col("range_no")
    ]
