"""Round-robin partitioning of tiles, which are numbered units of work of equal cost."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TASKS_PER_CORE = 64


def repartition_by_tile(rows: DataFrame, n_tiles: int) -> DataFrame:
    """Repartition rows by their ``tile`` number, assigning tiles to tasks round-robin.

    Hash partitioning would put several expensive tiles into one task and leave others empty.
    Grouping the result by ``task`` and ``tile`` needs no further shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(1, min(n_tiles, _TASKS_PER_CORE * n_cores))
    with_task = rows.withColumn("task", (F.col("tile") % n_tasks).cast("int"))
    return with_task.repartitionById(n_tasks, "task")


def cogroup_tiles(
    partitioned_df: DataFrame,
    other_df: DataFrame,
    n_tiles: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by tile and apply ``func``. Only ``other_df`` is shuffled."""
    other_grouped = repartition_by_tile(other_df, n_tiles).groupBy("task", "tile")
    return (
        partitioned_df.groupBy("task", "tile")
        .cogroup(other_grouped)
        .applyInArrow(func, schema)
    )


@contextmanager
def cached_tiles(rows: DataFrame, n_tiles: int) -> Iterator[DataFrame]:
    """Repartition rows by tile and cache them for the duration of the ``with`` block."""
    partitioned_df = (
        repartition_by_tile(rows, n_tiles)
        .sortWithinPartitions("task", "tile")
        .persist()
    )
    try:
        # The planner only reuses a cache's partitioning and ordering once it is materialized.
        partitioned_df.count()
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


def tile_and_side(block: Column, other_block: Column) -> tuple[Column, Column]:
    """Return the ``tile`` number of an unordered pair of blocks and the first block's ``side``.

    ``side`` is -1 if ``block`` is the lower of the two, 1 if it is the higher, and 0 if equal.
    """
    max_block = F.greatest(block, other_block)
    tile = F.shiftright(max_block * (max_block + 1), 1) + F.least(block, other_block)
    return tile.alias("tile"), F.signum(block - other_block).cast("byte").alias("side")
