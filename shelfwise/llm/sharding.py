"""Shuffle rows uniformly at random into evenly sized shards.

Rows are hash-partitioned into blocks, and each shard is divided into cells, one per task. An
allocation matrix, giving the number of rows each block sends to each cell, is sampled from the
hypergeometric distribution induced by a uniform permutation. Each block is then permuted, split
according to its matrix row and exchanged, and each cell is permuted again (Gustedt, "Efficient
sampling of random permutations", J. Discrete Algorithms, 2008).

Blocks depend on row hashes rather than the input file layout, so the result is deterministic across
clusters and retries. The full matrix is never materialized: each task samples only its own row.
"""

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.draws import DEFAULT_SEED
from shelfwise.llm.copies import number_duplicates

ROWS_PER_TASK = 100_000

_OPAQUE = re.compile("map<|variant")


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    identity: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (the position in the shard), both contiguous from 0.

    Shard sizes differ by at most one, with the larger shards first. Each output partition holds
    consecutive slots of a single shard in order, ready to be written.

    By default, a row's random key is a hash of all columns except maps and variants, so null and
    duplicate ids are distributed like any others. Passing unique ``identity`` columns instead saves
    one scan of the remaining columns. Exact duplicate rows are placed independently of each other;
    if they would skew a block, they are salted with a copy number and redistributed.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    n_rows = df.count()
    cells_per_shard = max(1, math.ceil(n_rows / n_shards / rows_per_task))
    n_tasks = n_shards * cells_per_shard
    cell_sizes = np.concatenate(
        [
            _even_split_sizes(size, cells_per_shard)
            for size in _even_split_sizes(n_rows, n_shards)
        ]
    )

    hashable_cols = [
        F.col("row")[name] for name, dtype in df.dtypes if not _OPAQUE.search(dtype)
    ]
    key_cols = [F.col("row")[name] for name in identity] if identity else hashable_cols
    random_key = F.xxhash64(F.lit(seed), F.lit("send"), *key_cols)
    keyed_df = df.select(F.struct("*").alias("row")).select(
        "row",
        # Break ties by content hash so the sort order is stable when a lost task is recomputed.
        F.struct(
            random_key.alias("seeded"), F.xxhash64(*hashable_cols).alias("content")
        ).alias("draw"),
    )
    blocks_df, block_sizes = _deal(keyed_df, n_tasks)
    if skewed_blocks := np.flatnonzero(block_sizes > 2 * rows_per_task).tolist():
        blocks_df, block_sizes = _deal(
            _redraw_hot_keys(blocks_df, F.col("block").isin(skewed_blocks)), n_tasks
        )

    @F.arrow_udf("int")
    def lookup_cell(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cells_by_block = {}
        for blocks, positions in batches:
            blocks = blocks.to_numpy()
            positions = positions.to_numpy()
            cells = np.empty(len(blocks), np.int32)
            for block_id in np.unique(blocks).tolist():
                if block_id not in cells_by_block:
                    cells_by_block[block_id] = _assign_cells(
                        block_id, block_sizes, cell_sizes, seed
                    )
                in_block = blocks == block_id
                cells[in_block] = cells_by_block[block_id][positions[in_block]]
            yield pa.array(cells)

    cells_df = _permute_within_partitions(blocks_df, "block", n_tasks).select(
        "row",
        lookup_cell("block", "place").alias("cell"),
        F.xxhash64(F.lit(seed), F.lit("receive"), "block", "place").alias("draw"),
    )
    shard = F.floor(F.col("cell") / cells_per_shard).cast("int")
    shard_size = _even_split_offset(
        F.lit(n_rows), n_shards, shard + 1
    ) - _even_split_offset(F.lit(n_rows), n_shards, shard)
    first_slot = _even_split_offset(
        shard_size, cells_per_shard, F.col("cell") % cells_per_shard
    )
    return _permute_within_partitions(cells_df, "cell", n_tasks).select(
        *(F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns),
        shard.alias("shard"),
        (first_slot + F.col("place")).alias("slot"),
    )


def sample_block_allocation(
    block: int, block_sizes: np.ndarray, cell_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that one block sends to each cell.

    Recursively bisects the range of blocks, splitting each cell's capacity between the two halves,
    until only ``block`` remains. Each split has its own seed, so tasks that sample it independently
    get the same result.
    """
    start = 0
    stop = len(block_sizes)
    capacities = cell_sizes
    while stop - start > 1:
        middle = (start + stop) // 2
        rng = np.random.default_rng([seed % 2**64, start, stop])
        left_counts = draw_hypergeometric(
            rng, capacities, int(block_sizes[start:middle].sum())
        )
        if block < middle:
            stop, capacities = middle, left_counts
        else:
            start = middle
            capacities = capacities - left_counts
    return capacities


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n: int
) -> np.ndarray:
    """Sample ``n`` items from ``population`` without replacement and return per-category counts.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This one selects each
    item independently, then subsamples if it selected too many or samples more if too few. Every
    item is equally likely to be selected, so the distribution is exact.
    """
    counts = np.zeros_like(population)
    while n:
        sampled = rng.binomial(population, n / population.sum())
        if sampled.sum() > n:
            population = sampled
        else:
            counts = counts + sampled
            population = population - sampled
            n = n - sampled.sum()
    return counts


def _deal(drawn: DataFrame, n_blocks: int) -> tuple[DataFrame, np.ndarray]:
    """Assign each row a ``block`` by hashing its ``draw``; return the rows and the block sizes."""
    block = F.pmod(F.xxhash64("draw.seeded"), F.lit(n_blocks)).cast("int")
    blocks_df = drawn.withColumn("block", block)
    block_sizes = np.zeros(n_blocks, np.int64)
    for block_id, size in blocks_df.groupBy("block").count().collect():
        block_sizes[block_id] = size
    return blocks_df, block_sizes


def _redraw_hot_keys(blocks_df: DataFrame, is_skewed: Column) -> DataFrame:
    """Salt the ``draw`` of rows matching ``is_skewed`` so that duplicates get distinct keys."""
    salted_key = (
        F.col("draw").withField("seeded", F.xxhash64("draw", "copy")).alias("draw")
    )
    salted_df = number_duplicates(blocks_df.filter(is_skewed)).select("row", salted_key)
    return blocks_df.filter(~is_skewed).select("row", "draw").union(salted_df)


def _assign_cells(
    block: int, block_sizes: np.ndarray, cell_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Map each position in a block to a cell by expanding and permuting the block's allocation."""
    counts = sample_block_allocation(block, block_sizes, cell_sizes, seed)
    rng = np.random.default_rng([seed % 2**64, block, block])
    return rng.permutation(np.arange(len(counts), dtype=np.int32).repeat(counts))


def _permute_within_partitions(
    df: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    """Repartition by ``partition_col`` and add ``place``, a 0-based row number in ``draw`` order."""
    position = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy("draw")) - 1
    )
    return df.repartitionById(n_partitions, partition_col).withColumn("place", position)


def _even_split_sizes(n: int, n_parts: int) -> np.ndarray:
    return n // n_parts + (np.arange(n_parts) < n % n_parts)


def _even_split_offset(n: Column, n_parts: int, part: Column) -> Column:
    """Return the start offset of ``part``: the sum of the preceding :func:`_even_split_sizes`."""
    return part * F.call_function("div", n, F.lit(n_parts)) + F.least(part, n % n_parts)
