"""Iteratively solve one side's vectors from ratings cached in blocks.

Each vector of the fixed side is shuffled once to every block that holds its ratings. The Gram
matrix behind an id's normal equations also gives its contribution to the loss, so fit metrics
need no extra pass over the data.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.arrays import solve_ridge, to_list_array, to_matrix
from shelfwise.operators.rating_blocks import block_of, plan_blocks
from shelfwise.operators.sides import PAIR_KEY, Side, union_all
from shelfwise.operators.tiles import cached_tiles, cogroup_tiles
from shelfwise.sources.scratch import materialize

_RATINGS_PER_STEP = 8_192


@dataclass(frozen=True)
class Refitter:
    """Ratings partitioned into blocks by one side's id.

    The ratings of hot keys (``heavy``) are distributed across all blocks to avoid skew.
    """

    side: Side
    blocks: DataFrame
    n_blocks: int
    heavy: list
    partners: DataFrame

    def solve(
        self, fixed_vectors: DataFrame, penalty: float, old: DataFrame | None = None
    ) -> DataFrame:
        """Return each id's ``n_ratings`` and loss-minimising ``features`` given ``fixed_vectors``.

        ``error`` is the id's sum of squared errors, and ``loss`` adds the regularisation penalty.
        ``old_error`` and ``old_loss`` are the same metrics for its vector in ``old``, or for a
        zero vector if ``old`` is not given.
        """
        side, hot_keys = self.side, self.heavy
        vector_sources = [(fixed_vectors, self.partners, side.other.key)]
        if old is not None:
            vector_sources.append(
                (old, _collect_tiles_by_key(self.blocks, side.key), side.key)
            )
        vectors = union_all(
            df.join(tiles, key).select(
                F.explode("tiles").alias("tile"), key, "features"
            )
            for df, tiles, key in vector_sources
        )

        def solve_block(ratings: pa.Table, block_vectors: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _solve_block(ratings, block_vectors, side, hot_keys, penalty)
            )

        def merge_partials(partials: pa.Table) -> pa.Table:
            gram = to_matrix(partials["products"]).sum(axis=0)
            dim = int(np.sqrt(len(gram)))
            n_ratings, *old_metrics = (
                partials[name].to_numpy().sum(keepdims=True)
                for name in ("n_ratings", "old_error", "old_loss")
            )
            ids = partials.select([side.key])[:1]
            return _build_solution_table(
                ids, n_ratings, gram.reshape(1, dim, dim), penalty, old_metrics, False
            )

        schema = (
            f"{side.key} {dict(self.blocks.dtypes)[side.key]}, n_ratings bigint, "
            "features array<double>, error double, loss double, old_error double, old_loss double, "
            "products array<double>"
        )
        solutions = materialize(
            cogroup_tiles(self.blocks, vectors, self.n_blocks, solve_block, schema)
        )
        if not hot_keys:
            return solutions
        is_partial = F.size("products") > 0
        merged = (
            solutions.filter(is_partial)
            .groupBy(side.key)
            .applyInArrow(merge_partials, schema)
        )
        return solutions.filter(~is_partial).union(materialize(merged))


@contextmanager
def refitter(pairs: DataFrame, side: Side) -> Iterator[Refitter]:
    """Partition materialized pairs for solving one side, and cache them until the context exits."""
    n_blocks, hot_keys = plan_blocks(pairs, side.key)
    tile = F.when(F.col(side.key).isin(hot_keys), block_of(side.other.key, n_blocks))
    tile = tile.otherwise(block_of(side.key, n_blocks)).alias("tile")
    with cached_tiles(pairs.select(tile, *PAIR_KEY, "rating"), n_blocks) as blocks:
        tiles_by_other_key = materialize(_collect_tiles_by_key(blocks, side.other.key))
        yield Refitter(side, blocks, n_blocks, hot_keys, tiles_by_other_key)


def _collect_tiles_by_key(blocks: DataFrame, key: str) -> DataFrame:
    return blocks.groupBy(key).agg(F.collect_set("tile").alias("tiles"))


def _solve_block(
    ratings: pa.Table,
    block_vectors: pa.Table,
    side: Side,
    hot_keys: list,
    penalty: float,
) -> Iterator[pa.Table]:
    """Solve the vectors for a block's ids, batching ids that have the same rating count."""
    key = side.key
    other_key = side.other.key
    vectors = to_matrix(block_vectors["features"])
    encoded_ids = ratings[key].combine_chunks().dictionary_encode()
    ids = encoded_ids.dictionary
    id_codes = encoded_ids.indices.to_numpy()
    order = np.argsort(id_codes, kind="stable")
    counts = np.bincount(id_codes)
    starts = np.cumsum(counts) - counts
    fixed_indices = pc.index_in(ratings[other_key], block_vectors[other_key]).to_numpy()
    rating_values = ratings["rating"].to_numpy()
    old_indices = (
        pc.index_in(ids, block_vectors[key]).to_numpy()
        if key in block_vectors.column_names
        else None
    )
    group_keys = 2 * counts + pc.is_in(ids, pa.array(hot_keys, ids.type)).to_numpy(
        zero_copy_only=False
    )

    group_order = np.argsort(group_keys)
    for group in np.split(
        group_order, np.flatnonzero(np.diff(group_keys[group_order])) + 1
    ):
        n_ratings, is_partial = divmod(group_keys[group[0]], 2)
        batch_size = max(1, _RATINGS_PER_STEP // n_ratings)
        for batch in np.split(group, range(batch_size, len(group), batch_size)):
            row_indices = order[starts[batch, None] + np.arange(n_ratings)]
            augmented = np.concatenate(
                [
                    vectors[fixed_indices[row_indices]],
                    rating_values[row_indices][:, :, None],
                ],
                axis=2,
            )
            gram = augmented.transpose(0, 2, 1) @ augmented
            old_vectors = (
                np.zeros((len(batch), vectors.shape[1]))
                if old_indices is None
                else vectors[old_indices[batch]]
            )
            old_metrics = _compute_fit_metrics(
                gram, old_vectors, counts[batch], penalty
            )
            batch_ids = pa.table({key: ids.take(batch)})
            yield _build_solution_table(
                batch_ids, counts[batch], gram, penalty, old_metrics, is_partial
            )


def _build_solution_table(
    ids: pa.Table,
    n_ratings: np.ndarray,
    gram: np.ndarray,
    penalty: float,
    old_metrics: list,
    is_partial: bool,
) -> pa.Table:
    """Solve each id and build its output row.

    Partial results, for ids that span blocks, keep their Gram matrix in ``products`` for merging.
    """
    vectors = solve_ridge(gram[:, :-1], penalty * n_ratings)
    partial_gram = gram.reshape(len(n_ratings), -1)[:, : None if is_partial else 0]
    columns = [
        n_ratings,
        to_list_array(vectors),
        *_compute_fit_metrics(gram, vectors, n_ratings, penalty),
        *old_metrics,
        to_list_array(partial_gram),
    ]
    names = [
        "n_ratings",
        "features",
        "error",
        "loss",
        "old_error",
        "old_loss",
        "products",
    ]
    return pa.table([*ids.columns, *columns], names=[*ids.column_names, *names])


def _compute_fit_metrics(
    gram: np.ndarray, vectors: np.ndarray, n_ratings: np.ndarray, penalty: float
) -> list:
    """Compute squared errors and losses from the Gram matrices of (fixed vector, rating) rows."""
    weights = np.column_stack([vectors, np.full(len(vectors), -1.0)])
    error = ((gram @ weights[:, :, None])[:, :, 0] * weights).sum(axis=1).clip(min=0)
    squared_norms = np.trace(
        gram[:, :-1, :-1], axis1=1, axis2=2
    ) + n_ratings * np.square(vectors).sum(axis=1)
    return [error, error + penalty * squared_norms]
