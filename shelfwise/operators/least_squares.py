"""Refit the vectors of an existing ALS model, since MLlib does not support warm starts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.arrays import solve_ridge, to_list_array, to_matrix
from shelfwise.operators.factors import Factors
from shelfwise.operators.joins import skew_join
from shelfwise.operators.refits import refitter
from shelfwise.operators.sides import BOOK, SIDES, USER, Side, count_by, union_all
from shelfwise.operators.specs import ModelSpec
from shelfwise.sources.scratch import materialize

RATINGS_PER_SLICE = 100_000


def with_rating_counts(pairs: DataFrame, side: Side) -> DataFrame:
    """Add ``n_user`` or ``n_book``, the number of ratings for the row's user or book."""
    return skew_join(pairs, count_by(pairs, side.key, f"n_{side.kind}"), side.key)


def solve_vectors(
    pairs: DataFrame,
    side: Side,
    fixed_vectors: DataFrame,
    penalty: float,
    ratings_per_slice: int = RATINGS_PER_SLICE,
) -> DataFrame:
    """Solve one side's vectors by ridge regression, holding the other side's vectors fixed.

    Each vector minimises its sum of squared errors plus ``penalty`` times its rating count times
    its squared L2 norm. ``pairs`` must come from :func:`with_rating_counts`, and
    ``fixed_vectors`` must have a vector for every pair.

    Most ids are solved within a single task. Ids with more than ``ratings_per_slice`` ratings are
    salted across tasks and solved by summing their partial normal equations, which are additive.
    """
    key = side.key
    other_key = side.other.key
    n_ratings = F.col("n_ratings")
    joined = skew_join(pairs, fixed_vectors.select(other_key, "features"), other_key)
    joined = joined.withColumnRenamed(f"n_{side.kind}", "n_ratings")
    salted = joined.repartition(
        key, F.pmod(F.xxhash64(other_key), F.ceil(n_ratings / ratings_per_slice))
    )
    salted = salted.sortWithinPartitions(key).select(
        key, "n_ratings", "rating", "features"
    )

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _reduce_batch(batch, penalty)
            for batch in _rebatch_on_id_boundaries(batches, ratings_per_slice)
        )

    @F.arrow_udf("array<double>")
    def solve_equations(equations: pa.Array, counts: pa.Array) -> pa.Array:
        flattened = to_matrix(equations)
        rank = int(np.sqrt(flattened.shape[1]))
        penalties = penalty * counts.to_numpy()
        return to_list_array(
            solve_ridge(flattened.reshape(-1, rank, rank + 1), penalties)
        )

    key_type = dict(pairs.dtypes)[key]
    schema = f"{key} {key_type}, n_ratings bigint, solved boolean, values array<double>"
    reduced = materialize(salted.mapInArrow(reduce_batches, schema))
    vectors = reduced.filter("solved").select(
        key, n_ratings, F.col("values").alias("features")
    )
    unsolved = reduced.filter(~F.col("solved"))
    if unsolved.isEmpty():
        return vectors
    equations = vector_to_array(Summarizer.sum(array_to_vector("values"))).alias(
        "values"
    )
    summed = unsolved.groupBy(key, n_ratings).agg(equations)
    return vectors.union(
        materialize(
            summed.select(
                key, n_ratings, solve_equations("values", n_ratings).alias("features")
            )
        )
    )


def _rebatch_on_id_boundaries(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that any id with at most ``max_rows`` rows stays in one batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_id_start = pc.index(rows[0], rows[0][-1]).as_py()
        split_index = (
            last_id_start if len(rows) - last_id_start <= max_rows else len(rows)
        )
        buffered = [rows[split_index:]]
        if split_index:
            yield rows[:split_index]
    yield from filter(len, buffered)


def _reduce_batch(batch: pa.RecordBatch, penalty: float) -> pa.RecordBatch:
    """Reduce a sorted batch to one row per id.

    The row holds the solved vector, or partial normal equations if the id spans several batches.
    """
    ids, counts, ratings, features = batch.columns
    stops = pc.run_end_encode(ids).run_ends.to_numpy()
    starts = np.concatenate([[0], stops[:-1]])
    augmented = np.column_stack([to_matrix(features), ratings.to_numpy()])
    equations = np.stack(
        [
            augmented[start:stop, :-1].T @ augmented[start:stop]
            for start, stop in zip(starts, stops)
        ]
    )
    n_ratings = counts.to_numpy()[starts]
    is_complete = stops - starts == n_ratings
    vectors = solve_ridge(equations[is_complete], penalty * n_ratings[is_complete])
    unsolved = equations.reshape(len(starts), -1)[~is_complete]
    order = np.argsort(~is_complete, kind="stable")
    values = pa.concat_arrays([to_list_array(vectors), to_list_array(unsolved)])
    return pa.record_batch(
        [ids.take(starts[order]), n_ratings[order], is_complete[order], values],
        names=[batch.schema.names[0], "n_ratings", "solved", "values"],
    )


def fold_in(
    pairs: DataFrame, factors: Factors, spec: ModelSpec, side: Side
) -> DataFrame:
    """Solve vectors for users or books missing from a model, using their ratings with known ids."""
    model = factors.only(spec.name)
    eligible = skew_join(pairs, model.of(side.other), side.other.key, "left_semi")
    eligible = materialize(skew_join(eligible, model.of(side), side.key, "left_anti"))
    return solve_vectors(
        with_rating_counts(eligible, side), side, model.of(side.other), spec.penalty
    )


def refresh_factors(
    pairs: DataFrame, factors: Factors, spec: ModelSpec, n_iterations: int = 3
) -> tuple[Factors, DataFrame]:
    """Warm-start ALS from a model's vectors, solving books and then users in each iteration.

    Returns the refreshed model, in which ids without ratings keep their vectors, and the loss
    and RMSE before the first iteration and after each one.
    """
    model = factors.only(spec.name)
    for side in SIDES:
        pairs = skew_join(pairs, model.of(side), side.key, "left_semi")
    pairs = materialize(pairs)

    vectors = {side: model.of(side) for side in SIDES}
    history = []
    with refitter(pairs, BOOK) as book_refitter, refitter(pairs, USER) as user_refitter:
        first_solution = book_refitter.solve(model.users, spec.penalty, old=model.books)
        history.append(
            _aggregate_fit_metrics(first_solution, "old_error", "old_loss", 0)
        )
        for iteration in range(1, n_iterations + 1):
            vectors[BOOK] = (
                first_solution
                if iteration == 1
                else book_refitter.solve(vectors[USER], spec.penalty)
            )
            vectors[USER] = user_refitter.solve(vectors[BOOK], spec.penalty)
            history.append(
                _aggregate_fit_metrics(vectors[USER], "error", "loss", iteration)
            )

    def update_vectors(side: Side) -> DataFrame:
        new_vectors = vectors[side].select(
            side.key, F.col("features").cast("array<float>").alias("new")
        )
        joined = model.of(side).join(new_vectors, side.key, "left")
        return joined.withColumn("features", F.coalesce("new", "features")).drop("new")

    return Factors(*map(update_vectors, SIDES)), union_all(history)


def _aggregate_fit_metrics(
    solution: DataFrame, error_col: str, loss_col: str, iteration: int
) -> DataFrame:
    return solution.agg(
        F.lit(iteration).alias("round_no"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"),
        F.sum(loss_col).alias("loss"),
        F.sqrt(F.sum(error_col) / F.sum("n_ratings")).alias("rmse"),
    )
