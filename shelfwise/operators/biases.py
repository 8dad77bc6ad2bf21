"""Baseline rating model: global mean plus user bias plus book bias."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.rating_grid import rating_grid
from shelfwise.operators.sides import BOOK, USER, Side, union_both_sides
from shelfwise.sources.scratch import materialize

# Chaining sweeps in one plan avoids intermediate tables, but a long plan is slow to optimize.
_SWEEPS_PER_PLAN = 3


def fit_biases(ratings: DataFrame, sweeps: int = 15, damping: float = 5) -> DataFrame:
    """Return ``kind``, ``id``, ``n_ratings`` and ``bias`` per user and book in cleaned ratings.

    Biases start at 0. Each sweep sets every book's bias, then every user's, to the damped mean of
    the residuals after subtracting the global mean and the other side's biases. Only biases and
    sums are shuffled between sweeps.
    """
    global_mean = ratings.agg(F.avg("rating")).first()[0]

    def residual(rating: np.ndarray, bias: np.ndarray) -> np.ndarray:
        return rating - global_mean - bias

    def damped_mean(total: np.ndarray, n_ratings: np.ndarray) -> np.ndarray:
        return total / (n_ratings + damping)

    with rating_grid(ratings) as grid:
        sums, biases = {}, grid.send(grid.ids(USER).select("*", F.lit([0.0])), USER)
        for sweep, side in product(range(1, sweeps + 1), (BOOK, USER)):
            sums[side] = grid.sums(biases, side, residual)
            if side == BOOK and sweep % _SWEEPS_PER_PLAN == 0:
                sums[side] = materialize(sums[side])
            biases = grid.relay(sums[side], side, damped_mean)

        def get_side_biases(side: Side) -> DataFrame:
            totals = grid.totals(sums[side], side, damped_mean)
            return totals.select(
                side.text_id, "n_ratings", F.col("values")[0].alias("bias")
            )

        return materialize(union_both_sides(get_side_biases))
