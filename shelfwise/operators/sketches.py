"""Approximate statistics computed with mergeable sketches to avoid shuffling every id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_day
from shelfwise.operators.sides import (
    PAIR_KEY,
    SIDES,
    Side,
    activity_counts,
    count_by,
    union_both_sides,
)
from shelfwise.session import get_stable_parallelism
from shelfwise.sources.tables import create_literal_df

PERMILLES = (250, 500, 750, 900, 990, 999)


def estimate_distinct_activity(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts of users and books.

    The ratings are scanned once to build HyperLogLog sketches per UTC day of ``rated_at``, which
    are merged for the longer windows. The default precision has a standard error of 0.8%.
    """
    by_day = ratings.dropna(subset="rated_at").groupBy(
        utc_day("rated_at").alias("rated_day")
    )
    # Ids are hashed first because the sketch would skip an empty string.
    hashed_ids = {
        key: F.when(F.col(key).isNotNull(), F.xxhash64(key)) for key in PAIR_KEY
    }
    sketches = by_day.agg(
        *(F.hll_sketch_agg(hashed_ids[key], precision).alias(key) for key in PAIR_KEY)
    )

    day_window = Window.orderBy(F.unix_date("rated_day"))
    span_starts = {"day": 0, "week": -6, "to_date": Window.unboundedPreceding}
    estimates = {
        span: F.struct(
            F.lit(span).alias("span"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(side.key).over(day_window.rangeBetween(start, 0))
                ).alias(f"approx_{side.kind}s")
                for side in SIDES
            ),
        )
        for span, start in span_starts.items()
    }
    return sketches.withColumns(estimates).select(
        "rated_day", F.inline(F.array(*span_starts))
    )


def activity_quantiles(
    ratings: DataFrame, permilles: Sequence[int] = PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of rows per user and per book, with a rank error of ``1 / accuracy``."""
    probabilities = [permille / 1000 for permille in permilles]
    summary = (
        activity_counts(ratings)
        .groupBy("kind")
        .agg(
            F.count("*").alias("n_ids"),
            F.max("n").alias("max_count"),
            F.percentile_approx("n", probabilities, accuracy).alias("counts"),
        )
    )
    by_permille = F.map_from_arrays(F.lit(list(permilles)), "counts")
    return summary.select(
        "kind",
        "n_ids",
        "max_count",
        F.explode(by_permille).alias("permille", "approx_count"),
    ).select("kind", "permille", "n_ids", "max_count", "approx_count")


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the users and books that each account for at least ``min_share`` of all rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per side, with no false
    negatives. A second scan counts only those, so the long tail of ids is never shuffled.
    """
    n_total = ratings.count()
    dtypes = dict(ratings.dtypes)
    # A single task merges the sketches, so coalesce to build fewer than one per input split.
    coalesced = ratings.coalesce(get_stable_parallelism(ratings.sparkSession))
    candidates = dict(
        zip(PAIR_KEY, coalesced.freqItems(PAIR_KEY, min_share / 2).first())
    )

    def count_candidates(side: Side) -> DataFrame:
        ids = [candidate for candidate in candidates[side.key] if candidate is not None]
        ids_df = create_literal_df(
            ratings.sparkSession, zip(ids), f"{side.key} {dtypes[side.key]}"
        )
        matched = ratings.join(F.broadcast(ids_df), side.key, "left_semi")
        return count_by(matched, side.key, "approx_count").select(
            side.text_id, "approx_count"
        )

    return (
        union_both_sides(count_candidates)
        .filter(F.col("approx_count") / n_total >= min_share)
        .withColumn("n_total", F.lit(n_total).cast("long"))
    )
