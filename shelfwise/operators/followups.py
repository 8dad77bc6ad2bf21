"""Aggregate users' ratings in the time window after each recommendation request."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import skew_join
from shelfwise.operators.ranking import with_running_totals
from shelfwise.operators.sides import union_all

FOLLOWUP_WINDOW = timedelta(hours=24)


def add_followup_stats(
    requests: DataFrame, ratings: DataFrame, window: timedelta = FOLLOWUP_WINDOW
) -> DataFrame:
    """Add ``n_ratings``, ``mean_rating`` and ``first_rated_at`` to deduplicated requests.

    The statistics cover the user's ratings in ``[requested_at, requested_at + window)``. A range
    join would pair every request of a highly active user with every nearby rating. Instead, the
    ratings and window boundaries are unioned into one timeline, and each request's statistics are
    the difference between the running totals at its window's end and start.
    """
    rating_totals = ratings.groupBy(
        "user_id", F.unix_micros("rated_at").alias("at")
    ).agg(
        F.count("*").alias("n"),
        F.sum(F.col("rating").cast("decimal(28,0)")).alias("total"),
    )
    start = F.unix_micros("requested_at")
    bounds = F.create_map(
        F.lit(-1), start, F.lit(1), start + window // timedelta(microseconds=1)
    )
    boundary_rows = requests.select(
        "request_id", "user_id", F.explode(bounds).alias("sign", "at")
    )
    order = ["user_id", "at", F.asc_nulls_last("request_id")]
    timeline = with_running_totals(
        union_all([rating_totals, boundary_rows]), order, "n", "total"
    )

    window_totals = timeline.dropna(subset="request_id").groupBy("request_id")
    window_totals = window_totals.agg(
        F.sum(F.col("sign") * F.col("n_before")).cast("long").alias("n_ratings"),
        F.sum(F.col("sign") * F.col("total_before")).cast("double").alias("total"),
        F.min("n_before").alias("n_before"),
    )
    # The first rating after a request has the same running count (n_before) as the request.
    rating_times = timeline.dropna(subset="n").select("n_before", "at")
    stats = skew_join(window_totals, rating_times, "n_before", "left")
    return requests.join(stats, "request_id").select(
        *requests.columns,
        "n_ratings",
        F.try_divide("total", "n_ratings").alias("mean_rating"),
        F.when(F.col("n_ratings") > 0, F.timestamp_micros("at")).alias(
            "first_rated_at"
        ),
    )
