"""Streaming jobs. Each processes all available input and returns its stored result.

Rerunning a job with the same ``output_dir`` processes only new data. With a trigger interval such
as ``every="1 minute"``, the job runs continuously and its tables can be read while it is running.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.factors import Factors
from shelfwise.plans.inputs import load_rated_pairs
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_table, read_tables
from shelfwise.streaming import (
    book_averages,
    daily_top,
    followups,
    histograms,
    ingest,
    live_lists,
    model_error,
    serving,
    support,
)
from shelfwise.streaming.running import read_table_stream, await_queries


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest rating events exactly once, partitioned by day, and quarantine invalid events."""
    events = read_table_stream(spark, data_dir, "rating_events")
    store = Store(spark, output_dir)
    await_queries(ingest.start(events, store, every))
    return ingest.read(store).select(
        "event_id",
        "user_id",
        "isbn",
        "book_rating",
        "event_type",
        "received_day",
        "status",
    )


def stream_book_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each book's rating count and mean, applying rating updates and deletes."""
    events = read_table_stream(spark, data_dir, "rating_events")
    store = Store(spark, output_dir)
    await_queries(book_averages.start(events, store, every))
    return book_averages.read(store)


def stream_profile_histograms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain histograms of rating counts per user and per book."""
    events = read_table_stream(spark, data_dir, "rating_events")
    store = Store(spark, output_dir)
    await_queries(histograms.start(events, store, every))
    return histograms.read(store)


def stream_daily_top_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ten most rated books per day, with their titles."""
    events = read_table_stream(spark, data_dir, "rating_events")
    store = Store(spark, output_dir)
    await_queries(
        daily_top.start(events, read_table(spark, data_dir, "books"), store, every)
    )
    return daily_top.read(store)


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the saved models' RMSE and cold-start rate over seven-day sliding windows."""
    events = read_table_stream(spark, data_dir, "rating_events")
    store = Store(spark, output_dir)
    await_queries(
        model_error.start(events, Factors.read(spark, data_dir), store, every)
    )
    return model_error.read(store)


def stream_support_reached(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit users and books when they reach the five-rating minimum support for training."""
    events = read_table_stream(spark, data_dir, "rating_events")
    store = Store(spark, output_dir)
    await_queries(
        support.start(events, load_rated_pairs(spark, data_dir), store, every)
    )
    return support.read(store)


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Serve recommendation requests from the saved models, once per request."""
    requests = read_table_stream(spark, data_dir, "rec_requests")
    store = Store(spark, output_dir)
    await_queries(serving.start(requests, Factors.read(spark, data_dir), store, every))
    return serving.read(store)


def stream_request_followups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each recommendation request to the user's ratings in the following 24 hours."""
    requests = read_table_stream(spark, data_dir, "rec_requests")
    store = Store(spark, output_dir)
    await_queries(
        followups.start(
            requests, read_table_stream(spark, data_dir, "rating_events"), store, every
        )
    )
    return followups.read(store)


def stream_live_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each active user's top ten recommendations without retraining the low-rank model."""
    events = read_table_stream(spark, data_dir, "rating_events")
    store = Store(spark, output_dir)
    history, book_factors = read_tables(spark, data_dir, "book_ratings", "book_factors")
    await_queries(live_lists.start(events, history, book_factors, store, every))
    return live_lists.read(store)
