"""Process the rating change feed. The filters support both streaming and batch DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_day
from shelfwise.operators.quality import HIGHEST_RATING
from shelfwise.operators.sides import PAIR_KEY

RATE, REMOVE = "rate", "remove"
ACCEPTED = "accepted"

# For the same user and book, the change that sorts last by these columns takes precedence.
CHANGE_ORDER_COLUMNS = ("rated_at", "event_id")


def deduplicate_feed(feed: DataFrame, key: str = "event_id") -> DataFrame:
    """Deduplicate a feed, assuming that rows with the same ``key`` are identical.

    Streaming deduplication keeps the keys in the state store. Spark shuffles streaming rows
    without partial aggregation, so each Arrow batch is deduplicated first to prevent a burst of
    duplicates from overloading a single task.
    """
    if not feed.isStreaming:
        return feed.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch[key], return_index=True)[1]) for batch in batches
        )

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates([key])


def filter_rate_events(events: DataFrame) -> DataFrame:
    """Keep ``rate`` events, regardless of the rating value."""
    return events.filter(F.col("event_type") == RATE)


def filter_explicit_events(events: DataFrame) -> DataFrame:
    """Keep events with an explicit rating and rename ``book_rating`` to ``rating``."""
    explicit = filter_rate_events(events).filter(F.col("book_rating") > 0)
    return explicit.withColumnRenamed("book_rating", "rating")


def new_ratings(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return explicit ratings with non-null user and book ids, dropping redelivered events."""
    valid_events = filter_explicit_events(events).dropna(subset=PAIR_KEY)
    return deduplicate_feed(
        valid_events.select("event_id", *PAIR_KEY, "rating", *extra_columns)
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``received_day`` and a ``status``: ``accepted``, or the first rejection reason."""
    event_type = F.col("event_type")
    in_range = F.col("book_rating").between(0, HIGHEST_RATING)
    status = (
        F.when(event_type.isNull() | ~event_type.isin(RATE, REMOVE), "unknown_type")
        .when(
            F.isnull("user_id") | F.isnull("isbn") | F.isnull("rated_at"),
            "missing_field",
        )
        .when((event_type == REMOVE) | in_range, ACCEPTED)
        .otherwise("bad_rating")
    )
    return events.withColumns(
        {"received_day": utc_day("received_at"), "status": status}
    )


def to_rating_changes(events: DataFrame) -> DataFrame:
    """Convert usable events to rating change records; a delete has a null ``book_rating``."""
    event_type = F.col("event_type")
    is_upsert = (event_type == RATE) & F.col("book_rating").isNotNull()
    usable = events.filter(is_upsert | (event_type == REMOVE)).dropna(
        subset=[*PAIR_KEY, "rated_at"]
    )
    rating = F.when(is_upsert, F.col("book_rating")).alias("book_rating")
    return usable.select(*PAIR_KEY, rating, "event_id", "rated_at")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each user-book pair."""
    latest = F.max(F.struct(*CHANGE_ORDER_COLUMNS, "book_rating")).alias("latest")
    return (
        changes.groupBy(*PAIR_KEY)
        .agg(latest)
        .select(*PAIR_KEY, "latest.*")
        .select(*changes.columns)
    )


def split_by_arrival(events: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split events into batches that cover equal ``received_at`` intervals, earliest first."""
    arrival_micros = F.unix_micros("received_at")
    first, last = events.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    if first is None:
        return []
    interval = (last - first) // n_batches + 1
    bounds = [
        F.timestamp_micros(F.lit(first + interval * i)) for i in range(n_batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        events.filter((received_at >= start) & (received_at < end))
        for start, end in zip(bounds, bounds[1:])
    ]
