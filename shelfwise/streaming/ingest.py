"""Ingest rating events exactly once, partitioning valid ones by day and quarantining the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.events import ACCEPTED, deduplicate_feed, validate_events
from shelfwise.operators.sides import union_all
from shelfwise.sources.store import Store
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming.running import start_query

QUARANTINE = "quarantine"
SCHEMA = f"{SCHEMAS['rating_events']}, status string, received_day date"


def start(
    events: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Append to ``accepted`` and ``quarantine`` through Spark's exactly-once file sink.

    Accepted events are partitioned by arrival day. Duplicates of an event have the same status,
    so each table keeps deduplication state only for its own event IDs.
    """
    validated_df = validate_events(events)
    is_valid = F.col("status") == ACCEPTED
    sinks = {ACCEPTED: (is_valid, ["received_day"]), QUARANTINE: (~is_valid, [])}
    queries = []
    for table, (condition, partition_cols) in sinks.items():
        writer = deduplicate_feed(validated_df.filter(condition)).writeStream.format(
            "parquet"
        )
        writer = writer.partitionBy(partition_cols).option(
            "path", f"{store.path}/{table}"
        )
        queries.append(start_query(store.spark, writer, store, table, every))
    return queries


def read(store: Store) -> DataFrame:
    """Return the union of the accepted and quarantine tables."""
    reader = store.spark.read.schema(SCHEMA)
    return union_all(
        reader.parquet(f"{store.path}/{table}") for table in (ACCEPTED, QUARANTINE)
    )
