"""Jobs that ingest, validate and incrementally update the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog, clean_database, quality
from shelfwise.operators.events import split_by_arrival
from shelfwise.operators.ratings_table import RatingsTable
from shelfwise.sources.rating_lines import STATUS_LOADED, parse_rating_lines
from shelfwise.sources.scratch import materialize
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_table, read_tables


def rating_dump_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delimited rating files and quarantine invalid lines with a rejection reason.

    Writes a typed ``ratings`` table and a ``quarantine`` table with the raw rejected lines.
    """
    lines = materialize(parse_rating_lines(read_table(spark, data_dir, "rating_dump")))
    is_loaded = F.col("status") == STATUS_LOADED
    Store(spark, output_dir).publish(
        ratings=lines.filter(is_loaded).drop("raw_line", "status"),
        quarantine=lines.filter(~is_loaded).select(
            "line_id", "file_name", "raw_line", "status"
        ),
    )
    return lines.drop("raw_line")


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys, out-of-range ratings and orphaned ids in source tables."""
    tables = read_tables(spark, data_dir, "book_ratings", "book_users", "books")
    return quality.audit_integrity(*tables)


def filtered_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the filtered ratings used for profiling with the ratings used for training."""
    return quality.reconcile(
        *read_tables(spark, data_dir, "book_ratings", "filtered_ratings")
    )


def isbn_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed ISBNs in the ratings and report which ones then match the catalog."""
    return catalog.isbn_repairs(*read_tables(spark, data_dir, "book_ratings", "books"))


def publish_clean_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the source tables with repaired ISBNs, unique keys and referential integrity.

    The three clean tables and a ``quarantine`` of rejected rows are committed atomically after the
    written tables pass the integrity audit. Returns every rating with its ``status``.
    """
    sources = read_tables(spark, data_dir, *clean_database.TABLES)
    database = clean_database.SortedDatabase.of(*sources)
    with Store(spark, output_dir).new_version() as version:
        tables = {**database.clean_tables(), "quarantine": database.quarantine()}
        clean_database.validate_integrity(version.write_all(tables))
    return database.book_ratings.drop("typed_isbn")


def ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert rating events, batched by arrival time, into a table seeded with historical ratings.

    Reruns are idempotent: the stored table is reused and already merged events have no effect.
    """
    history, events = read_tables(spark, data_dir, "book_ratings", "rating_events")
    table = RatingsTable(Store(spark, output_dir))
    table.start_from(history)
    for batch in split_by_arrival(events, n_batches):
        table.merge(batch)
    return table.read()
