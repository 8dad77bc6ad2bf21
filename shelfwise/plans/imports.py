"""Jobs that ingest external sources into Parquet tables. Here ``data_dir`` is the source path."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.profile import count_table_rows
from shelfwise.sources.catalog_files import read_catalog_files
from shelfwise.sources.sqlite import read_database
from shelfwise.sources.store import Store


def import_catalog_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a directory of delimited catalogue files as the ``catalog`` table."""
    return Store(spark, output_dir).publish_table(
        "catalog", read_catalog_files(spark, data_dir)
    )


def import_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the ratings, users and books tables from a SQLite file and return their row counts.

    ``output_dir`` can then be passed to the other jobs as their ``data_dir``.
    """
    return count_table_rows(
        Store(spark, output_dir).publish(**read_database(spark, data_dir))
    )
