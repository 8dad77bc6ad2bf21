"""Read the site's SQLite database in parallel for migration to Parquet tables."""

import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfwise.sources import catalog_files
from shelfwise.sources.tables import SCHEMAS, MissingColumnError, normalize_columns

# Mappings from input table to SQLite table, and from SQLite column to input column.
DATABASE_TABLES = {
    "book_ratings": "BX-Book-Ratings",
    "filtered_ratings": "BX-Book-Ratings_After_filtering",
    "book_users": "BX-Users",
    "books": "BX-Books",
}
DATABASE_COLUMNS = {
    "User-ID": "user_id",
    "Book-Rating": "book_rating",
    "Location": "location",
    "Age": "age",
    **catalog_files.HEADER_TO_COLUMN,
}

_ROWS_PER_FETCH = 10_000


def read_database(
    spark: SparkSession, database: str, tables: Mapping[str, str] = DATABASE_TABLES
) -> dict[str, DataFrame]:
    """Read the input tables from a SQLite file and cast them to their declared schemas.

    SQLite does not enforce types, so a non-integer value in a numeric column becomes null and is
    counted by the integrity audit.
    """
    return {
        table: _cast_to_schema(read_sqlite_table(spark, database, source_table), table)
        for table, source_table in tables.items()
    }


def read_sqlite_table(
    spark: SparkSession, database: str, table: str, n_partitions: int | None = None
) -> DataFrame:
    """Read a SQLite table as string columns, partitioned by ``rowid`` range.

    The file is opened read-only and must be mounted at the same path on every executor.
    """
    if not Path(database).is_file():
        raise FileNotFoundError(f"There is no database at {database}")
    db_uri = f"{Path(database).resolve().as_uri()}?mode=ro"
    source = _quote_identifier(table)
    with closing(sqlite3.connect(db_uri, uri=True)) as connection:
        columns = [row[1] for row in connection.execute(f"PRAGMA table_info({source})")]
        if not columns:
            raise FileNotFoundError(f"{database} has no table {table}")
        (min_id,) = connection.execute(
            f"SELECT coalesce(min(rowid), 0) FROM {source}"
        ).fetchone()
        (max_id,) = connection.execute(
            f"SELECT coalesce(max(rowid), 0) FROM {source}"
        ).fetchone()

    n_partitions = n_partitions or spark.sparkContext.defaultParallelism
    stride = (max_id - min_id) // n_partitions + 1
    select_list = ", ".join(
        f"CAST({_quote_identifier(column)} AS TEXT)" for column in columns
    )
    query = f"SELECT {select_list} FROM {source} WHERE rowid BETWEEN ? AND ?"

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(db_uri, uri=True)) as connection:
            connection.text_factory = lambda raw: raw.decode(errors="replace")
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                cursor = connection.execute(
                    query, (start, min(start + stride - 1, max_id))
                )
                while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                    arrays = [pa.array(values, pa.string()) for values in zip(*rows)]
                    yield pa.record_batch(arrays, names=columns)

    schema = ", ".join(f"`{column}` string" for column in columns)
    return spark.range(min_id, max_id + 1, stride, n_partitions).mapInArrow(
        read_ranges, schema
    )


def _cast_to_schema(raw_df: DataFrame, table: str) -> DataFrame:
    raw_df = normalize_columns(raw_df, DATABASE_COLUMNS)
    columns = []
    for field in StructType.fromDDL(SCHEMAS[table]):
        if field.name not in raw_df.columns:
            raise MissingColumnError(
                f"The database has no column for {table}.{field.name}"
            )
        value = F.col(field.name)
        if field.dataType != StringType():
            value = F.regexp_replace(value, r"\.0+\z", "").try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return raw_df.select(*columns)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
