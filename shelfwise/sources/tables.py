"""Declared schemas and readers for the input tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.sources.folders import Folder
from shelfwise.sources.store import Store

SCHEMAS = {
    "book_ratings": "user_id bigint, isbn string, book_rating bigint",
    "filtered_ratings": "user_id bigint, isbn string",
    "book_users": "user_id bigint, location string, age bigint",
    "books": (
        "isbn string, book_title string, book_author string, year_of_publication string, "
        "publisher string, image_url_s string, image_url_m string, image_url_l string"
    ),
    "rating_dump": "line_id bigint, file_name string, raw_line string",
    "rating_events": (
        "event_id bigint, user_id bigint, isbn string, book_rating bigint, event_type string, "
        "rated_at timestamp, received_at timestamp"
    ),
    "rec_requests": "request_id bigint, user_id bigint, model_name string, requested_at timestamp",
    "user_factors": "user_id bigint, model_name string, features array<float>",
    "book_factors": "isbn string, model_name string, features array<float>",
}

SELF_DESCRIBING_FORMATS = ("parquet", "orc")


class MissingColumnError(ValueError):
    """Raised when a source is missing a column from its declared schema."""


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a table's path, by default the file or directory ``<data_dir>/<table>.parquet``.

    ``data_dir`` may also be the output directory of an import or training job; if the default
    path does not exist, the table is resolved against the latest committed version.
    """
    default_path = f"{str(data_dir).rstrip('/')}/{table}.parquet"
    versions = (
        []
        if Folder(spark, default_path).exists()
        else Store(spark, data_dir).versions()
    )
    return versions[-1].path(table) if versions else default_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, failing fast if the table or any of its columns is missing."""
    return read_files(spark, resolve_table_path(spark, data_dir, table), SCHEMAS[table])


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files of any Spark format with a declared schema.

    Spark fills missing columns with nulls, which would silently leave every downstream step
    empty, so self-describing formats are validated against the declared schema first.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is no source at {path}")
    expected_schema = StructType.fromDDL(schema)
    if file_format in SELF_DESCRIBING_FORMATS:
        actual = {
            name.lower()
            for name in spark.read.load(path, file_format, **options).columns
        }
        missing = [name for name in expected_schema.names if name.lower() not in actual]
        if missing:
            raise MissingColumnError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.load(path, file_format, expected_schema, **options)


def normalize_columns(
    df: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns using ``mapping``, removing hyphens from the rest so they need no quoting."""
    mapping = mapping or {}
    return df.toDF(
        *(mapping.get(column, column.replace("-", "")) for column in df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
