"""Shared test helpers for locating input tables, querying them in DuckDB and comparing results."""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.sources.tables import SCHEMAS


def get_shared_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def frame(data_dir: str | Path, sql: str) -> pd.DataFrame:
    """Return the result of :func:`query` as a pandas DataFrame."""
    return query(data_dir, sql).to_pandas()


def write_table(
    data_dir: Path, table: str, rows: Iterable[Sequence], name: str = ""
) -> None:
    """Write rows as a Parquet input table, filling omitted trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row)) for row in rows]
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / f"{name or table}.parquet"
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [_get_field_signature(field) for field in actual.schema] == list(
        map(_get_field_signature, expected.schema)
    )
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name


def _get_field_signature(field: pa.Field) -> tuple[str, str]:
    return field.name, str(field.type).partition("<")[0].partition("[")[0]


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
