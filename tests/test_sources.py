"""Tests for reading tables and files and persisting results."""

import shutil
import sqlite3
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import imports, profiling, profiling_sql
from shelfwise.session import run_concurrently
from shelfwise.sources import catalog_files, scratch, sqlite
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.store import Store
from shelfwise.sources.tables import (
    SCHEMAS,
    MissingColumnError,
    create_literal_df,
    normalize_columns,
    read_files,
    read_table,
)
from tests.support import assert_same_rows, query, collect_sorted_rows


def test_missing_table_raises_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        profiling.profile_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_column_raises(spark, tmp_path):
    spark.range(1).toDF("user_id").write.parquet(str(tmp_path / "book_ratings.parquet"))
    with pytest.raises(MissingColumnError, match="isbn, book_rating"):
        read_table(spark, str(tmp_path), "book_ratings")


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_non_parquet_formats_are_read_with_declared_schema(
    spark, tmp_path, file_format
):
    schema = SCHEMAS["book_ratings"]
    path = str(tmp_path / "ratings")
    ratings = create_literal_df(spark, [(2**40, "007", 5), (None, "x", None)], schema)
    ratings.write.save(path, file_format)
    assert_same_rows(read_files(spark, path, schema, file_format), ratings)


def test_normalize_columns_removes_hyphens(spark):
    df = create_literal_df(spark, [], "`User-ID` int, `Image-URL-S` string")
    assert normalize_columns(df).columns == ["UserID", "ImageURLS"]
    assert normalize_columns(df, {"User-ID": "user_id"}).columns == [
        "user_id",
        "ImageURLS",
    ]


def test_catalog_files_round_trip_losslessly(spark, tmp_path):
    # Synthetic edge-case values that tend to break delimited text formats.
    values = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        ";",
        "\r",
        "\n",
        "\r\n",
        "\n\r",
    ]
    values += [
        "\t",
        "#a",
        "\\N",
        "null",
        "007",
        "﻿a",
        "a\0b",
        "\0",
        " ",
        "🌙" * 200_000,
    ]
    rows = [(value,) * 8 for value in values]
    rows += [
        (value, "x", *reversed(values[i : i + 6])) for i, value in enumerate(values)
    ]
    books = create_literal_df(spark, rows * 2, SCHEMAS["books"])
    catalog_files.write_catalog_files(books, str(tmp_path / "files"), rows_per_file=7)
    imported = imports.import_catalog_files(spark, str(tmp_path / "files"))
    assert imported.columns == [column.replace("_", "") for column in books.columns]
    assert_same_rows(imported.toDF(*books.columns), books)


def test_catalog_import_rejects_invalid_header_or_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        imports.import_catalog_files(spark, str(tmp_path / "absent"))
    (tmp_path / "books.csv").write_text(
        ";".join(reversed(catalog_files.HEADER_TO_COLUMN)) + "\n;;;;;;;\n"
    )
    with pytest.raises(Exception, match="header"):
        imports.import_catalog_files(spark, str(tmp_path))


def test_database_import_is_readable_by_downstream_jobs(spark, odd_tables, tmp_path):
    db_path = str(tmp_path / "site.db")
    output_dir = str(tmp_path / "tables")
    db_columns = {
        column: db_column for db_column, column in sqlite.DATABASE_COLUMNS.items()
    }
    with closing(sqlite3.connect(db_path)) as connection, connection:
        for table, db_table in sqlite.DATABASE_TABLES.items():
            rows = query(odd_tables, f"FROM {table}")
            columns = ", ".join(
                f'"{db_columns[column]}"' for column in rows.column_names
            )
            placeholders = ", ".join(f":{column}" for column in rows.column_names)
            connection.execute(f'CREATE TABLE "{db_table}" ({columns})')
            connection.executemany(
                f'INSERT INTO "{db_table}" VALUES ({placeholders})', rows.to_pylist()
            )

    imports.import_database(spark, db_path, output_dir)
    for table in sqlite.DATABASE_TABLES:
        assert_same_rows(
            read_table(spark, output_dir, table), query(odd_tables, f"FROM {table}")
        )
    assert_same_rows(
        profiling.top_books(spark, output_dir),
        query(odd_tables, profiling_sql.TOP_BOOKS),
    )
    with pytest.raises(FileNotFoundError):
        sqlite.read_sqlite_table(spark, db_path, "absent")


def test_publish_replaces_previous_version_atomically(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest()
    store.publish(a=spark.range(1), b=spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            a=spark.range(2), b=spark.range(2).filter(F.raise_error("stopped").isNull())
        )
    assert store.read("a").count() == 1

    store.publish(a=spark.range(3))
    assert store.read("a").count() == 3
    with pytest.raises(FileNotFoundError):
        store.read("b")


def test_changelog_reads_are_unchanged_by_compaction_and_retention(spark, tmp_path):
    sums = ChangelogTable("sums", "k int, n bigint", key=("k",))
    history = ChangelogTable("history", "k int, n bigint, at timestamp", dated_by="at")
    store = Store(spark, str(tmp_path))
    changelog = Changelog(store, [sums, history], merge_every=2)
    for batch_id in range(5):
        deltas = create_literal_df(spark, [(0, -1), (batch_id, 10)], sums.schema)
        with changelog.batch(f"batch-{batch_id}") as version:
            sums.write(version, changelog.added_to(sums, deltas))
            history.write(
                version, deltas.withColumn("at", F.expr("timestamp_seconds(k * 86400)"))
            )
    for version_dir in changelog.superseded():
        shutil.rmtree(version_dir)
    assert len(list(tmp_path.glob("v*"))) == 2

    for reader in (changelog, Changelog(store, [sums, history])):
        assert (
            reader.has("batch-0")
            and reader.has("batch-4")
            and not reader.has("batch-5")
        )
        assert collect_sorted_rows(reader.read(sums)) == [
            (0, 5),
            (1, 10),
            (2, 10),
            (3, 10),
            (4, 10),
        ]
        assert reader.read(history).count() == 10
        assert len(reader.read(history, days=[2, 4, 9]).inputFiles()) == 2


def test_materialize_writes_under_shared_checkpoint_dir(spark):
    checkpoint_dir = scratch.ensure_checkpoint_dir(spark).removeprefix("file:")
    (file,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(checkpoint_dir)
    assert Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    ).is_relative_to(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, scratch.materialize, [spark.range(0, 3, 1, 1)]
        )
        (file,) = scoped_df.inputFiles()
        assert scoped_df.count() == 3
    assert not Path(file.removeprefix("file:")).exists() and outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
