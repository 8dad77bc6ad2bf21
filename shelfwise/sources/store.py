"""Versioned output directories in which each run atomically replaces the previous one.

A run writes its Parquet tables to a new version directory and then adds a commit marker::

    <output>/v000007/<table>/part-*.parquet
    <output>/_commits/v000007-<label>

Readers use the latest committed version. A run that fails partway leaves the last good output
in place, and a model is never read with another run's dictionaries. Nothing is deleted or
overwritten. Concurrent writers to the same directory are not supported.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import run_concurrently
from shelfwise.sources.folders import Folder
from shelfwise.sources.scratch import make_scratch_path

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(r"v(\d+)-(.+)")


@dataclass(frozen=True)
class Version:
    """The set of tables written by one run or batch."""

    spark: SparkSession
    root: str
    number: int
    label: str

    @property
    def name(self) -> str:
        """The name of the version directory."""
        return f"v{self.number:06d}"

    def path(self, table: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.root}/{self.name}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return them read back from storage."""
        written = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written))

    def read(self, table: str) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it is missing from this version."""
        if all(
            name[0] in "._" for name in Folder(self.spark, self.path(table)).names()
        ):
            raise FileNotFoundError(f"There is no saved table at {self.path(table)}")
        return self.spark.read.parquet(self.path(table))


class Store:
    """A versioned output directory. Defaults to a new scratch path if ``path`` is omitted."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else make_scratch_path(spark, "output")
        )
        self._commits = Folder(spark, f"{self.path}/_commits")

    def child(self, name: str) -> "Store":
        """Return a nested store whose versions are committed independently."""
        return Store(self.spark, f"{self.path}/{name}")

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._commits.names())
        )
        versions = (
            Version(self.spark, self.path, int(marker[1]), marker[2])
            for marker in markers
        )
        return sorted(versions, key=lambda version: version.number)

    def latest(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved in {self.path}")
        return versions[-1]

    @contextmanager
    def new_version(
        self, label: str = "run", after: Version | None = None
    ) -> Iterator[Version]:
        """Open a version that is committed only if the block exits without an error.

        A writer can pass the version it just committed as ``after`` to avoid a directory listing.
        """
        number = (after.number if after else self._last_number()) + 1
        version = Version(self.spark, self.path, number, label)
        yield version
        self._commits.add_marker(f"{version.name}-{label}")

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace the current output with these tables and return them read back from storage."""
        with self.new_version() as version:
            return version.write_all(tables)

    def publish_table(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the current output with one table and return it read back from storage."""
        with self.new_version() as version:
            return version.write(table, df)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.latest().read(table)

    def _last_number(self) -> int:
        matches = filter(
            None,
            map(_VERSION_DIR_PATTERN.fullmatch, Folder(self.spark, self.path).names()),
        )
        used_numbers = [int(match[1]) for match in matches] + [
            v.number for v in self.versions()
        ]
        return max(used_numbers, default=0)
