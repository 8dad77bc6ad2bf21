"""Merge-on-read tables that are updated incrementally by writing only the changed rows."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_day
from shelfwise.operators.joins import skew_join
from shelfwise.sources.folders import Folder
from shelfwise.sources.store import Store, Version
from shelfwise.sources.tables import create_literal_df

_COMPACTED_VERSION_PATTERN = re.compile(
    r"merged-level(?P<level>\d+)-from(?P<first>\d+)"
)
_VERSION_PATH_PATTERN = r"/v(\d+)/[^/]+/(?:day=[^/]+/)?[^/]+$"


@dataclass(frozen=True)
class ChangelogTable:
    """Definition of a table in a changelog.

    Rows are deduplicated by ``key``, keeping the row with the greatest ``precedence`` values, or
    the last one written if ``precedence`` is empty. A table without a key is append-only. If
    ``dated_by`` names a timestamp column, the table is partitioned by its UTC day; that timestamp
    must not change for a given key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    dated_by: str | None = None

    def write(self, version: Version, df: DataFrame) -> None:
        """Write ``df`` as this table's rows in the given version."""
        if self.dated_by:
            dated_df = df.withColumn("day", F.unix_date(utc_day(self.dated_by)))
            writer = dated_df.hint("rebalance", "day").write.partitionBy("day")
        else:
            writer = df.write
        writer.parquet(version.path(self.name))


class Changelog:
    """Upserts over a :class:`Store`: each version holds one batch of changes to all its tables.

    Compaction is tiered: every ``merge_every`` versions at one level are merged into a single
    version at the next. Both read and write amplification therefore grow only logarithmically
    with the number of batches.
    """

    def __init__(
        self, store: Store, tables: Sequence[ChangelogTable], merge_every: int = 16
    ) -> None:
        self.store = store
        self.tables = tables
        self.merge_every = merge_every
        # With a single writer, the cached state stays valid as long as its last commit succeeded,
        # so no directory listing is needed.
        self._own_commit: Version | None = None
        self._live: list[Version] = []
        self._labels: set[str] = set()

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        self._refresh()
        return label in self._labels

    @contextmanager
    def batch(self, label: str) -> Iterator[Version]:
        """Open a version for one batch, then commit it and compact if needed on exit.

        The caller must write the changed rows of every table to the version.
        """
        with self._new_version(label) as version:
            yield version
        while len(recent := self._live[-self.merge_every :]) == self.merge_every:
            if _get_compaction_level(recent[0]) != _get_compaction_level(recent[-1]):
                break
            label = f"merged-level{_get_compaction_level(recent[0]) + 1}-from{recent[0].number}"
            with self._new_version(label) as compacted:
                for table in self.tables:
                    table.write(compacted, self._standing(table, recent))

    def superseded(self) -> list[str]:
        """Return the paths of versions replaced by compaction, which a retention job may delete."""
        self._refresh()
        obsolete = (
            version for version in self.store.versions() if version not in self._live
        )
        return [f"{version.root}/{version.name}" for version in obsolete]

    def read(
        self,
        table: ChangelogTable,
        only: DataFrame | None = None,
        days: Iterable[int] | None = None,
    ) -> DataFrame:
        """Return the table's current rows, optionally filtered to the keys present in ``only``.

        For a date-partitioned table, ``days`` (since the Unix epoch) prunes all other partitions.
        """
        self._refresh()
        return self._standing(table, self._live, only, days)

    def added_to(self, table: ChangelogTable, deltas: DataFrame) -> DataFrame:
        """Add ``deltas`` by key to a small table of running totals and return the changed rows."""
        stored = self.read(table, only=deltas)
        sums = (
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in stored.dtypes
            if name not in table.key
        )
        return (
            stored.unionByName(deltas.select(*stored.columns))
            .groupBy(*table.key)
            .agg(*sums)
        )

    def _standing(
        self,
        table: ChangelogTable,
        versions: Sequence[Version],
        only: DataFrame | None = None,
        days: Iterable[int] | None = None,
    ) -> DataFrame:
        spark, paths = self.store.spark, [
            version.path(table.name) for version in versions
        ]
        if table.dated_by:
            day_pattern = re.compile(
                f"day=({'.+' if days is None else '|'.join(map(str, days))})"
            )
            entries = (
                (path, name) for path in paths for name in Folder(spark, path).names()
            )
            paths = [
                f"{path}/{name}"
                for path, name in entries
                if day_pattern.fullmatch(name)
            ]
        if not paths:
            return create_literal_df(spark, [], table.schema)
        df = spark.read.schema(table.schema).parquet(*paths)
        if not table.key:
            return df

        columns = df.columns
        version = F.regexp_extract(
            "_metadata.file_path", _VERSION_PATH_PATTERN, 1
        ).cast("long")
        df = df.withColumn("order", F.struct(*table.precedence or [version]))
        if only is not None:
            df = skew_join(
                df, only.select(*table.key).distinct(), table.key, "left_semi"
            )
        values = F.struct(*(column for column in columns if column not in table.key))
        latest_df = df.groupBy(*table.key).agg(
            F.max_by(values, "order").alias("values")
        )
        return latest_df.select(*table.key, "values.*").select(*columns)

    @contextmanager
    def _new_version(self, label: str) -> Iterator[Version]:
        self._refresh()
        try:
            with self.store.new_version(label, after=self._own_commit) as version:
                yield version
        except BaseException:
            self._own_commit = None
            raise
        self._take_in(version)
        self._own_commit = version

    def _refresh(self) -> None:
        if self._own_commit is None:
            self._live, self._labels = [], set()
            for version in self.store.versions():
                self._take_in(version)

    def _take_in(self, version: Version) -> None:
        match = _COMPACTED_VERSION_PATTERN.fullmatch(version.label)
        first_replaced = int(match["first"]) if match else version.number
        self._live = [*(v for v in self._live if v.number < first_replaced), version]
        self._labels.add(version.label)


def _get_compaction_level(version: Version) -> int:
    match = _COMPACTED_VERSION_PATTERN.fullmatch(version.label)
    return int(match["level"]) if match else 0
