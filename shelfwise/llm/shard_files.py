"""Write sorted shards in custom file formats from the executors.

Each task writes to a temporary file and renames it on completion. File contents depend only on the
input rows, so task retries are idempotent. The metadata returned by the tasks forms the manifest,
and an output version becomes visible only once its manifest is complete.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import ROW_BYTES
from shelfwise.llm.columns import let, array_literal
from shelfwise.llm.copies import number_duplicates
from shelfwise.operators.joins import counted_join
from shelfwise.operators.ranking import with_running_totals
from shelfwise.sources.folders import Folder
from shelfwise.sources.scratch import materialize

MIN_SHARDS = 8

_TIE_BYTES = 12


class ShardRanges:
    """Range partitioner that splits rows into shards by an integer ``key``, nulls first.

    Creates one range per ``shard_bytes``, and at least :data:`MIN_SHARDS` if the data allows.
    Spark's built-in range partitioning samples its boundaries and balances by row count. These
    boundaries come from exact running totals of row sizes, so they are deterministic.

    Rows with the same key can be split across ranges by the leading bytes of ``tiebreak_col``. Rows
    that also share that prefix and would overflow a shard are salted by :meth:`spread`.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        tiebreak_col: str,
        content_col: str,
        n_bytes: Column,
        shard_bytes: int,
    ) -> None:
        self._order = [key, tiebreak_col, "spread"]
        self._content = content_col
        tiebreak_prefix = F.substring(F.col(tiebreak_col).cast("binary"), 1, _TIE_BYTES)
        self._position = F.struct(
            F.col(key).alias("key"), tiebreak_prefix.alias("tie"), "spread"
        )
        self._crowded, self._n_crowded = None, 0

        sizes_df = self._sizes(df, n_bytes)
        tied_size = F.when(F.col("n_rows") > 1, F.col("size"))
        total_size, max_tied_size = sizes_df.agg(
            F.sum("size"), F.max(tied_size)
        ).first()
        target_size = min(shard_bytes, math.ceil((total_size or 1) / MIN_SHARDS))
        if (max_tied_size or 0) > target_size:
            self._crowded = sizes_df.filter(tied_size > target_size).select("position")
            self._n_crowded = self._crowded.count()
            sizes_df = self._sizes(df, n_bytes)

        cumulative_df = with_running_totals(sizes_df, ["position"], "size")
        lower_bounds = cumulative_df.groupBy(
            F.call_function("div", F.col("size_before"), F.lit(target_size))
        )
        lower_bounds = lower_bounds.agg(F.to_json(F.min("position")))
        self._firsts = [bound for _, bound in sorted(lower_bounds.collect())][1:]

    def spread(self, df: DataFrame) -> DataFrame:
        """Add the ``spread`` salt: a hash of content and copy number for skewed keys, else 0."""
        df = df.withColumn("spread", F.lit(0).cast("long"))
        if not self._n_crowded:
            return df
        keyed_df = df.withColumn("position", self._position)
        regular_df, skewed_df = (
            counted_join(
                keyed_df, self._crowded, self._n_crowded, "position", how
            ).drop("position")
            for how in ("left_anti", "left_semi")
        )
        salted_df = number_duplicates(skewed_df).withColumn(
            "spread", F.xxhash64(self._content, "copy")
        )
        return regular_df.union(salted_df.select(regular_df.columns))

    def sort(self, df: DataFrame, *extra_sort_cols: Column) -> DataFrame:
        """Add ``shard`` to the output of :meth:`spread` and repartition to one partition per shard.

        Each partition is sorted by key, tiebreaker and salt, then by ``extra_sort_cols``.
        """
        bounds_json = F.lit(f"[{','.join(self._firsts)}]")
        lower_bounds = F.from_json(
            bounds_json, "array<struct<key: long, tie: binary, spread: long>>"
        )
        steps = [1 << bit for bit in reversed(range(len(self._firsts).bit_length()))]

        def binary_search(position: Column) -> Column:
            def advance(shard: Column, step: Column) -> Column:
                can_advance = F.get(lower_bounds, shard + step - 1) <= position
                return F.when(can_advance, shard + step).otherwise(shard)

            return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)

        sharded_df = df.withColumn("shard", let(self._position, binary_search))
        sharded_df = sharded_df.repartitionById(len(self._firsts) + 1, "shard")
        return sharded_df.sortWithinPartitions(*self._order, *extra_sort_cols)

    def _sizes(self, df: DataFrame, n_bytes: Column) -> DataFrame:
        size = F.sum(F.coalesce(n_bytes, F.lit(0)) + ROW_BYTES).alias("size")
        by_position = self.spread(df).groupBy(self._position.alias("position"))
        return materialize(by_position.agg(size, F.count("*").alias("n_rows")))


def repartition_by_shard(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest into one partition per ``shard``."""
    max_shard = manifest.agg(F.max("shard")).first()[0] or 0
    return manifest.repartitionById(max_shard + 1, "shard")


class ShardFolder:
    """A directory that tasks access through PyArrow, on a shared mount, HDFS, S3, GCS or Azure."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._uri = Folder(spark, path).uri().replace("s3a://", "s3://", 1)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and rename it to ``name`` if the block succeeds."""
        fs, dir_path = pyarrow.fs.FileSystem.from_uri(self._uri)
        fs.create_dir(dir_path)
        temp_path = f"{dir_path}/_{name}.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as output:
            yield output
        fs.move(temp_path, f"{dir_path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, dir_path = pyarrow.fs.FileSystem.from_uri(self._uri)
        return fs.open_input_file(f"{dir_path}/{name}")
