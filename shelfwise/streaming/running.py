"""Helpers for reading input streams and running streaming queries with exactly-once output."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise.session import settings, get_stable_parallelism
from shelfwise.sources.changelog import Changelog
from shelfwise.sources.folders import Folder
from shelfwise.sources.scratch import scratch_scope
from shelfwise.sources.store import Store, Version
from shelfwise.sources.tables import read_table, resolve_table_path

# Name of the table that stores the micro-batch's rows in each version.
ARRIVALS = "arrivals"

# Overrides the number of state partitions, which is fixed when a job first starts.
STATE_PARTITIONS_KEY = "spark.shelfwise.statePartitions"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, bytes_per_batch: int = 1 << 30
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, picking up new files.

    A backlog is processed in micro-batches of ``bytes_per_batch``.
    """
    schema = read_table(spark, data_dir, table).schema
    path = resolve_table_path(spark, data_dir, table)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default Spark ignores files modified more than a week before the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def create_bootstrap_stream(df: DataFrame, store: Store) -> DataFrame:
    """Return a stream that emits ``df`` in a job's first micro-batch to initialize its state.

    The data is copied to the job's folder on the first start; restarts do not read ``df``.
    """
    initial_store = store.child("initial")
    if not initial_store.versions():
        initial_store.publish_table("rows", df)
    return store.spark.readStream.schema(df.schema).parquet(
        initial_store.latest().path("rows")
    )


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    store: Store,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or an ``availableNow`` trigger if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{store.path}/_stream/{name}"
    )
    # A query copies the session config at startup, so the overrides are only needed until then.
    with settings(spark, _get_state_store_config(spark)):
        return writer.start()


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return config that defaults to RocksDB and limits state partitions to the parallelism.

    State grows with the stream, so it is kept on disk. Every state partition is opened and
    committed in every micro-batch, however little data it receives.
    """
    provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY)
    return {
        _STATE_STORE_PROVIDER_KEY: (
            _ROCKSDB_STATE_STORE_PROVIDER
            if provider == _HDFS_STATE_STORE_PROVIDER
            else provider
        ),
        _SHUFFLE_PARTITIONS_KEY: spark.conf.get(
            STATE_PARTITIONS_KEY, str(get_stable_parallelism(spark))
        ),
    }


def write_stream_to_changelog(
    stream_df: DataFrame,
    changelog: Changelog,
    process_batch: Callable[[DataFrame, Version], None] | None,
    every: str | None,
    output_mode: str = "append",
) -> list[StreamingQuery]:
    """Write each micro-batch to a changelog version, to which ``process_batch`` adds its changes.

    All tables of a batch are committed atomically under its batch id. A batch that Spark replays
    after a restart is therefore either recomputed from the previous state or skipped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if changelog.has(label):
            # Already committed, but upstream stateful operators must still process the rows.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), changelog.batch(label) as version:
            # Reading the batch back from storage allows reuse and adaptive query execution.
            materialized_df = version.write(ARRIVALS, batch_df)
            if process_batch:
                process_batch(materialized_df, version)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return [
        start_query(stream_df.sparkSession, writer, changelog.store, "changes", every)
    ]


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
