"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_tables: ContextVar[list["_ScratchTable"]] = ContextVar("made_in_scope")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for MLlib's checkpoints too.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfwise-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{ensure_checkpoint_dir(spark)}/shelfwise-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to compute it once and truncate its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and predicate pushdown, and gives
    the planner its true size, which estimates quickly overshoot across iterative joins.
    The table is deleted when the enclosing :func:`scratch_scope` ends, or at application exit if
    there is none.
    """
    spark = rows.sparkSession
    table = _ScratchTable(spark)
    # Most columns here are IDs or metrics, for which dictionary encoding costs more than it saves.
    rows.write.option("parquet.enable.dictionary", False).parquet(table.location)
    if (scoped_tables := _scoped_scratch_tables.get(None)) is None:
        table.discard_at_exit()
    else:
        scoped_tables.append(table)
    return spark.read.schema(rows.schema).parquet(table.location)


def release_shuffles(spark: SparkSession) -> None:
    """Force garbage collection so that Spark drops unreferenced shuffle files and cached blocks.

    Spark only detects them during garbage collection, which may not run for half an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` wrote inside the block."""
    scoped_tables = []
    token = _scoped_scratch_tables.set(scoped_tables)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for table in scoped_tables:
            table.discard()


@contextmanager
def temporary(make: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Yield the result of ``make``, then delete only the scratch tables that ``make`` wrote."""
    scoped_tables, context = [], copy_context()
    context.run(_scoped_scratch_tables.set, scoped_tables)
    try:
        yield context.run(make)
    finally:
        for table in scoped_tables:
            table.discard()


class _ScratchTable(Folder):
    """A scratch directory that generates its own random path; no other kind is ever deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self.location = make_scratch_path(spark, "table")
        super().__init__(spark, self.location)

    def discard(self) -> None:
        self._file_system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
