"""Locate the input tables and vocabulary files for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.folders import Folder
from shelfwise.sources.tables import resolve_table_path

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

_ROW_GROUP_BYTES = 128 << 20


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``.

    A small single file is repartitioned because it may have only one row group, which would be
    read by a single task.
    """
    path = resolve_table_path(spark, data_dir, table)
    df = spark.read.parquet(path)
    location = Folder(spark, path)
    is_small_file = location.is_file() and location.size() < _ROW_GROUP_BYTES
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_small_file else df
    )


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``filename`` in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``.

    Executors do not need a copy of the file.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
