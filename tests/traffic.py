"""Helpers for testing a job's shuffle volume."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import settings


def generate_random_vectors(
    spark: SparkSession, n_rows: int, rank: int, key: str, model_name: str = "m"
) -> DataFrame:
    """Generate incompressible factor vectors for one model, with IDs in ``range(n_rows)``."""
    features_expr = (
        f"transform(sequence(1, {rank}), i -> float(hash(id, i, '{key}') / 2e9))"
    )
    columns = (
        f"'{model_name}' AS model_name",
        f"int(id) AS {key}",
        f"{features_expr} AS features",
    )
    return spark.range(0, n_rows, 1, 2).selectExpr(*columns)


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable, n_partitions: int = 8
) -> tuple:
    """Run ``action`` with auto-broadcast joins disabled and return (shuffle bytes, result)."""
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
    with settings(spark, no_broadcast_conf):
        bytes_before = _get_shuffle_write_bytes(spark)
        result = action()
        return _get_shuffle_write_bytes(spark) - bytes_before, result


def _get_shuffle_write_bytes(spark: SparkSession) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
