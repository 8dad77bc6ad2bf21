"""Custom stateful processing for per-key logic that Spark's aggregations cannot express.

A Python call costs far more than updating one key, so keys are hashed into buckets that share a
call and a state store row. A micro-batch reads and writes only the buckets of the keys it contains.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

# Sentinel event time, in microseconds, for bootstrap rows that predate the stream.
BEFORE_THE_FEED = -(2**63)
LATEST_FIRST = (("at", "descending"), ("event_id", "descending"))

# Part of the persisted state layout: changing it requires a new output folder for each job.
STATE_BUCKETS = 32_768

StateUpdateFn = Callable[[tuple | None, Iterator[tuple]], tuple[tuple, tuple | None]]


def fold_by_key(
    stream_df: DataFrame,
    key: Sequence[str],
    prefilter: Callable[[pa.RecordBatch], pa.RecordBatch],
    update_state: StateUpdateFn,
    state_schema: str,
    output_schema: str,
) -> DataFrame:
    """Fold a stream without nulls into per-key state and append the output of each update.

    ``update_state`` takes the current state, if any, and the non-key columns of the key's new rows.
    It returns the new state and an optional ``output_schema`` row, emitted after the key columns.
    ``prefilter`` drops irrelevant rows before the shuffle so a hot key cannot overload a task.
    """
    columns = [*key, *stream_df.drop(*key).columns]
    n_key_cols = len(key)
    key_fields = stream_df.select(*key).schema.toNullable()
    result_schema = StructType([*key_fields, *StructType.fromDDL(output_schema)])
    # Bucket state is columnar: one array for each key field and each state field.
    fields = [*key_fields, *StructType.fromDDL(state_schema)]
    bucket_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in fields]
    )

    def update_bucket(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        states = {
            row[:n_key_cols]: row[n_key_cols:] for row in zip(*state.getOption or ())
        }
        rows_by_key, output_rows = defaultdict(list), []
        for pdf in pdfs:
            for row in zip(*(pdf[name].tolist() for name in columns)):
                rows_by_key[row[:n_key_cols]].append(row[n_key_cols:])
        for group_key, group_rows in rows_by_key.items():
            states[group_key], output = update_state(
                states.get(group_key), iter(group_rows)
            )
            if output is not None:
                output_rows.append((*group_key, *output))
        state.update(tuple(map(list, (*zip(*states), *zip(*states.values())))))
        if output_rows:
            yield pd.DataFrame(output_rows, columns=result_schema.names, dtype=object)

    filtered = stream_df.mapInArrow(
        lambda batches: map(prefilter, batches), stream_df.schema
    )
    bucketed = filtered.withColumn(
        "bucket", F.pmod(F.xxhash64(*key), F.lit(STATE_BUCKETS))
    )
    return bucketed.groupBy("bucket").applyInPandasWithState(
        update_bucket,
        result_schema,
        bucket_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def leading_rows(
    batch: pa.RecordBatch,
    key: Sequence[str],
    order: Sequence[tuple[str, str]],
    k: int = 1,
) -> pa.RecordBatch:
    """Return the first ``k`` rows per key, sorted by ``order``."""
    ordered = batch.sort_by([*((column, "ascending") for column in key), *order])
    if ordered.num_rows <= k:
        return ordered
    in_top_k = reduce(
        pc.or_, (pc.not_equal(ordered[name][k:], ordered[name][:-k]) for name in key)
    )
    return ordered.filter(pa.concat_arrays([pa.repeat(True, k), in_top_k]))
