"""Test that keys sharing a state bucket retain their own values across restarts."""

import pytest

from shelfwise.plans import live_sql
from shelfwise.plans.inputs import load_rated_pairs
from shelfwise.sources.store import Store
from shelfwise.streaming import book_averages, state, support
from shelfwise.streaming.running import read_table_stream
from tests.support import assert_same_rows, query
from tests.test_streaming import StreamSources


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (support, live_sql.STREAM_SUPPORT_REACHED),
        (book_averages, live_sql.STREAM_BOOK_AVERAGES),
    ],
    ids=["support", "averages"],
)
def test_bucket_collisions_do_not_affect_results(
    spark, odd_tables, tmp_path, monkeypatch, job, statement
):
    monkeypatch.setattr(state, "STATE_BUCKETS", 3)
    sources = StreamSources(odd_tables, tmp_path / "in")
    store = Store(spark)
    static_inputs = [load_rated_pairs(spark, odd_tables)] if job is support else []
    for part in range(3):
        sources.deliver(part)
        (stream_query,) = job.start(
            read_table_stream(spark, str(sources.folder), "rating_events"),
            *static_inputs,
            store
        )
        stream_query.awaitTermination()
    state_row_counts = {
        op.operatorName: op.numRowsTotal
        for op in stream_query.lastProgress.stateOperators
    }
    assert state_row_counts["applyInPandasWithState"] == 3
    assert_same_rows(job.read(store), query(odd_tables, statement))
