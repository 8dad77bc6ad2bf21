"""Streaming results do not depend on arrival order, batch boundaries, stops or replays."""

import shutil
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfwise.operators.sides import BOOK, USER
from shelfwise.plans import live, live_sql, loading_sql
from shelfwise.plans.inputs_sql import LATEST_RATING_EVENTS
from shelfwise.session import settings
from shelfwise.sources.changelog import Changelog
from shelfwise.sources.folders import Folder
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_tables
from shelfwise.streaming import book_averages, followups, histograms, live_lists, state
from shelfwise.streaming.running import read_table_stream
from tests.odd_tables import START
from tests.support import (
    assert_same_rows,
    frame,
    query,
    collect_sorted_rows,
    write_table,
)
from tests.test_scale import CLUSTER_LIKE_CONFIG
from tests.test_structure import solve_ridge_vectors, load_factor_vectors

STREAM_TABLES = ("rating_events", "rec_requests")
JOBS = [
    getattr(live, name.lower()) for name in vars(live_sql) if name.startswith("STREAM_")
]


class StreamSources:
    """A folder of input tables whose feeds arrive in three randomly mixed parts."""

    def __init__(self, source: str, folder: Path) -> None:
        self.source, self.folder = Path(source), folder
        feeds = shutil.ignore_patterns(*(f"{feed}.parquet" for feed in STREAM_TABLES))
        shutil.copytree(source, folder, ignore=feeds)

    def deliver(self, part: int) -> None:
        for feed in STREAM_TABLES:
            rows = pq.read_table(self.source / f"{feed}.parquet")
            chosen = np.random.default_rng(0).permutation(rows.num_rows)[part::3]
            target = self.folder / f"{feed}.parquet"
            target.mkdir(exist_ok=True)
            # A file must appear whole, so it is written under a name that the stream ignores.
            pq.write_table(rows.take(chosen), target / "_incoming")
            (target / "_incoming").rename(target / f"part-{part}.parquet")


@pytest.fixture
def feeds(odd_tables, tmp_path):
    return StreamSources(odd_tables, tmp_path / "in")


def append_to_stream_source(folder: Path, feed: str, rows: list[tuple]) -> None:
    write_table(folder / f"{feed}.parquet", feed, rows, name=f"from-{rows[0][0]}")


def remove_last_checkpoint_commit(output: Path) -> None:
    """Leave the checkpoints as a stop between the sink's commit and Spark's own would."""
    for commits in output.glob("_stream/*/commits"):
        last = max(int(file.name) for file in commits.glob("[0-9]*"))
        for file in [*commits.glob(f".{last}.*"), commits / str(last)]:
            file.unlink()


@pytest.mark.parametrize("job", JOBS)
def test_restarts_and_replays_neither_lose_nor_double_rows(spark, feeds, tmp_path, job):
    output = tmp_path / "out"
    for part in range(3):
        feeds.deliver(part)
        result = job(spark, str(feeds.folder), str(output))
        remove_last_checkpoint_commit(output)
    assert_same_rows(
        result, query(feeds.source, getattr(live_sql, job.__name__.upper()))
    )


def test_live_lists_equal_a_refit_on_the_final_ratings(spark, feeds, tmp_path):
    for part in range(3):
        feeds.deliver(part)
        lists = live.stream_live_recommendations(
            spark, str(feeds.folder), str(tmp_path / "out")
        )
        remove_last_checkpoint_commit(tmp_path / "out")

    books = load_factor_vectors(feeds.source, BOOK)
    changes = frame(feeds.source, f"WITH {LATEST_RATING_EVENTS} FROM standing")
    held = frame(feeds.source, loading_sql.RATINGS_UPSERT)
    active = changes[changes["isbn"].isin(books)]["user_id"]
    held = held[held["user_id"].isin(active) & held["isbn"].isin(books)]
    rated = held[held["book_rating"] > 0].rename(columns={"book_rating": "rating"})
    expected = []
    for user, vector in sorted(solve_ridge_vectors(rated, USER, books).items()):
        unheld = books.keys() - set(held[held["user_id"] == user]["isbn"])
        ranked = enumerate(
            sorted((-round(books[isbn] @ vector, 9), isbn) for isbn in unheld), 1
        )
        expected += [
            (user, n, isbn, pytest.approx(-s, abs=1e-8)) for n, (s, isbn) in ranked
        ][:10]
    assert collect_sorted_rows(lists) == expected != []


def test_a_user_who_withdraws_everything_loses_their_list(spark, tmp_path):
    write_table(tmp_path, "book_factors", [(isbn, "ibcf", [1.0]) for isbn in "abc"])
    write_table(tmp_path, "book_ratings", [(1, "c", 0), (2, "a", 9)])
    events = [
        (1, 1, "a", 11, "rate", START, START),
        (2, 1, "a", None, "remove", START, START),
    ]
    for event, expected in zip(events, ([(1, 1, "b", pytest.approx(10))], [])):
        append_to_stream_source(tmp_path, "rating_events", [event])
        lists = live.stream_live_recommendations(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert collect_sorted_rows(lists) == expected


@pytest.mark.parametrize(
    "job",
    [
        live.stream_book_averages,
        live.stream_profile_histograms,
        live.stream_support_reached,
        live.stream_request_followups,
    ],
)
def test_a_small_batch_reads_little_after_a_long_history(
    spark, tmp_path, monkeypatch, job
):
    def deliver(numbers):
        times = {n: START + timedelta(days=n // 10) for n in numbers}
        events = [
            (n, n % 50, f"b{n % 60}", 5, "rate", at, at) for n, at in times.items()
        ]
        append_to_stream_source(tmp_path, "rating_events", events)
        append_to_stream_source(
            tmp_path, "rec_requests", [(n, n % 50, "m", times[n]) for n in times]
        )
        return job(spark, str(tmp_path), str(tmp_path / "out"))

    write_table(tmp_path, "book_ratings", [])
    deliver(range(300))
    opened, read = [], Changelog.read

    def watched(*arguments, **options):
        opened.append(read(*arguments, **options))
        return opened[-1]

    monkeypatch.setattr(Changelog, "read", watched)
    assert_same_rows(
        deliver([300]), query(tmp_path, getattr(live_sql, job.__name__.upper()))
    )
    by_the_batch = [file for table in opened[:-1] for file in table.inputFiles()]
    assert sum(pq.read_metadata(file).num_rows for file in by_the_batch) <= 20


def test_a_busy_accounts_stored_requests_are_spread_over_tasks(spark):
    requests = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS request_id",
        "if(id % 3 = 0, 0, id) AS user_id",
        "timestamp_millis(id) AS requested_at",
    )
    log = Changelog(Store(spark), [followups.FOLLOWUPS])
    with settings(spark, CLUSTER_LIKE_CONFIG):
        with log.batch("requests") as version:
            followups.FOLLOWUPS.write(version, requests)
        user_days = followups._get_user_day_keys(requests, "requested_at", other_day=-1)
        reopened = followups._read_for_user_days(log, followups.FOLLOWUPS, user_days)
        tasks = reopened.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("request_id")
        )
        sizes = [size for _, size, _ in tasks.collect()]
    assert sum(sizes) == 90_000 and max(sizes) < 90_000 / 10


def test_a_batch_that_stops_before_its_commit_is_redone(
    spark, feeds, tmp_path, monkeypatch
):
    def run():
        return live.stream_model_error(spark, str(feeds.folder), str(tmp_path / "out"))

    def stop(*_):
        raise RuntimeError("stopped")

    feeds.deliver(0)
    run()
    feeds.deliver(1)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(Folder, "add_marker", stop)
        run()
    feeds.deliver(2)
    assert_same_rows(run(), query(feeds.source, live_sql.STREAM_MODEL_ERROR))


def test_a_running_job_keeps_its_table_current(spark, feeds, tmp_path):
    feeds.deliver(0)
    store = Store(spark, str(tmp_path / "out"))
    events = read_table_stream(spark, str(feeds.folder), "rating_events")
    (running,) = book_averages.start(events, store, every="100 milliseconds")
    try:
        for part in (1, 2):
            feeds.deliver(part)
            running.processAllAvailable()
            expected = query(feeds.folder, live_sql.STREAM_BOOK_AVERAGES)
            assert_same_rows(book_averages.read(store), expected)
    finally:
        running.stop()


def test_state_is_on_disk_and_a_storm_of_copies_is_thinned_out_first(spark, tmp_path):
    write_table(
        tmp_path, "rating_events", [(1, 1, "a", 5, "rate", START, START)] * 50_000
    )
    events = read_table_stream(spark, str(tmp_path), "rating_events")
    store = Store(spark)
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        (finished,) = histograms.start(events, store)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    finished.awaitTermination()
    ids = {each.operatorName: each for each in finished.lastProgress.stateOperators}[
        "dedupe"
    ]
    assert ids.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert "rocksdbPutCount" in ids.customMetrics
    assert ids.customMetrics["numDroppedDuplicateRows"] < 50
    assert collect_sorted_rows(histograms.read(store)) == [
        ("book", 1, 1),
        ("user", 1, 1),
    ]


def test_accepted_events_are_divided_by_day(spark, odd_tables, tmp_path):
    events = live.stream_ingest_ratings(spark, odd_tables, str(tmp_path))
    accepted = events.filter("status = 'accepted'").collect()
    days = {f"received_day={event.received_day}" for event in accepted}
    assert {
        folder.name for folder in (tmp_path / "accepted").glob("received_day=*")
    } == days


def test_many_users_share_a_few_rows_of_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "STATE_BUCKETS", 3)
    write_table(tmp_path, "book_factors", [(isbn, "ibcf", [1.0]) for isbn in "abc"])
    write_table(
        tmp_path, "book_ratings", [(user, "bc"[user % 2], 0) for user in range(100)]
    )
    write_table(
        tmp_path,
        "rating_events",
        [(n, n, "a", 11, "rate", START, START) for n in (1, 2)],
    )
    events = read_table_stream(spark, str(tmp_path), "rating_events")
    store = Store(spark)
    known = read_tables(spark, str(tmp_path), "book_ratings", "book_factors")
    (finished,) = live_lists.start(events, *known, store)
    finished.awaitTermination()
    assert [each.numRowsTotal for each in finished.lastProgress.stateOperators] == [3]
    score = pytest.approx(10)
    assert collect_sorted_rows(live_lists.read(store)) == [
        (1, 1, "b", score),
        (2, 1, "c", score),
    ]
