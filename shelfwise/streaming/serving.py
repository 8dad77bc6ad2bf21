"""Streaming job that serves each recommendation request exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.book_blocks import BookBlocks
from shelfwise.operators.events import deduplicate_feed
from shelfwise.operators.factors import Factors
from shelfwise.operators.recommend import answer_requests
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.store import Store, Version
from shelfwise.streaming.running import write_stream_to_changelog

RESPONSES = ChangelogTable(
    "responses",
    "request_id bigint, user_id bigint, model_name string, status string, isbns array<string>",
)


def start(
    requests: DataFrame, factors: Factors, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate requests by ``request_id`` and append a response for each one."""
    books = BookBlocks.of(factors.books).materialized()

    def process_batch(new_requests: DataFrame, version: Version) -> None:
        RESPONSES.write(version, answer_requests(new_requests, factors.users, books))

    unique_requests = deduplicate_feed(
        requests.select("request_id", "user_id", "model_name"), "request_id"
    )
    return write_stream_to_changelog(
        unique_requests, Changelog(store, [RESPONSES]), process_batch, every
    )


def read(store: Store) -> DataFrame:
    """Return all responses written so far."""
    return Changelog(store, [RESPONSES]).read(RESPONSES)
