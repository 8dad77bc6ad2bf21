"""Track when users and books reach the minimum number of ratings needed for modelling."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.cleaning import MIN_SUPPORT
from shelfwise.operators.events import filter_explicit_events
from shelfwise.operators.ranking import top_k
from shelfwise.operators.sides import PAIR_KEY, explode_by_side
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.store import Store
from shelfwise.streaming.running import (
    ARRIVALS,
    create_bootstrap_stream,
    write_stream_to_changelog,
)
from shelfwise.streaming.state import BEFORE_THE_FEED, fold_by_key, leading_rows

_ID = ["kind", "id"]
_EARLIEST_FIRST = [("at", "ascending"), ("partner", "ascending")]
REACHED = ChangelogTable(
    ARRIVALS,
    "kind string, id string, n_before bigint, reached_at timestamp",
    key=tuple(_ID),
)


def start(
    events: DataFrame,
    known_pairs: DataFrame,
    store: Store,
    every: str | None = None,
    min_count: int = MIN_SUPPORT,
) -> list[StreamingQuery]:
    """Track each id's ``min_count`` earliest partners (a user's books or a book's users) in state.

    The state is bootstrapped from ``known_pairs`` on the first start. This bounded list suffices:
    a late event can only move a partner earlier, and a redelivered event has no effect.
    """
    initial_partners = top_k(explode_by_side(known_pairs), _ID, ["partner"], min_count)
    initial_partners = initial_partners.select(
        *_ID, F.lit(BEFORE_THE_FEED).alias("at"), "partner"
    )
    ratings = explode_by_side(
        filter_explicit_events(events).dropna(subset=[*PAIR_KEY, "rated_at"])
    )
    ratings = ratings.select(*_ID, F.unix_micros("rated_at").alias("at"), "partner")

    def keep_earliest_partners(batch: pa.RecordBatch) -> pa.RecordBatch:
        deduplicated = leading_rows(batch, [*_ID, "partner"], _EARLIEST_FIRST)
        return leading_rows(deduplicated, _ID, _EARLIEST_FIRST, min_count)

    def update_partners(
        state: tuple | None, new_rows: Iterator[tuple]
    ) -> tuple[tuple, tuple | None]:
        first_seen = {}
        for event_time, partner in sorted([*zip(*state or ()), *new_rows]):
            first_seen.setdefault(partner, event_time)
        times = list(first_seen.values())[:min_count]
        partners = list(first_seen)[:min_count]
        reached = len(times) == min_count and times[-1] != BEFORE_THE_FEED
        return (times, partners), (
            (times.count(BEFORE_THE_FEED), times[-1]) if reached else None
        )

    updates = fold_by_key(
        create_bootstrap_stream(initial_partners, store).union(ratings),
        _ID,
        keep_earliest_partners,
        update_partners,
        state_schema="times array<bigint>, partners array<string>",
        output_schema="n_before bigint, reached_at bigint",
    )
    updates = updates.withColumn("reached_at", F.timestamp_micros("reached_at"))
    return write_stream_to_changelog(updates, Changelog(store, [REACHED]), None, every)


def read(store: Store) -> DataFrame:
    """Return ``kind``, ``id``, ``n_before`` and ``reached_at`` for ids that reached min support."""
    return Changelog(store, [REACHED]).read(REACHED)
