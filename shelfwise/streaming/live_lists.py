"""Streaming recommendations for each active user, recomputed whenever their ratings change."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.book_blocks import BookBlocks
from shelfwise.operators.events import to_rating_changes
from shelfwise.operators.joins import counted_join
from shelfwise.operators.least_squares import solve_vectors
from shelfwise.operators.recommend import LIST_LENGTH
from shelfwise.operators.sides import PAIR_KEY, USER
from shelfwise.operators.specs import LOW_RANK, ModelSpec
from shelfwise.operators.top_scores import top_scores
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.store import Store, Version
from shelfwise.streaming.running import (
    create_bootstrap_stream,
    write_stream_to_changelog,
)
from shelfwise.streaming.state import (
    BEFORE_THE_FEED,
    LATEST_FIRST,
    fold_by_key,
    leading_rows,
)

LIVE_LISTS = ChangelogTable(
    "live_lists",
    "user_id bigint, books array<struct<place: int, isbn: string, score: double>>",
    key=("user_id",),
)

# Tombstone for a deleted rating. It cannot collide, as the state clamps non-positive ratings to 0.
_DELETED_RATING = -1


def start(
    events: DataFrame,
    history: DataFrame,
    book_factors: DataFrame,
    store: Store,
    every: str | None = None,
    spec: ModelSpec = LOW_RANK,
    n: int = LIST_LENGTH,
) -> list[StreamingQuery]:
    """Refit the factors of users whose ratings changed and recommend books they have not rated.

    A user's state is their latest rating of each book in the model, so it is bounded by the model's
    size. It is bootstrapped from ``history``. A model with other books needs a new output folder.
    """
    books = book_factors.filter(F.col("model_name") == spec.name)
    blocks = BookBlocks.of(books).materialized()
    filter_to_model_books = partial(
        counted_join,
        right=books.select("isbn"),
        right_rows=books.count(),
        on="isbn",
        how="semi",
    )
    raw_rating = F.col("book_rating")
    rating = F.when(raw_rating.isNull(), _DELETED_RATING).otherwise(
        F.greatest(raw_rating, F.lit(0))
    )
    initial_ratings = filter_to_model_books(
        history.dropna(subset=[*PAIR_KEY, "book_rating"])
    ).groupBy(*PAIR_KEY)
    initial_ratings = initial_ratings.agg(
        F.lit(BEFORE_THE_FEED).alias("at"),
        F.lit(0).cast("long").alias("event_id"),
        F.max(rating).alias("rating"),
    )
    changes = filter_to_model_books(to_rating_changes(events))
    changes = changes.select(*PAIR_KEY, F.unix_micros("rated_at"), "event_id", rating)
    user_ratings = fold_by_key(
        create_bootstrap_stream(initial_ratings, store).union(changes),
        ["user_id"],
        partial(leading_rows, key=PAIR_KEY, order=LATEST_FIRST),
        _update_user_ratings_state,
        "isbns array<string>, times array<bigint>, events array<bigint>, ratings array<bigint>",
        output_schema="isbn array<string>, rating array<bigint>",
    )

    def process_batch(changed_users: DataFrame, version: Version) -> None:
        n_rated = F.size(F.filter("rating", lambda value: value > 0)).cast("long")
        with_counts = changed_users.withColumn("n_user", n_rated)
        ratings = with_counts.select(
            "user_id", "n_user", F.inline(F.arrays_zip("isbn", "rating"))
        )
        users = solve_vectors(ratings.filter("rating > 0"), USER, books, spec.penalty)
        users = users.withColumn("model_name", F.lit(spec.name))
        top_books = top_scores(
            users, blocks, "user_id", n, seen=ratings, rounded=True
        ).groupBy("user_id")
        recommendations = top_books.agg(
            F.collect_list(F.struct("place", "isbn", "score")).alias("books")
        )
        LIVE_LISTS.write(
            version,
            changed_users.select("user_id").join(recommendations, "user_id", "left"),
        )

    return write_stream_to_changelog(
        user_ratings, Changelog(store, [LIVE_LISTS]), process_batch, every
    )


def read(store: Store) -> DataFrame:
    """Return the current recommendations as ``user_id``, ``place``, ``isbn`` and ``score``."""
    return (
        Changelog(store, [LIVE_LISTS])
        .read(LIVE_LISTS)
        .select("user_id", F.inline("books"))
    )


def _update_user_ratings_state(
    state: tuple | None, arrived: Iterator[tuple]
) -> tuple[tuple, tuple | None]:
    """Upsert changes into the state and emit the current ratings if a live event was applied."""
    latest_by_isbn = {entry[0]: entry for entry in zip(*state or ())}
    changed = False
    for entry in arrived:
        isbn, event_time, *_ = entry
        if entry > latest_by_isbn.get(isbn, ()):
            latest_by_isbn[isbn], changed = (
                entry,
                changed or event_time != BEFORE_THE_FEED,
            )
    active_ratings = {
        isbn: rating
        for isbn, *_, rating in latest_by_isbn.values()
        if rating != _DELETED_RATING
    }
    output = (list(active_ratings), list(active_ratings.values())) if changed else None
    return tuple(map(list, zip(*latest_by_isbn.values()))), output
