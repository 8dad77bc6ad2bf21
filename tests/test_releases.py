"""Tests for published artifacts: the clean database, exported models and promoted versions."""

import numpy as np
import pytest

from shelfwise.operators import clean_database
from shelfwise.operators.factors import Factors
from shelfwise.operators.registry import compare_models
from shelfwise.plans import loading
from shelfwise.sources.store import Store
from shelfwise.sources.tables import SCHEMAS, create_literal_df
from tests.support import query, collect_sorted_rows, write_table

CUTOFF = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"


@pytest.fixture
def dirty_database(spark, tmp_path):
    """Write synthetic tables in which one book's ISBN appears in several formats."""
    books = [
        ("0-306-40615-2", "Full", "Author"),
        ("306406152", "Bare"),
        ("0306406153", "Mistyped"),
    ]
    ratings = [(1, "9780306406157", 9), (1, "0306406152", 4), (1, "0306406152", 11)]
    ratings += [(2, "0306406152", 5), (None, "junk", 5), (1, "080442957X", 5)]
    write_table(tmp_path, "books", books)
    write_table(
        tmp_path,
        "book_users",
        [(1, "here", 30), (1, "here", 30), (1,), (None, "there")],
    )
    write_table(tmp_path, "book_ratings", ratings)
    return str(tmp_path)


def test_every_source_row_is_published_or_quarantined(spark, dirty_database, tmp_path):
    loading.publish_clean_database(spark, dirty_database, str(tmp_path / "out"))
    store = Store(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(store.read("book_ratings")) == [(1, "0306406152", 9)]
    assert collect_sorted_rows(store.read("book_users")) == [(1, "here", 30)]
    assert collect_sorted_rows(store.read("books")) == [
        ("0306406152", "Full", "Author", *[None] * 5)
    ]
    assert collect_sorted_rows(
        store.read("quarantine").select("table_name", "reason", "user_id", "isbn")
    ) == [
        ("book_ratings", "bad_rating", 1, "0306406152"),
        ("book_ratings", "repeated", 1, "0306406152"),
        ("book_ratings", "unknown_book", 1, "080442957X"),
        ("book_ratings", "unknown_user", None, "junk"),
        ("book_ratings", "unknown_user", 2, "0306406152"),
        ("book_users", "null_user", None, None),
        ("book_users", "repeated", 1, None),
        ("book_users", "repeated", 1, None),
        ("books", "bad_isbn", None, "0306406153"),
        ("books", "repeated", None, "306406152"),
    ]


def test_failed_integrity_check_blocks_publish(
    spark, dirty_database, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        clean_database.SortedDatabase, "clean_tables", lambda self: vars(self)
    )
    with pytest.raises(clean_database.IntegrityError, match="book_users: repeated_key"):
        loading.publish_clean_database(spark, dirty_database, str(tmp_path / "out"))
    assert not Store(spark, str(tmp_path / "out")).versions()


def test_compare_models_uses_only_ratings_scored_by_both(spark):
    def make_model(books):
        users = create_literal_df(spark, [(1, "m", [1.0])], SCHEMAS["user_factors"])
        books = [(isbn, "m", [weight]) for isbn, weight in books.items()]
        return Factors(users, create_literal_df(spark, books, SCHEMAS["book_factors"]))

    ratings = [
        (1, "both", 5),
        (1, "old", 5),
        (1, "new", 5),
        (1, "new", 5),
        (2, "both", 5),
    ]
    ratings = create_literal_df(
        spark, ratings, "user_id bigint, isbn string, rating bigint"
    )
    old_model = make_model({"both": 8.0, "old": 5.0})
    new_model = make_model({"both": 4.0, "new": 50.0})
    assert collect_sorted_rows(
        compare_models(old_model, new_model, ratings, ["m", "absent"])
    ) == [
        ("absent", 0, 0, 0, None, None, False),
        ("m", 2, 3, 1, 3.0, 1.0, True),
    ]
