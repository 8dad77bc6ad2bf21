"""Unit tests for column expressions, using hand-picked values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import dates, numeric, text
from shelfwise.functions.isbn import repair_isbn
from shelfwise.sources.tables import create_literal_df


def check(spark, column_fn, expected, data_type="string"):
    input_df = create_literal_df(spark, zip(expected), f"value {data_type}")
    assert [
        row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
    ] == list(expected.values())


def test_sanitize_label_replaces_line_breaks_and_pipes(spark):
    check(spark, text.sanitize_label, {"a|b\nc\r": "a¦b c ", "\t": "\t", None: ""})


def test_short_title_truncates_by_code_point(spark):
    expected = {
        "abcdefghijklmnop": "abcdefghijkl",
        "🌙" * 13: "🌙" * 12,
        "": "",
        None: "Unknown",
    }
    check(spark, text.short_title, expected)


def test_country_is_parsed_from_last_location_field(spark):
    check(
        spark,
        text.country_of,
        {"a, b, Norra ": "norra", "a, ": None, "norra": None, None: None},
    )


def test_fold_accents_handles_composed_and_decomposed_forms(spark):
    expected = {
        "Étude": "etude",
        "Étude": "etude",
        "Søren Łuß": "soren luss",
        "Ά": "α",
    }
    check(spark, text.fold_accents, expected)


def test_isbn_repair(spark):
    # Synthetic formatting variants and typos of one valid ISBN.
    valid_isbn = "080442957X"
    repairable = [valid_isbn, "ISBN 0-8044-2957-x", "80442957X", "978-0-8044-2957-3"]
    invalid = [
        "0804429571",
        "9780804429574",
        "9790804429572",
        "42957X",
        "X804429570",
        "",
        None,
    ]
    expected = dict.fromkeys(repairable, valid_isbn) | dict.fromkeys(invalid)
    check(spark, repair_isbn, expected)
    check(spark, lambda raw_isbn: repair_isbn(repair_isbn(raw_isbn)), expected)


def test_day_and_week_boundaries_use_utc(spark):
    sunday_night = datetime(2025, 3, 9, 23, 59, 59, 999_999, tzinfo=UTC)
    monday = datetime(2025, 3, 10, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    expected_days = {ts: ts.date() for ts in (sunday_night, monday, before_epoch)}
    check(spark, dates.utc_day, expected_days, "timestamp")
    expected_weeks = {sunday_night: date(2025, 3, 3), monday: date(2025, 3, 10)}
    check(spark, dates.utc_week, expected_weeks, "timestamp")


@pytest.mark.parametrize("length", [3, 20, 50])
def test_dot_product_supports_any_vector_length(spark, length):
    vector = [0.5 * i for i in range(length)]
    rows = [(vector, vector), (vector, None), (None, vector)]
    pairs = create_literal_df(spark, rows, "a array<float>, b array<float>")
    products = [product for (product,) in pairs.select(numeric.dot("a", "b")).collect()]
    assert products == [sum(weight**2 for weight in vector), None, None]


def test_pooled_rmse_matches_overall_rmse(spark):
    rows = [(1, 8, 5.0), (1, 6, 10.0), (2, 7, 7.0)]
    scored = create_literal_df(
        spark, rows, "user_id int, rating int, prediction double"
    )
    per_user = scored.groupBy("user_id").agg(
        numeric.rmse().alias("rmse"), F.count("*").alias("n")
    )
    assert scored.agg(numeric.rmse(), numeric.mae()).first() == pytest.approx(
        (2.886751, 7 / 3)
    )
    assert per_user.agg(numeric.pooled_rmse("rmse", "n")).first()[0] == pytest.approx(
        2.886751
    )
