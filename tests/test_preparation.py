"""Tests for cleaning, ID dictionaries, splits and the persisted ratings table."""

from datetime import UTC, datetime

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.operators.dictionaries import IdDictionaries, UnknownIdError, index_ids
from shelfwise.operators.events import split_by_arrival
from shelfwise.operators.ratings_table import RatingsTable
from shelfwise.operators.sides import SIDES
from shelfwise.plans import (
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiling,
)
from shelfwise.plans.inputs import load_cleaned_ratings
from shelfwise.plans.inputs_sql import CLEANED_RATINGS
from shelfwise.sources.store import Store
from shelfwise.sources.tables import SCHEMAS, create_literal_df, read_tables
from tests.support import assert_same_rows, query, collect_sorted_rows

CLEANED_RATINGS_SQL = (
    f"WITH {CLEANED_RATINGS} SELECT user_id, isbn, rating::FLOAT AS rating FROM cleaned"
)


def shuffle_rows(df):
    return df.repartition(5).sortWithinPartitions(F.rand())


def test_min_support_filter_is_single_pass_and_counts_null_ids(spark):
    rows = [
        (1, "A", 5),
        (1, "A", 8),
        (1, "B", 7),
        (2, "A", 9),
        (2, "C", 4),
        (3, "B", 6),
    ]
    rows += [(3, "C", 0), (4, "A", None)]
    expected = [(1, "A", 8), (1, "B", 7), (2, "A", 9)]
    for extra_rows, extra_expected in (([], []), ([(None, "C", 3)], [(2, "C", 4)])):
        ratings = create_literal_df(spark, rows + extra_rows, SCHEMAS["book_ratings"])
        assert (
            collect_sorted_rows(cleaning.clean_ratings(ratings, 2, 2))
            == expected + extra_expected
        )


@pytest.mark.parametrize("side", SIDES, ids=lambda side: side.kind)
def test_indices_match_string_indexer(spark, small_tables, side):
    ratings = load_cleaned_ratings(spark, small_tables)
    labels = StringIndexer(inputCol=side.key, outputCol="index").fit(ratings).labels
    assert [
        str(row[0]) for row in index_ids(ratings, side).orderBy(side.index).collect()
    ] == labels


def test_encoding_unseen_id_raises(spark):
    schema = "user_id bigint, isbn string, rating bigint"
    dictionaries = IdDictionaries.fit(create_literal_df(spark, [(1, "A", 5)], schema))
    with pytest.raises(Exception, match="unseen_book"):
        dictionaries.encode(create_literal_df(spark, [(1, "B", 5)], schema)).collect()


def test_new_ratings_are_encoded_with_saved_dictionaries(spark, odd_tables, tmp_path):
    dictionary_dir = str(tmp_path / "dictionaries")
    output_dir = str(tmp_path / "encoded")
    preparation.prepare_ratings(spark, odd_tables, dictionary_dir)
    with pytest.raises(UnknownIdError):
        preparation.encode_new_ratings(
            spark, odd_tables, output_dir, dictionary_dir, strict=True
        )
    assert not Store(spark, output_dir).versions()

    result = preparation.encode_new_ratings(
        spark, odd_tables, output_dir, dictionary_dir
    )
    assert_same_rows(result, query(odd_tables, preparation_sql.ENCODE_NEW_RATINGS))
    quarantine = Store(spark, output_dir).read("quarantine")
    assert_same_rows(
        quarantine.select(*result.columns), result.where("status <> 'encoded'")
    )


def test_extend_id_dictionaries_is_idempotent(spark, odd_tables, tmp_path):
    expected = query(odd_tables, preparation_sql.EXTEND_ID_DICTIONARIES)
    assert any(expected["is_new"].to_pylist())
    for _ in range(2):
        extended = preparation.extend_id_dictionaries(spark, odd_tables, str(tmp_path))
        assert_same_rows(extended, expected)


def test_upsert_handles_out_of_order_replayed_and_failed_batches(
    spark, odd_tables, tmp_path
):
    history, events = read_tables(spark, odd_tables, "book_ratings", "rating_events")
    table = RatingsTable(Store(spark, str(tmp_path)))
    table.start_from(history)
    early_batch, late_batch = split_by_arrival(events, 2)
    table.merge(late_batch)
    snapshot = table.read().toArrow()
    with pytest.raises(Exception, match="stopped"):
        table.merge(early_batch.where(F.raise_error("stopped").isNull()))
    assert_same_rows(table.read(), snapshot)

    table.log.merge_every = 2
    for batch in (early_batch, late_batch, early_batch):
        table.merge(batch)
    assert table.log.superseded()
    assert_same_rows(table.read(), query(odd_tables, loading_sql.RATINGS_UPSERT))


def test_load_saves_valid_lines_and_quarantines_rejected_lines(
    spark, odd_tables, tmp_path
):
    for _ in range(2):
        lines = loading.rating_dump_load(spark, odd_tables, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert_same_rows(
        store.read("ratings"), lines.where("status = 'loaded'").drop("status")
    )
    rejected_sql = f"""
        SELECT d.*, status FROM rating_dump d JOIN ({loading_sql.RATING_DUMP_LOAD}) USING (line_id)
        WHERE status <> 'loaded'
    """
    assert_same_rows(store.read("quarantine"), query(odd_tables, rejected_sql))


def test_profile_report_has_run_date_and_histograms_sum_to_total(
    spark, odd_tables, tmp_path
):
    start_date = datetime.now(UTC).date()
    profiling.profile_report(spark, odd_tables, str(tmp_path))
    report = Store(spark, str(tmp_path)).read("report").toPandas()
    assert (
        set(report["source_name"]) == {odd_tables}
        and (report["report_date"] >= start_date).all()
    )
    (total,) = report.query("section == 'totals' and label == 'ratings'")["n"]
    for section in ("user_histogram", "book_histogram"):
        histogram = report[report["section"] == section]
        assert (histogram["label"].astype(int) * histogram["n"]).sum() == total
