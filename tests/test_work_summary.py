"""Test that per-work rating aggregation scales its task count with the number of ratings."""

import re

from shelfwise.operators import joins, summaries
from shelfwise.sources.tables import create_literal_df
from tests.support import get_executed_plan, collect_sorted_rows


def test_counts_user_once_across_two_salted_editions(spark, monkeypatch):
    n_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    pairs_df = spark.range(100 * n_tasks).selectExpr(
        "id div 2 AS user_id", "string(id % 2) AS isbn", "4 + id % 2 AS rating"
    )
    editions_df = create_literal_df(
        spark, zip("012", "000"), "isbn string, work_isbn string"
    )
    works_df = summaries.summarize_works(pairs_df, editions_df)
    assert collect_sorted_rows(works_df) == [("0", 3, 100 * n_tasks, 50 * n_tasks, 5.0)]
    assert re.search(
        rf"hashpartitioning\(isbn#\d+, slice#\d+L, {n_tasks}\)",
        get_executed_plan(works_df),
    )
