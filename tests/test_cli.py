"""Test the command-line interface."""

from shelfwise import cli
from shelfwise.plans.profiling_sql import TOP_USERS
from shelfwise.sources.store import Store
from tests.support import assert_same_rows, query


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_keyword_parameters_become_options():
    parse_args = cli.build_parser().parse_args
    assert parse_args(["encode_new_ratings", "in", "--strict"]).strict is True
    assert parse_args(["rating_matrix_wide", "in", "--n-books", "3"]).n_books == 3
    assert (
        parse_args(["model_blend", "in", "--cutoff", "2025-01-02T00:00Z"]).cutoff.day
        == 2
    )


def test_main_saves_and_prints_job_result(
    spark, odd_tables, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["top_users", odd_tables, "--output-dir", str(tmp_path)])
    assert "user_id" in capsys.readouterr().out
    assert_same_rows(
        Store(spark, str(tmp_path)).read("top_users"), query(odd_tables, TOP_USERS)
    )
