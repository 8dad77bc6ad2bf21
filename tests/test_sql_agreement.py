"""Test that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from shelfwise.cli import discover_jobs
from tests.support import assert_same_rows, query


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["small_tables", "odd_tables", "empty_tables"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job = JOBS_WITH_SQL[name]
    assert_same_rows(job(spark, data_dir), query(data_dir, get_reference_sql(job)))
