"""Shared fixtures for the Spark session and the input table directories."""

import pytest

from shelfwise.session import build_session
from shelfwise.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_rows
from tests.support import get_shared_data_dir, write_table


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shelfwise tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Capturing each expression's Python call site costs more than processing most test data.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "3g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return get_shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_rows().items():
        write_table(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)
