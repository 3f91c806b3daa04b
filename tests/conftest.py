"""Shared fixtures for the Spark session and the test fleet datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from snapfleet.functions.times import freeze_clock
from snapfleet.session import session_builder
from tests.fleets import NOW, make_edge_case_fleet, write_fleet
from tests.helpers import collect_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a half-hour offset and a DST transition in March exposes any reliance on UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        session_builder("tests")
        .master("local[*,2]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    freeze_clock(NOW)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to the sample fleet of about 50 servers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory):
    """Write a small random fleet full of edge cases and return its path."""
    return write_fleet(
        tmp_path_factory.mktemp("hostile"), **make_edge_case_fleet(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_fleet(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["hostile", "sample"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Provide a function that returns the result rows of a `query` on a folder.

    On small tables a query leaves most cores idle, so the first call for a folder also submits
    the queries of the module's other selected tests to run concurrently.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    queries = dict.fromkeys(
        test.callspec.params["query"] for test in tests if "query" in test.fixturenames
    )
    pool, futures = ThreadPoolExecutor(4), {}

    def run_query(query, folder):
        return collect_rows(query(spark, folder))

    def get_result(query, folder):
        if folder not in futures:
            futures[folder] = {
                query_fn: pool.submit(run_query, query_fn, folder)
                for query_fn in queries
            }
        return futures[folder][query].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
