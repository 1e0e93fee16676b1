"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

from pathlib import Path

import pytest

import courselake
from courselake.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    run_checks_concurrently,
    large_table_paths,
    settings,
)

JOBS_WITH_SQL = [
    name
    for name in JOBS
    if any(Path(courselake.__file__).parent.glob(f"*/sql/{name}.sql"))
]


def compare_jobs_with_sql(request, spark, folder):
    return run_checks_concurrently(
        request,
        lambda name: assert_matches_sql(JOBS[name](spark, folder), folder, name),
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, medium):
    return compare_jobs_with_sql(request, spark, medium)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_folder):
    with large_table_paths(spark), settings(
        spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return compare_jobs_with_sql(request, spark, awkward_folder)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_folder):
    return compare_jobs_with_sql(request, spark, empty_folder)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_export(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_skew_handling_and_non_utc_time_zone(
    on_awkward, name
):
    on_awkward[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()
