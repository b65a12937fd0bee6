"""Tests that every job with a SQL equivalent matches DuckDB on sample, edge-case and empty data."""

import pytest

from offblock.cli import discover_jobs
from offblock.plans import sql as plan_sql
from offblock.reports import sql as report_sql
from offblock.streaming import sql as stream_sql
from tests.tables import assert_same_table, run_sql

JOBS = discover_jobs()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (report_sql, plan_sql)
    for name in JOBS
    if hasattr(module, name.upper())
} | {
    "stream_null_profile": stream_sql.NULL_PROFILE,
    "stream_airport_daily_delay": stream_sql.AIRPORT_DAILY_DELAY,
    "stream_forecast_errors": stream_sql.DAILY_FORECAST_ERRORS,
    "stream_upsert_results": stream_sql.LATEST_RUN_REPORTS,
}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_same_table(
        JOBS[name](spark, empty_dir), run_sql(empty_dir, STATEMENTS[name])
    )
