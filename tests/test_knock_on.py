"""Tests for tracing knock-on delays to their root flight through an aircraft's same-day legs."""

from offblock.reports import sql as report_sql
from offblock.reports.knock_on import trace_knock_on_delays
from offblock.schema import FLIGHT_TYPES
from tests.tables import assert_same_table, make_record, run_sql, write_rows


def test_traces_long_branching_and_broken_delay_chains(spark, tmp_path):
    legs = [
        make_record(
            flight_id=n, CRSDepTime=10 * n, LateAircraftDelay=None if n == 20 else 2.0
        )
        for n in range(23)
    ]
    legs += [
        legs[21] | {"flight_id": -1},
        legs[5] | {"flight_id": 50, "Tail_Number": None},
    ]
    write_rows(tmp_path / "flights.parquet", legs, FLIGHT_TYPES)
    traced_df = trace_knock_on_delays(spark, str(tmp_path))
    selected_df = traced_df.select(
        "flight_id", "n_hops", "root_flight_id", "root_knock_on_minutes"
    )
    rows_by_id = {row[0]: row[1:] for row in selected_df.collect()}
    assert rows_by_id[0] == rows_by_id[50] == (0, None, None) and 20 not in rows_by_id
    assert [rows_by_id[flight_id] for flight_id in (19, -1, 21, 22)] == [
        (19, 0, 38.0),
        (1, 20, 6.0),
        (1, 20, 6.0),
        (2, 20, 6.0),
    ]
    assert_same_table(traced_df, run_sql(tmp_path, report_sql.TRACE_KNOCK_ON_DELAYS))
