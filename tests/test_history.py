"""Tests for flight history features, using synthetic rows that cover boundary conditions."""

from datetime import date, timedelta

from offblock.plans.history import flight_history_features
from offblock.schema import FLIGHT_TYPES
from tests.tables import make_record, to_sorted_rows, write_rows

DAY = date(2020, 3, 1)


def test_lookback_window_excludes_current_day_and_inbound_is_latest_prior_leg(
    spark, tmp_path, root
):
    def make_history_flight(flight_id: int, days_ago: int, delay: float) -> dict:
        return make_record(
            flight_id=flight_id,
            Origin="HUB",
            FlightDate=DAY - timedelta(days_ago),
            DepDelayMinutes=delay,
        )

    def make_leg(flight_id: int, dep_time: int, **overrides) -> dict:
        defaults = {
            "Dest": "HUB",
            "FlightDate": DAY,
            "CRSDepTime": dep_time,
            "DepDelayMinutes": float(flight_id),
        }
        return make_record(flight_id=flight_id, **defaults | overrides)

    rows = [
        make_record(
            flight_id=1,
            Origin="HUB",
            FlightDate=DAY,
            CRSDepTime=1000,
            DepDelayMinutes=300.0,
        ),
        make_record(
            flight_id=2,
            Origin=None,
            Operating_Airline=None,
            FlightDate=DAY,
            CRSDepTime=None,
        ),
        *(
            make_history_flight(10, 1, 10.0),
            make_history_flight(11, 28, 30.0),
            make_history_flight(12, 29, 99.0),
            make_history_flight(13, -1, 99.0),
        ),
        *(make_history_flight(14, 2, 601.0), make_history_flight(15, 2, float("nan"))),
        *(
            make_leg(20, 800),
            make_leg(21, 800, CRSArrTime=915),
            make_leg(22, 700),
            make_leg(23, 1000),
        ),
        *(
            make_leg(24, 900, Cancelled=1.0),
            make_leg(25, 900, Tail_Number="other"),
            make_leg(26, 900, Dest="hub"),
        ),
    ]
    write_rows(tmp_path / "flights.parquet", rows, FLIGHT_TYPES)
    features = {
        row[0]: row[1:]
        for row in to_sorted_rows(flight_history_features(spark, str(tmp_path), root))
    }
    assert len(features) == len(rows)
    assert features[1] == (2, 20.0, 2, 20.0, 21, 21.0, 45)
    assert features[2] == (0, None, 0, None, None, None, None)
