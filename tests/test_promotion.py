"""Tests for champion/challenger retraining and the model registry, using synthetic data."""

from datetime import date, datetime
from pathlib import Path

import pytest

from offblock.flights import select_training_examples
from offblock.models.scoring import PREDICTION, predict
from offblock.plans.promotion import retrain_and_promote
from offblock.schema import FLIGHT_TYPES, FORECAST_TYPES
from offblock.sources import registry
from offblock.sources.registry import ModelRegistry
from offblock.sources.tables import read_table
from tests.tables import make_record, to_sorted_rows, write_rows

REVISION_TYPES = {
    "revision_id": "bigint",
    "flight_id": "bigint",
    "revised_at": "timestamp_ntz",
    "withdrawn": "boolean",
    "DepTime": "int",
    "DepDelayMinutes": "double",
    "ArrTime": "int",
    "ArrDelayMinutes": "double",
}
EARLY, LATE = date(2021, 12, 31), date(2022, 1, 1)


def write_flight_tables(data_dir: Path, logged_forecasts: list[tuple]) -> str:
    """Write flights with identical features, their revisions and a forecast log.

    After revisions, the mean training delay is 20 minutes. Flights 4 and 5 form the holdout set.
    """
    flights = [
        (1, EARLY, 10.0),
        (2, EARLY, 500.0),
        (3, EARLY, 90.0),
        (4, LATE, 23.0),
        (5, LATE, 0.0),
        (6, None, 70.0),
    ]
    rows = [
        make_record(flight_id=flight_id, FlightDate=day, DepDelayMinutes=delay)
        for flight_id, day, delay in flights
    ]
    write_rows(data_dir / "flights.parquet", rows, FLIGHT_TYPES)
    changes = [(2, False, 30.0), (3, True, None), (5, False, 16.0)]
    revisions = [
        {
            "revision_id": flight_id,
            "flight_id": flight_id,
            "revised_at": datetime(2023, 1, 1),
            "withdrawn": withdrawn,
            "DepDelayMinutes": delay,
        }
        for flight_id, withdrawn, delay in changes
    ]
    write_rows(data_dir / "flight_revisions.parquet", revisions, REVISION_TYPES)
    forecasts = [
        {
            "forecast_id": i,
            "model": model_name,
            "flight_id": flight_id,
            "scored_at": datetime(2022, 1, 1),
            "prediction": prediction,
        }
        for i, (model_name, flight_id, prediction) in enumerate(logged_forecasts)
    ]
    write_rows(data_dir / "forecast_log.parquet", forecasts * 2, FORECAST_TYPES)
    return str(data_dir)


def test_promotes_only_better_models_and_failed_run_promotes_none(
    spark, tmp_path, root, monkeypatch
):
    logged_forecasts = [
        ("lr", 4, 23.0),
        ("lr", 4, 33.0),
        ("rf", 5, 17.0),
        ("gbt", 1, 10.0),
        ("gbt", 4, float("nan")),
    ]
    first_dir = write_flight_tables(tmp_path / "first", logged_forecasts)
    assert to_sorted_rows(retrain_and_promote(spark, first_dir, root)) == [
        ("gbt", 2, 0, None, None, False),
        ("lr", 2, 1, 10.0, pytest.approx(3.0), True),
        ("rf", 2, 1, 1.0, pytest.approx(4.0), False),
    ]
    model_registry = ModelRegistry(spark, f"{root}/registry")
    serving_before = dict(to_sorted_rows(model_registry.serving()))
    assert (
        serving_before["lr"]
        and serving_before["rf"] is None
        and model_registry.load("rf") is None
    )
    predictions_df = predict(
        model_registry.load("lr"),
        select_training_examples(read_table(spark, first_dir, "flights")),
    )
    assert predictions_df.first()[PREDICTION] == pytest.approx(20.0)

    def fail_write(*args):
        raise OSError("stopped")

    second_dir = write_flight_tables(tmp_path / "second", [("rf", 5, 99.0)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(registry.files, "write_text", fail_write)
        retrain_and_promote(spark, second_dir, root)
    assert dict(to_sorted_rows(model_registry.serving())) == serving_before

    retrain_and_promote(spark, second_dir, root)
    serving_after = dict(to_sorted_rows(model_registry.serving()))
    assert serving_after["rf"] not in (
        None,
        serving_before["lr"],
    ) and serving_after == serving_before | {"rf": serving_after["rf"]}


def test_promotes_nothing_without_training_data(spark, tmp_path, root):
    data_dir = write_flight_tables(tmp_path / "data", [("lr", 4, 33.0)])
    result_df = retrain_and_promote(
        spark, data_dir, root, held_out_from=date(2000, 1, 1)
    )
    assert to_sorted_rows(result_df) == [("lr", 0, 1, 10.0, None, False)]
