"""Tests for the on-disk output of the cleaning, preparation, quarantine and update jobs."""

import json
import logging
from pathlib import Path

import pytest

from offblock.plans import cleaning, quarantine
from offblock.schema import CAUSE_COLUMNS, CORE_COLUMNS, FLIGHT_TYPES, RARE_COLUMNS
from offblock.sources.tables import read_table
from offblock.sql import DELIVERED_LINES, HAS_USABLE_LABEL
from offblock.workspace import Workspace
from tests.tables import (
    AIRLINE_TYPES,
    assert_same_table,
    make_delivery_lines,
    make_record,
    to_sorted_rows,
    run_sql,
    write_deliveries,
    write_rows,
)


def write_flights(folder: Path, records: list[dict]) -> str:
    rows = [
        {"flight_id": flight_id, **record} for flight_id, record in enumerate(records)
    ]
    write_rows(folder / "flights.parquet", rows, FLIGHT_TYPES)
    write_rows(
        folder / "airlines.parquet",
        [{"Code": "AA", "Description": "Alder Air"}],
        AIRLINE_TYPES,
    )
    return str(folder)


def test_cleaning_reports_data_quality_metrics(spark, tmp_path, root, caplog):
    records = [
        make_record(),
        make_record(DepTime=2400),
        make_record(TaxiIn=None),
        make_record(Operating_Airline="QQ", CarrierDelay=3.0),
    ]
    folder = write_deliveries(
        tmp_path / "data",
        {"Flights_2021_1.csv": make_delivery_lines(records), "Flights_2021_2.csv": []},
    )
    with caplog.at_level(logging.INFO, "offblock"):
        report = cleaning.clean_csv_stage(Workspace(spark, root), folder, years=[2021])
    assert (
        report["n_raw"],
        report["n_joined"],
        report["n_clean"],
        report["n_columns"],
    ) == (4, 4, 2, 33)
    assert set(report["sparse_columns"]) == {*RARE_COLUMNS, *CAUSE_COLUMNS} - {
        "CarrierDelay"
    }
    assert report["null_pct_before"] == {
        "TaxiIn": 25,
        "CarrierDelay": 75,
        "Airline": 25,
    }
    assert report["null_pct_after"] == {}
    assert (
        report["skipped_files"]["Flights_2021_2.csv"] == "empty"
        and len(report["skipped_files"]) == 11
    )
    assert (
        "Flights_2021_3.csv: the file is missing" in caplog.text
        and "TaxiIn 25.00%" in caplog.text
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{root}/cleaned_data").select(
            "Year", "DepTime", "Airline", "time_of_day"
        )
    ) == [
        (2021, "07:01", "Alder Air, Inc.", "Morning"),
        (2021, "24:00", "Alder Air, Inc.", "Unknown"),
    ]


def test_cleaning_empty_input_preserves_all_columns(spark, tmp_path, root):
    assert cleaning.clean_flights(spark, write_flights(tmp_path, []), root).count() == 0
    assert {*CORE_COLUMNS, "Div2Airport"} < set(
        spark.read.parquet(f"{root}/cleaned_data").columns
    )


def test_every_line_is_either_valid_or_quarantined(spark, awkward_dir, root):
    quarantined_df = quarantine.quarantine_bad_lines(spark, awkward_dir, root)
    valid_df = spark.read.parquet(f"{root}/good_lines")
    expected_ids = run_sql(awkward_dir, f"SELECT line_id FROM {DELIVERED_LINES}")
    assert_same_table(
        valid_df.select("line_id").union(quarantined_df.select("line_id")), expected_ids
    )
    assert {row["reason"] for row in quarantined_df.collect()} == {
        "header",
        "too_few_fields",
        "too_many_fields",
        "bad_value",
    }
    assert valid_df.dtypes[2:] == list(FLIGHT_TYPES.items())[1:]


def test_every_flight_is_either_valid_or_quarantined(spark, awkward_dir, root):
    violations_df = quarantine.validate_flight_records(spark, awkward_dir, root)
    quarantined_df = spark.read.parquet(f"{root}/quarantine/flights").drop("rules")
    valid_df = spark.read.parquet(f"{root}/valid_flights")
    assert_same_table(
        valid_df.union(quarantined_df), read_table(spark, awkward_dir, "flights")
    )
    assert {row["rule"] for row in violations_df.collect()} == set(
        quarantine.flight_validation_rules()
    )
