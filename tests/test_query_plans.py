"""Tests for the physical plan properties that reports need in order to scale to large data."""

import re

import pytest
from offblock.plans.cleaning import clean
from offblock.reports import (
    completeness,
    delays,
    features,
    forecasts,
    ledgers,
    records,
    samples,
)
from offblock.sources.tables import read_table, write_parquet
from tests.tables import executed_plan


@pytest.fixture(autouse=True)
def as_if_tables_were_large(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )


def parse_read_schema_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "report",
    [
        completeness.null_rates_by_month,
        completeness.dropped_row_patterns,
        records.airline_lookup_gaps,
        delays.city_pair_delays,
        samples.sample_ladder_balance,
        features.unseen_categories,
        features.one_hot_encode,
        forecasts.forecast_calibration,
        forecasts.model_head_to_head,
        ledgers.executor_speedup,
    ],
    ids=lambda report: report.__name__,
)
def test_plan_has_no_cross_join_or_python_udf(spark, small_dir, report):
    assert not re.search(
        "Cartesian|NestedLoop|Python", executed_plan(report(spark, small_dir))
    )


def test_cleaning_does_not_shuffle_flights(spark, small_dir):
    plan = executed_plan(
        clean(
            read_table(spark, small_dir, "flights"),
            read_table(spark, small_dir, "airlines"),
        )
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert not any(
        {"Tail_Number", "CarrierDelay", "Div2Airport"} & columns
        for columns in parse_read_schema_columns(plan)
    )


def test_report_prunes_columns_and_pushes_down_filter(spark, small_dir):
    plan = executed_plan(delays.time_of_day_leak(spark, small_dir))
    assert parse_read_schema_columns(plan) == [
        {"CRSDepTime", "DepTime", "DepDelayMinutes"}
    ]
    assert "LessThanOrEqual(DepDelayMinutes,600.0)" in plan


def test_worst_misses_apply_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(forecasts.worst_forecast_misses(spark, small_dir)),
    )


def test_calibration_avoids_single_partition_sort_per_model(spark, small_dir):
    windows = re.findall(
        r"Window \[.*", executed_plan(forecasts.forecast_calibration(spark, small_dir))
    )
    prediction_windows = [window for window in windows if "prediction" in window]
    assert prediction_windows and all(
        "windowspecdefinition(_slice" in window for window in prediction_windows
    )


def test_duplicate_detection_shuffles_only_record_fingerprints(spark, small_dir):
    plan = executed_plan(records.repeated_flight_records(spark, small_dir))
    assert not any(
        "Tail_Number" in line for line in plan.splitlines() if "Exchange" in line
    )
