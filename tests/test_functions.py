"""Tests for column expressions against hand-computed values and plain Python reference implementations."""

import csv
import hashlib
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from offblock.functions import clock, draws, fields, values
from offblock.functions.vectors import nonzero_entries
from offblock.models.scoring import evaluate
from offblock.sources.tables import create_small_table


def apply_column_function(spark, func, inputs, data_type) -> list:
    df = create_small_table(
        spark, enumerate(inputs), {"place": "int", "value": data_type}
    )
    return [
        result
        for _, result in sorted(df.select("place", func(F.col("value"))).collect())
    ]


def test_clock_times_are_converted_without_validation(spark):
    hhmm_values = [0, 5, 1359, 1275, 2400, 12345, -5, None]
    time_strings = [
        "00:00",
        "00:05",
        "13:59",
        "12:75",
        "24:00",
        "123:45",
        "00:-5",
        None,
    ]
    minutes = [0, 5, 839, 795, 1440, 7425, -5, None]
    assert (
        apply_column_function(spark, clock.hhmm_to_clock, hhmm_values, "int")
        == time_strings
    )
    assert (
        apply_column_function(spark, clock.hhmm_to_minutes, hhmm_values, "int")
        == minutes
    )
    assert (
        apply_column_function(spark, clock.clock_to_minutes, time_strings, "string")
        == minutes
    )
    assert apply_column_function(
        spark, clock.clock_hour, [*time_strings, "noon"], "string"
    ) == [0, 0, 13, 12, 24, 123, 0, None, None]
    assert apply_column_function(spark, clock.is_invalid_hhmm, hhmm_values, "int") == [
        False,
        False,
        False,
        True,
        False,
        True,
        True,
        None,
    ]


def test_hhmm_to_clock_accepts_doubles(spark):
    assert apply_column_function(
        spark, clock.hhmm_to_clock, [705.0, math.nan, math.inf], "double"
    ) == ["07:05", None, None]


def test_time_of_day_boundaries(spark):
    expected = {
        -1: "Unknown",
        0: "Early Morning",
        5: "Early Morning",
        6: "Morning",
        11: "Morning",
        12: "Afternoon",
    }
    expected |= {
        15: "Afternoon",
        16: "Evening",
        19: "Evening",
        20: "Night",
        23: "Night",
        24: "Unknown",
    }
    expected[None] = "Unknown"
    assert apply_column_function(spark, clock.time_of_day, expected, "int") == list(
        expected.values()
    )


def test_city_name(spark):
    expected = {"A/B, XX": "A/B", "A": "A", "": "", "A , B, C": "A ", None: None}
    assert apply_column_function(spark, values.city_name, expected, "string") == list(
        expected.values()
    )


def test_is_finite(spark):
    numbers = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, values.is_finite, numbers, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "int",
            {
                "705": 705,
                "0705": 705,
                "705.0": 705,
                " -5 ": -5,
                "705.5": None,
                "7:05": None,
                "3000000000": None,
            },
        ),
        (
            "bigint",
            {
                "9007199254740993.00": 9007199254740993,
                "n/a": None,
                "1.2.0": None,
                "": None,
                None: None,
            },
        ),
        (
            "double",
            {
                "-2.50": -2.5,
                "1e3": 1000.0,
                "5d": None,
                "NaN": None,
                "Infinity": None,
                "?": None,
                " ": None,
            },
        ),
        (
            "date",
            {
                "2019-03-07": date(2019, 3, 7),
                "2019-3-7": None,
                "2019-02-30": None,
                "2019": None,
            },
        ),
        ("string", {" a ": " a ", "": None}),
    ],
)
def test_parse_field(spark, kind, expected):
    assert apply_column_function(
        spark, lambda text: fields.parse_field(text, kind), expected, "string"
    ) == list(expected.values())


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé1', max_size=5), min_size=2, max_size=6),
        min_size=30,
        max_size=60,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    def parse_line(line):
        return F.transform(fields.split_fields(line), fields.field_text)

    assert (
        apply_column_function(
            spark, parse_line, buffer.getvalue().splitlines(), "string"
        )
        == rows
    )


def test_split_fields_handles_malformed_and_very_long_lines(spark):
    lines = ['a,"cut, off', "", ",", '"' + "x," * 200_000 + '"', "y," * 50_000]
    truncated, empty, comma, one_field, many_fields = apply_column_function(
        spark, fields.split_fields, lines, "string"
    )
    assert (truncated, empty, comma) == (["a", "cut, off"], [""], ["", ""])
    assert (len(one_field), len(many_fields)) == (1, 50_001)


def test_sample_split_and_fold_assignment_use_md5_of_key(spark):
    keys = list(range(-50, 400))

    def hash_fraction(salt: str, key: int) -> float:
        return int(hashlib.md5(f"{salt}:42:{key}".encode()).hexdigest()[:8], 16) / 2**32

    expected_pcts = [
        next(
            (pct for pct in (10, 33) if hash_fraction("sample", key) < pct / 100), None
        )
        for key in keys
    ]
    assert (
        apply_column_function(
            spark, lambda key: draws.smallest_sample_pct(key, (33, 10)), keys, "bigint"
        )
        == expected_pcts
    )
    assert apply_column_function(spark, draws.in_training, keys, "bigint") == [
        hash_fraction("split", key) < 0.8 for key in keys
    ]
    assert apply_column_function(
        spark, lambda key: draws.assign_fold(key, 3), keys, "bigint"
    ) == [int(3 * hash_fraction("fold", key)) for key in keys]


def test_nonzero_entries_of_dense_and_sparse_vectors(spark):
    vectors = [
        (Vectors.dense(0, 2, 0, -1),),
        (Vectors.sparse(4, [0, 1, 3], [0, 2, -1]),),
    ]
    entries = (
        spark.createDataFrame(vectors, ["vector"])
        .select(nonzero_entries(F.col("vector")))
        .collect()
    )
    assert [[tuple(entry) for entry in row[0]] for row in entries] == [
        [(1, 2.0), (3, -1.0)]
    ] * 2


def test_regression_metrics_match_mllib(spark):
    df = create_small_table(
        spark, [(1, 2), (2, 2), (6, 8)], {"label": "double", "prediction": "double"}
    )
    metrics = evaluate(df, "label")
    assert (metrics["mae"], metrics["explained_variance"]) == pytest.approx((1, 9))
    mllib_names = {
        "rmse": "rmse",
        "mse": "mse",
        "mae": "mae",
        "r2": "r2",
        "explained_variance": "var",
    }
    for name, mllib_name in mllib_names.items():
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=mllib_name).evaluate(df)
        )


def test_r2_is_null_for_constant_label(spark):
    df = spark.range(1000, numPartitions=7).select(
        F.lit(0.1).alias("label"), (F.col("id") / 9).alias("prediction")
    )
    assert evaluate(df, "label")["r2"] is None
