"""Tests for disruption probabilities and delay prediction intervals against NumPy reference models."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from offblock import sql
from offblock.plans.uncertainty import (
    OUTCOMES,
    forecast_delay_ranges,
    residual_bounds,
    score_disruption_risk,
)
from offblock.schema import FLIGHT_TYPES
from tests.brute_force import LABEL, build_design_matrix, fit_linear, load_examples
from tests.tables import make_record, to_sorted_rows, run_sql, write_rows

PROBABILITY_COLUMNS = [f"p_{name}" for name in OUTCOMES]


def load_scheduled_flights(data_dir: str) -> pd.DataFrame:
    schedule_sql = f"(SELECT DISTINCT *, {sql.time_of_day_sql('CRSDepTime')} AS time_of_day FROM flight_schedule)"
    features_sql = sql.FEATURE_ROWS.replace("FROM flights", f"FROM {schedule_sql}")
    query = f"SELECT *, coalesce({sql.HAS_FINITE_NUMERICS}, false) AS scored FROM {features_sql} ORDER BY schedule_id"
    return run_sql(data_dir, query).to_pandas()


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic(train_df: pd.DataFrame):
    """Fit a multinomial logistic regression by gradient descent with momentum.

    Return a function that predicts class probabilities for each row of a DataFrame.
    """
    features = [
        (name, value)
        for name in sql.CATEGORICAL_FEATURES
        for value in train_df[name].unique()
    ]
    features += [(name, None) for name in sql.NUMERIC_FEATURES]
    x_raw = build_design_matrix(train_df, features)
    mean = x_raw.mean(axis=0)
    scale = np.where(x_raw.std(axis=0) > 0, x_raw.std(axis=0), np.inf)

    def standardise(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(df)), (build_design_matrix(df, features) - mean) / scale]
        )

    x = standardise(train_df)
    y = np.eye(3)[train_df["outcome"]]
    weights, velocity = np.zeros((2, x.shape[1], 3))
    for _ in range(600):
        gradient = x.T @ (softmax(x @ weights) - y) / len(y)
        gradient[1:] += 2 * 0.05 * weights[1:]
        velocity = 0.9 * velocity - 0.3 * gradient
        weights = weights + velocity
    return lambda df: softmax(standardise(df) @ weights)


def test_probabilities_match_numpy_logistic_regression(spark, small_dir, root):
    outcome_sql = "CASE WHEN Cancelled = 1 THEN 2 WHEN isfinite(DepDelayMinutes) THEN (DepDelayMinutes >= 15)::INT END"
    not_null_sql = sql.format_each(
        "{0} IS NOT NULL", (*sql.CATEGORICAL_FEATURES, "outcome"), " AND "
    )
    examples_sql = f"SELECT *, {outcome_sql} AS outcome, {sql.IS_TRAIN} AS trains FROM {sql.FEATURE_ROWS}"
    df = run_sql(
        small_dir, f"{examples_sql} WHERE {sql.HAS_FINITE_NUMERICS} AND {not_null_sql}"
    ).to_pandas()
    train_df = df[df["trains"]]
    test_df = df[~df["trains"]]
    schedule_df = load_scheduled_flights(small_dir)
    predict_proba = fit_logistic(train_df)

    result = (
        score_disruption_risk(spark, small_dir, root).orderBy("schedule_id").toPandas()
    )
    assert list(result.columns) == ["schedule_id", *PROBABILITY_COLUMNS] and result[
        "schedule_id"
    ].equals(schedule_df["schedule_id"])
    assert result[PROBABILITY_COLUMNS][
        schedule_df["scored"]
    ].to_numpy() == pytest.approx(
        predict_proba(schedule_df[schedule_df["scored"]]), abs=5e-4
    )
    assert result[PROBABILITY_COLUMNS][~schedule_df["scored"]].isna().all(axis=None)
    report = json.loads(Path(root, "schedule_models/disruption/fit.json").read_text())
    class_priors = train_df["outcome"].value_counts(normalize=True)
    losses = -np.log(predict_proba(test_df)[range(len(test_df)), test_df["outcome"]])
    assert report["log_loss"] == pytest.approx(losses.mean(), abs=1e-3)
    assert report["baseline_log_loss"] == pytest.approx(
        -np.log(class_priors[test_df["outcome"]]).mean()
    )


@pytest.mark.parametrize(
    "delays", [[700.0], [700.0, None]], ids=["one outcome", "two outcomes"]
)
def test_outcomes_unseen_in_training_have_zero_probability(
    spark, awkward_dir, tmp_path, delays
):
    flights = [
        make_record(
            flight_id=flight_id, DepDelayMinutes=delay, Cancelled=float(not delay)
        )
        for flight_id, delay in enumerate(delays * 30)
    ]
    write_rows(tmp_path / "flights.parquet", flights, FLIGHT_TYPES)
    shutil.copy(f"{awkward_dir}/flight_schedule.parquet", tmp_path)
    result = score_disruption_risk(spark, str(tmp_path)).dropna().toPandas()
    assert len(result) == load_scheduled_flights(awkward_dir)["scored"].sum() and set(
        result["p_on_time"]
    ) == {0}
    assert list(result["p_late"] + result["p_cancelled"]) == pytest.approx(
        [1] * len(result)
    )
    assert result["p_late"].iloc[0] == pytest.approx(1 / len(delays), abs=0.15)


def test_residual_bounds_are_exact_order_statistics_including_ties(spark):
    residuals = {
        "too few": range(18),
        "just enough": range(19),
        "ties": [0, 0, 1, *[5] * 34, 8, 9],
    }
    rows = [
        (group, float(value)) for group, values in residuals.items() for value in values
    ]
    assert to_sorted_rows(
        residual_bounds(
            spark.createDataFrame(rows, "part string, residual double"), "part"
        )
    ) == [
        ("just enough", 19, 0.0, 18.0),
        ("ties", 39, 0.0, 8.0),
        ("too few", 18, None, None),
    ]


def test_prediction_intervals_use_holdout_residuals_by_time_of_day(
    spark, small_dir, root
):
    time_of_day_table = run_sql(
        small_dir,
        f"SELECT flight_id, {sql.time_of_day_sql('CRSDepTime')} AS time_of_day FROM flights",
    )
    df = load_examples(small_dir).merge(time_of_day_table.to_pandas())
    schedule_df = load_scheduled_flights(small_dir)
    model = fit_linear(df[df["trains"]], "ridge", 1.0)
    test_df = df[~df["trains"]]
    residuals = test_df[LABEL] - model.predict(test_df)
    expected = []
    for time_of_day, prediction in zip(
        schedule_df["time_of_day"],
        np.where(schedule_df["scored"], model.predict(schedule_df), np.nan),
    ):
        group_residuals = sorted(residuals[test_df["time_of_day"] == time_of_day])
        k = (len(group_residuals) + 1) // 20
        expected.append(
            (
                len(group_residuals),
                prediction,
                *(
                    prediction + group_residuals[index] if k else np.nan
                    for index in (k - 1, -k)
                ),
            )
        )

    result = (
        forecast_delay_ranges(spark, small_dir, root).orderBy("schedule_id").toPandas()
    )
    assert list(result["time_of_day"]) == list(schedule_df["time_of_day"])
    assert list(result.columns[2:]) == [
        "n_calibration",
        "prediction",
        "delay_low",
        "delay_high",
    ]
    assert result.iloc[:, 2:].to_numpy() == pytest.approx(
        np.array(expected), abs=1e-4, nan_ok=True
    )
    assert 0 < result["delay_low"].isna().sum() < len(result)
