"""Tests for linear model fits against NumPy reference solutions of the same objectives."""

import numpy as np
import pytest

from offblock import sql
from offblock.reports import linear_models
from offblock.streaming.models import stream_score_schedule
from tests.brute_force import LABEL, LinearFit, fit_linear, load_examples
from tests.tables import to_sorted_rows, run_sql

CANDIDATES = [
    (penalty, strength)
    for penalty in ("ridge", "lasso")
    for strength in (0.1, 0.5, 1.0)
]


@pytest.fixture(scope="module")
def examples(awkward_dir):
    return load_examples(awkward_dir)


@pytest.fixture(scope="module")
def fold_fits(examples) -> dict[tuple, LinearFit]:
    train = examples[examples["trains"]]
    return {
        (*candidate, fold): fit_linear(train[train["fold"] != fold], *candidate)
        for candidate in CANDIDATES
        for fold in range(3)
    }


@pytest.fixture(scope="module")
def fold_errors(examples, fold_fits) -> dict[tuple, float]:
    train = examples[examples["trains"]]
    return {
        key: fit.rmse(train[train["fold"] == key[2]]) for key, fit in fold_fits.items()
    }


def to_linear_fit(terms) -> LinearFit:
    coefficients = {
        (term, category): coefficient for term, category, coefficient in terms
    }
    intercept = coefficients.pop(("intercept", None))
    return LinearFit(coefficients, intercept)


def mean_error(fold_errors: dict, candidate: tuple) -> float:
    return np.mean([fold_errors[*candidate, fold] for fold in range(3)])


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_ridge_coefficients(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = fit_linear(load_examples(data_dir).query("trains"), "ridge", 1.0)
    actual = to_linear_fit(
        to_sorted_rows(linear_models.ridge_coefficients(spark, data_dir))
    )
    assert actual.coefficients == pytest.approx(expected.coefficients, abs=1e-7)
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-7)


def test_lasso_converges_to_reference_objective(spark, awkward_dir, examples):
    train = examples[examples["trains"]]
    rows = to_sorted_rows(linear_models.lasso_coefficients(spark, awkward_dir))
    for strength in (0.1, 0.5, 1.0):
        actual = to_linear_fit(row[1:] for row in rows if row[0] == strength)
        expected = fit_linear(train, "lasso", strength)
        assert actual.coefficients.keys() == expected.coefficients.keys()
        assert 0.0 in actual.coefficients.values()
        assert actual.lasso_objective(train, strength) == pytest.approx(
            expected.lasso_objective(train, strength), 1e-7
        )


def test_grid_scores(spark, awkward_dir, examples, fold_errors):
    scores = linear_models.linear_grid_scores(spark, awkward_dir).collect()
    fold_sizes = examples[examples["trains"]]["fold"].value_counts()
    best_candidate = min(
        CANDIDATES, key=lambda candidate: mean_error(fold_errors, candidate)
    )
    assert {row[:3]: row["rmse"] for row in scores} == pytest.approx(
        fold_errors, rel=1e-4
    )
    for row in scores:
        assert row["mean_rmse"] == pytest.approx(
            mean_error(fold_errors, row[:2]), rel=1e-4
        )
        assert (row["n_validation"], row["is_best"]) == (
            fold_sizes[row["fold"]],
            row[:2] == best_candidate,
        )


def test_backtest_trains_on_earlier_years_only(spark, awkward_dir):
    not_null_filter = sql.format_each(
        "{0} IS NOT NULL", (*sql.CATEGORICAL_FEATURES[1:], "FlightDate"), " AND "
    )
    query = f"""SELECT *, year(FlightDate) AS flown_in FROM {sql.FEATURE_ROWS}
        WHERE {sql.HAS_USABLE_LABEL} AND {sql.HAS_FINITE_NUMERICS} AND {not_null_filter}"""
    rows = run_sql(awkward_dir, query).to_pandas()
    results = to_sorted_rows(linear_models.yearly_backtest(spark, awkward_dir))
    assert [row[0] for row in results] == [2020, 2021, 2022]
    for year, *metrics in results:
        train = rows[rows["flown_in"] < year]
        test = rows[rows["flown_in"] == year]
        fit = fit_linear(train, "ridge", 1.0, sql.CATEGORICAL_FEATURES[1:])
        mae = np.abs(test[LABEL] - fit.predict(test)).mean()
        baseline_rmse = np.sqrt(np.mean((test[LABEL] - train[LABEL].mean()) ** 2))
        assert metrics == pytest.approx(
            [len(train), len(test), fit.rmse(test), mae, baseline_rmse]
        )


def test_streaming_predictions(spark, awkward_dir, examples):
    schedule_subquery = sql.FEATURE_ROWS.replace("FROM flights", "FROM flight_schedule")
    schedule = run_sql(
        awkward_dir,
        f"SELECT DISTINCT *, {sql.HAS_FINITE_NUMERICS} AS ok FROM {schedule_subquery}",
    ).to_pandas()
    scorable = schedule[schedule["ok"].eq(True)]
    predictions = fit_linear(examples, "ridge", 1.0).predict(scorable)
    expected = dict.fromkeys(schedule["schedule_id"]) | dict(
        zip(scorable["schedule_id"], predictions)
    )
    actual = to_sorted_rows(
        stream_score_schedule(spark, awkward_dir).select("schedule_id", "prediction")
    )
    assert len(actual) == len(expected) > len(scorable)
    assert dict(actual) == pytest.approx(expected, abs=1e-6)
