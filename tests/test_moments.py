"""Tests that linear models solved from shared moments match MLlib fits on the full data."""

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from offblock.models import moments
from offblock.models.families import LINEAR
from offblock.models.roles import FeatureRoles
from offblock.models.training import fit_models, training_set

ROLES = FeatureRoles(
    "y", categorical=("kind", "place", "only"), continuous=("x", "fixed")
)


def make_noisy_df(spark, n_rows: int):
    """Build synthetic data with a known signal, a single-valued categorical column and a constant numeric column."""
    kind, place, x, noise = (
        F.pmod(F.hash("id", F.lit(salt)), modulus)
        for salt, modulus in enumerate((6, 25, 997, 1000))
    )
    y = F.when(kind.isin(1, 4), 20).otherwise(0) + x / 50 + place % 3 + noise / 100
    columns = {
        "kind": kind.cast("string"),
        "place": place.cast("string"),
        "x": x - 300,
        "y": y,
    }
    return spark.range(n_rows).withColumns(
        columns | {"only": F.lit("a"), "fixed": F.lit(7)}
    )


def fit_reference_coefficients(df, candidates) -> list[list[float]]:
    with training_set(df, ROLES, [LINEAR], "id") as training:
        lr_models = [
            model.stages[-1] for model in fit_models(LINEAR, training, candidates)
        ]
    return [
        [*lr_model.coefficients.toArray(), lr_model.intercept] for lr_model in lr_models
    ]


def test_candidates_share_one_pass_and_match_mllib_coefficients(spark, monkeypatch):
    df = make_noisy_df(spark, 3000)
    moments_row_counts = []
    fit_row_counts = []
    expected = fit_reference_coefficients(df, LINEAR.candidates)
    original_moments = moments._moments
    original_fit = LinearRegression._fit
    monkeypatch.setattr(moments, "MIN_ROWS", 0)
    monkeypatch.setattr(
        moments,
        "_moments",
        lambda dataset, label: moments_row_counts.append(dataset.count())
        or original_moments(dataset, label),
    )
    monkeypatch.setattr(
        LinearRegression,
        "_fit",
        lambda self, dataset: fit_row_counts.append(dataset.count())
        or original_fit(self, dataset),
    )
    for actual_coefs, expected_coefs in zip(
        fit_reference_coefficients(df, LINEAR.candidates), expected, strict=True
    ):
        assert actual_coefs == pytest.approx(expected_coefs, abs=1e-6)
    assert moments_row_counts == [3000] and fit_row_counts == [70] * 6


def test_constant_label_yields_intercept_only_model(spark, monkeypatch):
    monkeypatch.setattr(moments, "MIN_ROWS", 0)
    for coefs in fit_reference_coefficients(
        make_noisy_df(spark, 1000).withColumn("y", F.lit(0.1)),
        [{"penalty": "ridge"}, {"penalty": "lasso"}],
    ):
        assert coefs == pytest.approx([0] * 34 + [0.1], abs=1e-6)
