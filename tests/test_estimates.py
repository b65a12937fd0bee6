"""Tests that sketch-based reports match the exact values within their error bounds."""

import numpy as np
import pytest

from offblock import sql
from offblock.reports.columns import approx_column_cardinality, approx_feature_bin_edges
from offblock.reports.delays import DELAY_QUANTILES, approx_delay_quantiles
from offblock.schema import FLIGHT_TYPES
from tests.tables import to_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    values: np.ndarray,
    quantiles: list[float],
    estimates: list[float],
    relative_error: float,
) -> None:
    rank_tolerance = relative_error * len(values) + 1
    assert estimates == sorted(estimates)
    for quantile, estimate in zip(quantiles, estimates, strict=True):
        assert estimate in values
        assert (
            (values < estimate).sum() - rank_tolerance
            <= quantile * len(values)
            <= (values <= estimate).sum() + rank_tolerance
        )


def test_distinct_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        sql.union_each(
            "SELECT '{0}', count({0}), count(DISTINCT {0}) FROM flights", FLIGHT_TYPES
        ),
    )
    for approx_row, exact_row in zip(
        to_sorted_rows(approx_column_cardinality(spark, data_dir)),
        to_sorted_rows(exact),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2] == pytest.approx(exact_row[2], rel=0.03)


def test_delay_quantiles(spark, data_dir):
    query = "SELECT Origin, list(DepDelayMinutes) FROM flights WHERE isfinite(DepDelayMinutes) GROUP BY 1"
    delays_by_origin = dict(to_sorted_rows(run_sql(data_dir, query)))
    estimates = to_sorted_rows(approx_delay_quantiles(spark, data_dir))
    assert {origin: n for origin, n, *_ in estimates} == {
        origin: len(values) for origin, values in delays_by_origin.items()
    }
    for origin, _, *quantiles in estimates:
        assert_quantiles(
            np.array(delays_by_origin[origin]),
            list(DELAY_QUANTILES.values()),
            quantiles,
            0.0005,
        )


def test_bin_edges(spark, data_dir):
    edges = approx_feature_bin_edges(spark, data_dir).toPandas().sort_values("k")
    for feature in sql.NUMERIC_FEATURES:
        values = run_sql(
            data_dir,
            f"SELECT {feature} FROM {sql.FEATURE_ROWS} WHERE isfinite({feature})",
        )[0].to_numpy()
        feature_edges = edges[edges["feature"] == feature]
        assert list(feature_edges["k"]) == list(range(1, 400)) and set(
            feature_edges["n_values"]
        ) == {len(values)}
        assert_quantiles(
            values, list(feature_edges["k"] / 400), list(feature_edges["edge"]), 0.001
        )
