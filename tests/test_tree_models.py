"""Tests for random forests and gradient-boosted trees: signal recovery, holdout accuracy and reproducibility."""

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offblock import sql
from offblock.functions.draws import assign_fold
from offblock.models.encoding import tree_features
from offblock.models.families import BOOSTING, FAMILIES, FOREST
from offblock.models.roles import FeatureRoles
from offblock.models.scoring import evaluate, predict
from offblock.models.training import (
    FOLD_COLUMN,
    encodings,
    fit_model,
    tasks_per_fit,
    training_set,
)
from tests.tables import to_sorted_rows

ROLES = FeatureRoles("y", categorical=("kind",), continuous=("x", "noise"))
SMALL_MODEL_PARAMS = {
    "lr": {"reg_param": 0.1},
    "rf": {"num_trees": 10},
    "gbt": {"num_trees": 3},
}


def make_synthetic_df(spark, start: int, end: int):
    """Return rows with y = 3x, plus 20 for two of the six `kind` categories.

    The two categories are meant to be non-adjacent however the categories are indexed.
    """
    kind = F.abs(F.hash("id")) % 6
    x = F.col("id") % 10
    y = 3.0 * x + F.when(kind.isin(1, 4), 20).otherwise(0)
    noise = F.hash("id", F.lit(1)) % 50
    return spark.range(start, end).withColumns(
        {"kind": kind.cast("string"), "x": x, "noise": noise, "y": y}
    )


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_model_recovers_synthetic_signal(spark, family):
    model = fit_model(
        family,
        make_synthetic_df(spark, 0, 600),
        ROLES,
        **SMALL_MODEL_PARAMS[family.name],
    )
    assert (
        evaluate(predict(model, make_synthetic_df(spark, 600, 900)), "y")["r2"] > 0.75
    )


def test_decision_stump_splits_on_category_subset_and_increases_max_bins(spark):
    df = make_synthetic_df(spark, 0, 600).withColumn("y", F.col("y") - 3 * F.col("x"))
    model = fit_model(BOOSTING, df, ROLES, "id", max_depth=1, num_trees=1, max_bins=3)
    assert evaluate(predict(model, df), "y")["rmse"] == pytest.approx(0, abs=1e-9)
    assert model.stages[-1].getMaxBins() == 7


def test_random_forest_is_independent_of_row_order_and_partitioning(spark):
    train_df = make_synthetic_df(spark, 0, 600)
    test_df = make_synthetic_df(spark, 600, 700)
    input_dfs = (train_df.coalesce(1), train_df.orderBy(F.desc("noise")).repartition(5))
    first, second = (
        to_sorted_rows(predict(fit_model(FOREST, df, ROLES, "id"), test_df))
        for df in input_dfs
    )
    assert first == second


def test_training_and_validation_splits_are_cached_separately(spark):
    with training_set(
        make_synthetic_df(spark, 0, 600), ROLES, [FOREST], "id"
    ) as prepared:
        with encodings(FOREST, prepared, [1], 1) as encoded:
            splits = {(0, 2): encoded[1].rows, (1,): encoded[1].held_out}
            for folds, df in splits.items():
                assert df.storageLevel.useMemory
                assert dict(df.groupBy(FOLD_COLUMN).count().collect()) == {
                    fold: prepared.fold_sizes[fold] for fold in folds
                }
        assert not any(df.storageLevel.useMemory for df in splits.values())


def test_fits_high_cardinality_categorical_column(spark):
    df = make_synthetic_df(spark, 0, 150_000).withColumn(
        "kind", (F.col("id") % 120_000).cast("string")
    )
    model = fit_model(FOREST, df, ROLES, "id", max_depth=0, num_trees=1)
    assert len(model.stages[0].labelsArray[0]) == 120_000


def test_partition_count_uses_all_cores_and_caps_partition_size():
    counts = [tasks_per_fit(10**power, cores=1000) for power in range(13)]
    assert counts == sorted(counts) and counts[0] == 1 and counts[8:10] == [1000, 2000]
    assert all(10**power / count <= 500_000 for power, count in enumerate(counts))


def test_task_count_grows_in_multiples_of_core_count():
    row_counts = (1_500_000, 6_000_000, 6_000_001, 15_000_000, 90_000_000)
    assert [tasks_per_fit(n_rows, cores=12) for n_rows in row_counts] == [
        12,
        12,
        24,
        36,
        180,
    ]
