"""Tests for trees trained on blocks of binned rows against MLlib trees trained on the same data."""

import gc
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from offblock.models import block_trees, histograms, tree_export
from offblock.models.families import BOOSTING, FOREST
from offblock.models.roles import FeatureRoles
from offblock.models.scoring import evaluate, predict
from offblock.models.training import (
    encodings,
    fit_models,
    tasks_per_tree_fit,
    training_set,
)

ROLES = FeatureRoles("y", categorical=("kind", "place"), continuous=("x", "z"))


def make_noisy_rows(spark, start: int, end: int):
    """Generate rows whose label combines a categorical effect, a linear term, a step and unit-variance noise."""
    kind, place, x, z, noise = (
        F.pmod(F.hash("id", F.lit(n)), size)
        for n, size in enumerate((6, 25, 997, 9, 10**6))
    )
    y = (
        F.when(kind.isin(1, 4), 20).otherwise(0)
        + x / 50
        + F.when(z > 5, place % 3).otherwise(0)
        + noise / 288_675
    )
    columns = {
        "kind": kind.cast("string"),
        "place": place.cast("string"),
        "x": x - 300,
        "z": z,
        "y": y,
    }
    return spark.range(start, end).withColumns(columns)


def fit_candidates(df, family, *candidates: dict) -> list[PipelineModel]:
    with training_set(df, ROLES, [family], "id", partitions=3) as training:
        return fit_models(family, training, candidates)


def predictions(model: PipelineModel, df) -> np.ndarray:
    return predict(model, df).orderBy("id").toPandas()["prediction"].to_numpy()


@pytest.fixture
def from_blocks(monkeypatch):
    """Return a function that forces block-based training, even for small datasets."""
    return lambda: monkeypatch.setattr(block_trees, "MIN_ROWS", 0)


def test_large_datasets_bypass_mllib_training(spark, monkeypatch):
    for estimator in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(
            estimator, "_fit", lambda self, df: pytest.fail("MLlib was given the rows")
        )
    for family in (BOOSTING, FOREST):
        (model,) = fit_candidates(
            make_noisy_rows(spark, 0, 160_000), family, {"max_depth": 3, "num_trees": 1}
        )
        assert (
            evaluate(predict(model, make_noisy_rows(spark, -2000, 0)), "y")["r2"] > 0.95
        )


def test_boosted_trees_match_mllib(spark, from_blocks, tmp_path):
    train_df = make_noisy_rows(spark, 0, 6000)
    test_df = make_noisy_rows(spark, 6000, 7000).replace("3", "unseen", "place")
    params = {"max_depth": 4, "num_trees": 4, "max_bins": 40}
    (expected,) = fit_candidates(train_df, BOOSTING, params)
    from_blocks()
    fit_candidates(train_df, BOOSTING, params)[0].save(str(tmp_path / "model"))
    actual = PipelineModel.load(str(tmp_path / "model"))
    assert predictions(actual, test_df) == pytest.approx(
        predictions(expected, test_df), abs=1e-9
    )
    block_gbt = actual.stages[-1]
    mllib_gbt = expected.stages[-1]
    assert block_gbt.featureImportances.toArray() == pytest.approx(
        mllib_gbt.featureImportances.toArray()
    )
    assert (block_gbt.totalNumNodes, block_gbt.treeWeights, block_gbt.getMaxBins()) == (
        mllib_gbt.totalNumNodes,
        mllib_gbt.treeWeights,
        40,
    )


def test_forest_rmse_is_close_to_mllib_and_predictions_stay_in_label_range(
    spark, from_blocks
):
    train_df = make_noisy_rows(spark, 0, 6000)
    test_df = make_noisy_rows(spark, 6000, 8000)
    params = {"max_depth": 8, "num_trees": 20}
    (expected,) = fit_candidates(train_df, FOREST, params)
    from_blocks()
    (actual,) = fit_candidates(train_df, FOREST, params)
    assert (
        evaluate(predict(actual, test_df), "y")["rmse"]
        < 1.2 * evaluate(predict(expected, test_df), "y")["rmse"]
    )
    min_label, max_label = train_df.agg(F.min("y"), F.max("y")).first()
    assert (
        min_label <= predictions(actual, test_df).min()
        and predictions(actual, test_df).max() <= max_label
    )
    assert (
        len({tree.toDebugString.split("\n", 1)[1] for tree in actual.stages[-1].trees})
        == 20
    )


def test_constant_label_produces_trees_without_splits(spark, from_blocks):
    from_blocks()
    df = make_noisy_rows(spark, 0, 500).withColumn("y", F.lit(0.1))
    for family in (BOOSTING, FOREST):
        (model,) = fit_candidates(df, family, {"num_trees": 2})
        assert model.stages[-1].totalNumNodes == 2 and predictions(
            model, df
        ) == pytest.approx(0.1)


def test_shuffle_aggregation_and_smaller_tree_batches_produce_same_forest(
    spark, from_blocks, monkeypatch
):
    from_blocks()
    df = make_noisy_rows(spark, 0, 3000)
    params = {"max_depth": 3, "num_trees": 3, "max_bins": 40}
    (collect_model,) = fit_candidates(df, FOREST, params)
    monkeypatch.setattr(block_trees, "MAX_COLLECTED_CELLS", 300)
    monkeypatch.setattr(block_trees, "MAX_CELLS", 700)
    (shuffle_model,) = fit_candidates(df, FOREST, params)
    assert list(predictions(shuffle_model, df)) == list(predictions(collect_model, df))


def test_checkpointing_and_node_id_caching_preserve_predictions_and_clean_up(
    spark, from_blocks
):
    from_blocks()
    df = make_noisy_rows(spark, 0, 3000)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.rglob("rdd-*"))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    configs = [
        {"checkpoint_interval": 10},
        {"checkpoint_interval": 1, "cache_node_ids": True},
    ]
    baseline, checkpointed = fit_candidates(
        df, BOOSTING, *({"max_depth": 3, "num_trees": 4} | config for config in configs)
    )
    assert list(predictions(baseline, df)) == list(predictions(checkpointed, df))
    assert (
        set(checkpoint_dir.rglob("rdd-*")) <= checkpoints_before
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    )


@pytest.mark.parametrize("family", [FOREST, BOOSTING], ids=lambda family: family.name)
def test_candidates_with_same_max_bins_reuse_blocks(
    spark, from_blocks, monkeypatch, family
):
    from_blocks()
    df = make_noisy_rows(spark, 0, 3000)
    build_calls = []
    build_blocks = block_trees._blocks
    monkeypatch.setattr(
        block_trees,
        "_blocks",
        lambda *args: build_calls.append(1) or build_blocks(*args),
    )
    depths_and_bins = ((1, 40), (2, 40), (1, 30))
    candidates = [
        {"max_depth": depth, "num_trees": 2, "max_bins": bins}
        for depth, bins in depths_and_bins
    ]
    batch_models = fit_candidates(df, family, *candidates)
    assert len(build_calls) == 2
    (single_model,) = fit_candidates(df, family, candidates[1])
    assert list(predictions(batch_models[1], df)) == list(predictions(single_model, df))


def test_rows_per_task_are_bounded():
    row_counts = (100_000, 1_200_000, 12_000_000, 72_000_000, 720_000_000)
    assert [tasks_per_tree_fit(n_rows, cores=12) for n_rows in row_counts] == [
        2,
        2,
        12,
        36,
        360,
    ]


def test_node_histograms_leaves_few_gc_tracked_objects_on_worker(spark):
    node_histograms = histograms.node_histograms

    def count_tracked_objects(_):
        list(node_histograms([], {}, 0, 1))
        yield len(gc.get_objects())

    assert (
        max(
            spark.sparkContext.parallelize(range(2), 2)
            .mapPartitions(count_tracked_objects)
            .collect()
        )
        <= 10_000
    )


@pytest.mark.parametrize(
    ("sums", "rule"),
    [([9, 0, 9, 6, 6, 6], (0, [1.0], 3)), ([6, 6, 6, 0, 0, 18], (1, [1.5], -1))],
    ids=["categories", "threshold"],
)
def test_tree_is_exported_in_columnar_format(sums, rule):
    tree = block_trees.Tree(
        block_trees.Bins([None, np.array([0.5, 1.5])], np.array([0, 3, 6]))
    )
    tree.split(1 + 1j * np.array([sums]), goes_on=False)
    tree.finish(np.array([[0, 0, 0, 0], [1, 0, 0, 1], [2, 18, 162, 2]], float))
    nodes = tree_export._build_node_array(tree)
    assert [tuple(split.values()) for split in nodes.field("split").to_pylist()] == [
        rule,
        (-1, [], -1),
        (-1, [], -1),
    ]
    assert nodes.field("rightChild").to_pylist() == [2, -1, -1] and nodes.field(
        "impurity"
    ).to_pylist() == [18, 0, 0]


@pytest.mark.parametrize("depth", [0, 3])
def test_boosting_runs_one_job_per_level_and_matches_mllib_impurities(
    spark, from_blocks, monkeypatch, depth
):
    df = make_noisy_rows(spark, 0, 3000)
    params = {"max_depth": depth, "num_trees": 4, "max_bins": 40}
    (expected,) = fit_candidates(df, BOOSTING, params)
    from_blocks()
    jobs, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda self: jobs.append(1) or original_collect(self)
    )
    (actual,) = fit_candidates(df, BOOSTING, params)
    # Besides the per-level jobs, one builds the blocks and one finalizes the last tree (one per tree at depth 0).
    assert len(jobs) == 1 + 4 * depth + (1 if depth else 4)
    block_roots, mllib_roots = (
        [tree._java_obj.rootNode() for tree in model.stages[-1].trees]
        for model in (actual, expected)
    )
    assert [root.impurity() for root in block_roots] == pytest.approx(
        [root.impurity() for root in mllib_roots]
    )
    assert predictions(actual, df) == pytest.approx(predictions(expected, df), abs=1e-9)


@pytest.mark.parametrize("family", [FOREST, BOOSTING], ids=lambda family: family.name)
def test_block_based_fold_rmse_matches_model_transform(
    spark, from_blocks, monkeypatch, family
):
    from_blocks()
    # Some `place` values occur only once, so they are unseen categories when their fold is held out.
    df = make_noisy_rows(spark, 0, 3000).withColumn(
        "place", F.expr("if(id < 30, concat('rare', id), place)")
    )
    with training_set(df, ROLES, [family], "id", partitions=3) as training:
        with encodings(family, training, [1], 1) as encoded_folds:
            fold = encoded_folds[1]
            models = [
                fold.fit(family, {"max_depth": 4, "num_trees": 3, "max_bins": bins})
                for bins in (60, 90)
            ]
            expected = [
                evaluate(model.stages[-1].transform(fold.held_out), "y")["rmse"]
                for model in models
            ]
            monkeypatch.setattr(
                type(models[0].stages[-1]),
                "_transform",
                lambda *_: pytest.fail("Scored row by row"),
            )
            assert [
                fold.rmse(model, fold.held_out) for model in models
            ] == pytest.approx(expected, rel=1e-12)


def test_feature_vectors_are_cached_only_when_reused(spark, from_blocks, monkeypatch):
    from_blocks()
    df = make_noisy_rows(spark, 0, 3000)
    cached_flags = []
    build_blocks = block_trees._blocks
    monkeypatch.setattr(
        block_trees,
        "_blocks",
        lambda *args: cached_flags.append(args[0].is_cached) or build_blocks(*args),
    )
    candidates = [
        {"max_depth": 2, "num_trees": 2, "max_bins": bins} for bins in (40, 30)
    ]
    (single_model,), batch_models = fit_candidates(
        df, BOOSTING, candidates[0]
    ), fit_candidates(df, BOOSTING, *candidates)
    assert cached_flags == [False, True, True]
    assert list(predictions(single_model, df)) == list(predictions(batch_models[0], df))
