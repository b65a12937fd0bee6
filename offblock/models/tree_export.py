"""Turning grown trees into stock MLlib models, by way of MLlib's saved form."""

import json
import time
from collections.abc import Sequence
from posixpath import join

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import SparkSession

from offblock.models.block_trees import Tree
from offblock.sources import files
from offblock.sources.tables import create_small_table


def to_mllib_model(
    spark: SparkSession,
    estimator: Estimator,
    kind: type[Model],
    trees: Sequence[Tree],
    weights: Sequence[float],
) -> Model:
    """A model of the given kind, with these trees and the estimator's parameters."""
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def metadata(name: str, uid: str, parameters: dict, **more) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        stamp = {"timestamp": int(1000 * time.time())}
        return json.dumps(
            header | stamp | {"paramMap": parameters, "defaultParamMap": {}} | more
        )

    of_tree = {
        name: settings[name] for name in ("labelCol", "impurity", "maxDepth", "maxBins")
    }
    listed = [
        (
            number,
            metadata(
                "DecisionTreeRegressionModel", f"{estimator.uid}_{number}", of_tree
            ),
            weight,
        )
        for number, weight in enumerate(weights)
    ]
    numbers = np.repeat(
        np.arange(len(trees), dtype=np.int32), [len(tree.left) for tree in trees]
    )
    nodes = pa.table(
        {
            "treeID": numbers,
            "nodeData": pa.concat_arrays([_build_node_array(tree) for tree in trees]),
        }
    )
    sizes = {"numFeatures": len(trees[0].bins.edges), "numTrees": len(trees)}
    with files.scratch_folder(spark, "trees") as folder:
        text = metadata(kind.__name__, estimator.uid, settings, **sizes)
        files.write_text(spark, join(folder, "metadata", "part-00000"), text)
        listing = create_small_table(
            spark, listed, {"treeID": "int", "metadata": "string", "weights": "double"}
        )
        listing.coalesce(1).write.parquet(join(folder, "treesMetadata"))
        spark.createDataFrame(nodes).coalesce(1).write.parquet(join(folder, "data"))
        return kind.load(folder)


def _build_node_array(tree: Tree) -> pa.StructArray:
    """The tree's nodes as MLlib saves them. A leaf has -1 for its gain, its children and its split."""
    numbers, (weight, _, squares, n_rows) = (
        np.arange(len(tree.left), dtype=np.int32),
        tree.totals.T,
    )
    splits = tree.left != numbers
    means = tree.predictions
    return _to_struct_array(
        id=numbers,
        prediction=means,
        impurity=(squares / weight - means * means).clip(0),
        impurityStats=_to_list_array(
            tree.totals[:, :3].ravel(), np.full(len(numbers), 3)
        ),
        rawCount=n_rows.astype(np.int64),
        gain=np.where(splits, tree.gain, -1.0),
        leftChild=np.where(splits, tree.left, -1).astype(np.int32),
        rightChild=np.where(splits, tree.left + 1, -1).astype(np.int32),
        split=_build_split_array(tree, splits),
    )


def _build_split_array(tree: Tree, splits: np.ndarray) -> pa.StructArray:
    """For each node that splits, its feature and either the categories that go left or the threshold."""
    bins, sizes = tree.bins, np.diff(tree.bins.starts)
    by_category = splits & np.array([cuts is None for cuts in bins.edges])[tree.feature]
    listed = (
        ~tree.goes_right
        & (np.arange(sizes.max()) < sizes[tree.feature, None])
        & splits[:, None]
    )
    # Of a number's left bins only the last is listed, by its upper edge.
    listed[:, :-1] &= by_category[:, None] | ~listed[:, 1:]
    values = [
        np.arange(n, dtype=float) if cuts is None else [*cuts, np.inf]
        for n, cuts in zip(sizes, bins.edges)
    ]
    nodes, positions = np.nonzero(listed)
    chosen = np.concatenate(values)[bins.starts[tree.feature[nodes]] + positions]
    return _to_struct_array(
        featureIndex=np.where(splits, tree.feature, -1).astype(np.int32),
        leftCategoriesOrThreshold=_to_list_array(chosen, listed.sum(axis=1)),
        numCategories=np.where(by_category, sizes[tree.feature], -1).astype(np.int32),
    )


def _to_struct_array(**columns) -> pa.StructArray:
    return pa.record_batch(columns).to_struct_array()


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
