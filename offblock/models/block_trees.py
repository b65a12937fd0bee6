"""Random forests and gradient-boosted trees for large datasets, trained on cached blocks of bin indices.

MLlib caches several objects per row, about 345 bytes for a dozen features, and iterates over them
at every level. Here the same row takes 32 bytes. Each level is still one job: tasks aggregate their rows
into histograms by node and bin, which determine the splits. Only the smaller of two siblings is aggregated;
the other is derived by histogram subtraction from the parent. Binning, splitting, bagging and boosting follow MLlib.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.draws import SEED
from offblock.functions.values import named
from offblock.models import histograms
from offblock.models.encoding import (
    FEATURES_COLUMN,
    category_cardinalities,
    vector_width,
)
from offblock.models.shared_inputs import SharedInputs
from offblock.sources import files

# Up to about this row count, MLlib's fit time is mostly job overhead and its bins are computed from all rows.
MIN_ROWS = 150_000
# Maximum histogram cells (16 bytes each) per level, across all trees trained together.
MAX_CELLS = 6_500_000
# If the histograms of all tasks could exceed this many cells, they are merged in a shuffle before being collected.
MAX_COLLECTED_CELLS = 4_000_000


@dataclass(frozen=True)
class Bins:
    """Each feature's bin thresholds (None if categorical) and its start offset among all bins."""

    edges: list[np.ndarray | None]
    starts: np.ndarray

    @classmethod
    def learn(cls, encoded: DataFrame, n_rows: int, max_bins: int) -> "Bins":
        """Compute equal-frequency bins for continuous features from a sample of `max(max_bins**2, 10_000)` rows."""
        cardinalities = category_cardinalities(encoded)
        n_features = vector_width(encoded)
        sample_df = encoded.sample(min(max(max_bins**2, 10_000) / n_rows, 1.0), SEED)
        values_df = sample_df.select(
            F.posexplode(vector_to_array(F.col(FEATURES_COLUMN))).alias(
                "position", "value"
            )
        )
        counts_df = (
            values_df.filter(~F.col("position").isin(list(cardinalities)))
            .groupBy("position", "value")
            .count()
        )
        value_counts = dict(
            counts_df.groupBy("position")
            .agg(F.collect_list(F.array("value", "count")))
            .collect()
        )
        edges = [
            (
                None
                if index in cardinalities
                else _compute_bin_thresholds(value_counts[index], max_bins)
            )
            for index in range(n_features)
        ]
        sizes = [
            cardinalities[index] if thresholds is None else len(thresholds) + 1
            for index, thresholds in enumerate(edges)
        ]
        return cls(edges, np.cumsum([0, *sizes]))

    @property
    def total(self) -> int:
        """The total number of bins across all features."""
        return int(self.starts[-1])


@dataclass(frozen=True)
class PackedRows:
    """Rows packed into cached blocks, and the bins used to discretize them."""

    spark: SparkSession
    bins: Bins
    blocks: RDD


class Tree:
    """A decision tree grown level by level. Siblings have consecutive ids, and a leaf is its own left child.

    `wanted` lists the nodes whose histograms are needed for the next level. `sums` holds each node's weight (real
    part) and target sum (imaginary part). After `finish`, `totals` holds each node's weight, target sum, sum of
    squared targets and row count.
    """

    def __init__(
        self, bins: Bins, number: int = 0, features_per_node: int | None = None
    ):
        self.bins, self.number = bins, number
        self.feature = np.zeros(1, np.intp)
        self.left = np.zeros(1, np.intp)
        self.gain = np.zeros(1)
        self.goes_right = np.zeros((1, np.diff(bins.starts).max()), bool)
        self.wanted = np.zeros(1, np.intp)
        self.sums = np.zeros(1, complex)
        self.totals = None
        self._siblings = np.zeros(0, np.intp)
        self._parents = None
        self._features_per_node = features_per_node or len(bins.edges)
        self._random = np.random.default_rng([SEED, number])

    @property
    def routes(self) -> histograms.Routes:
        """The arrays a task needs to route a row to its node."""
        return (
            self.feature,
            self.bins.starts[self.feature],
            self.left,
            np.packbits(self.goes_right, axis=1),
        )

    @property
    def predictions(self) -> np.ndarray:
        """The mean target value of each node."""
        return self.sums.imag / self.sums.real

    def split(self, node_hists: np.ndarray, goes_on: bool) -> None:
        """Split every node of the deepest level that has positive gain, given the histograms of the `wanted` nodes."""
        nodes = np.concatenate([self.wanted, self._siblings])
        if self._parents is None:
            self.sums[0] = node_hists[0, : self.bins.starts[1]].sum()
        else:
            node_hists = np.concatenate([node_hists, self._parents - node_hists])
        gain, feature, goes_right, child_sums = self._best_splits(node_hists)
        to_split = np.flatnonzero(gain > 0)
        right_is_smaller = child_sums.real[:, 0] > child_sums.real[:, 1]
        parents = nodes[to_split]
        children = len(self.left) + np.arange(2 * len(to_split))
        self.feature[parents], self.gain[parents] = feature[to_split], gain[to_split]
        self.left[parents], self.goes_right[parents] = (
            children[::2],
            goes_right[to_split],
        )
        self.left, self.sums = np.concatenate([self.left, children]), np.append(
            self.sums, child_sums[to_split]
        )
        self.feature, self.gain = (
            np.pad(values, (0, len(children))) for values in (self.feature, self.gain)
        )
        self.goes_right = np.pad(self.goes_right, ((0, len(children)), (0, 0)))
        self.wanted = children[::2] + right_is_smaller[to_split]
        self._siblings = children[1::2] - right_is_smaller[to_split]
        self._parents = node_hists[to_split] if goes_on else None

    def finish(self, totals: np.ndarray) -> None:
        """Store the leaf totals and aggregate them bottom-up for the internal nodes."""
        for node in np.flatnonzero(self.gain > 0)[::-1]:
            totals[node] = totals[self.left[node]] + totals[self.left[node] + 1]
        self.totals, self.sums, self._parents = (
            totals,
            totals[:, 0] + 1j * totals[:, 1],
            None,
        )

    def _best_splits(self, node_hists: np.ndarray) -> tuple[np.ndarray, ...]:
        n_nodes = len(node_hists)
        n_features = len(self.bins.edges)
        gain = np.zeros(n_nodes)
        feature = np.zeros(n_nodes, np.intp)
        child_sums = np.zeros((n_nodes, 2), complex)
        goes_right = np.zeros((n_nodes, self.goes_right.shape[1]), bool)
        feature_mask = (
            self._random.random((n_nodes, n_features)).argsort(axis=1)
            < self._features_per_node
        )
        for index, (start, end) in enumerate(pairwise(self.bins.starts)):
            nodes = np.flatnonzero(feature_mask[:, index])
            if end - start < 2 or not len(nodes):
                continue
            cells = node_hists[nodes, start:end]
            order = np.broadcast_to(np.arange(end - start), cells.shape)
            if self.bins.edges[index] is None:
                # The optimal category subset is contiguous when sorted by mean target. Absent categories go right.
                means = np.divide(
                    cells.imag,
                    cells.real,
                    out=np.full(cells.shape, np.inf),
                    where=cells.real > 0,
                )
                order = means.argsort(axis=1, kind="stable")
                cells = np.take_along_axis(cells, order, axis=1)
            split_gain, split_bin, split_sums = _find_best_splits(cells)
            # Treat gains that differ only by rounding error as ties, which go to the first feature.
            improved = np.flatnonzero(split_gain > gain[nodes] * (1 + 1e-10))
            improved_nodes = nodes[improved]
            (
                gain[improved_nodes],
                feature[improved_nodes],
                child_sums[improved_nodes],
            ) = (split_gain[improved], index, split_sums[improved])
            goes_right[improved_nodes[:, None], order[improved]] = (
                np.arange(end - start) > split_bin[improved, None]
            )
        return gain, feature, goes_right, child_sums


@dataclass(frozen=True)
class Ensemble:
    """Trained trees of depth at most `max_depth`, and each tree's weight in the ensemble prediction."""

    trees: Sequence[Tree]
    shares: Sequence[float]
    max_depth: int
    max_bins: int

    def rmse(self, inputs: SharedInputs, label: str) -> float:
        """Compute the RMSE over all rows of `inputs`, which are packed once for all ensembles with these bins."""
        rows = get_packed_rows(inputs, label, self.max_bins, self.trees[0].bins)
        squared_errors = histograms.squared_errors
        traversals = [
            (tree.routes, self.max_depth, weight * tree.predictions)
            for tree, weight in zip(self.trees, self.shares)
        ]
        total = sum(
            rows.blocks.mapPartitions(
                lambda partition: squared_errors(partition, traversals)
            ).collect()
        )
        return math.sqrt(total.imag / total.real)


# Maps each MLlib model built from these trees to its ensemble, for as long as the model is referenced.
ENSEMBLES: WeakKeyDictionary[Model, Ensemble] = WeakKeyDictionary()


def can_use_block_trees(
    encoded: DataFrame, n_rows: int, max_depth: int, max_bins: int
) -> bool:
    """Return whether there are enough rows, and few enough bins for a full level's histograms to fit in memory."""
    cardinalities = category_cardinalities(encoded)
    n_bins = sum(cardinalities.values()) + max_bins * (
        vector_width(encoded) - len(cardinalities)
    )
    return (
        n_rows > MIN_ROWS and n_bins <= 2**16 and n_bins * 2**max_depth <= 2 * MAX_CELLS
    )


def get_packed_rows(
    inputs: SharedInputs, label: str, max_bins: int, bins: Bins | None = None
) -> PackedRows:
    """Return the binned and packed rows, cached per label and `max_bins`. Pass the training `bins` for held-out rows."""

    def pack():
        return _pack_rows(
            inputs.encoded,
            label,
            bins or Bins.learn(inputs.encoded, inputs.n_rows, max_bins),
        )

    return inputs.held(("blocks", label, max_bins), pack)


def train_forest(rows: PackedRows, max_depth: int, num_trees: int) -> list[Tree]:
    """Train a random forest with Poisson bootstrapping. With several trees, each node samples a third of the features."""
    bins = rows.bins
    bootstrap = histograms.bagged
    seed = SEED
    features_per_node = math.ceil(len(bins.edges) / 3) if num_trees > 1 else None
    trees = [Tree(bins, tree_id, features_per_node) for tree_id in range(num_trees)]
    group_size = max(2 * MAX_CELLS // (bins.total * 2**max_depth), 1)
    with _managed_block_cache(rows) as cache:
        cache.replace(
            cache.rdd.mapPartitionsWithIndex(
                lambda index, partition: bootstrap(partition, num_trees, seed, index)
            )
        )
        for start in range(0, num_trees, group_size):
            group = trees[start : start + group_size]
            _finish(cache, group, _grow_trees(cache, group, max_depth))
    return trees


def train_boosted_trees(
    rows: PackedRows,
    max_depth: int,
    weights: Sequence[float],
    checkpoint_interval: int,
    cache_node_ids: bool,
) -> list[Tree]:
    """Train one tree per weight. The first fits the label and the rest fit the negative gradient of the squared loss.

    A tree's predictions follow from its histograms, so its leaves' sums of squares are aggregated along with the
    residuals in the next tree's first job. Only the last tree needs a separate pass for them.
    """
    trees = []
    with _managed_block_cache(rows) as cache:
        for iteration, weight in enumerate(weights, start=1):
            previous_tree = trees[-1] if trees else None
            trees.append(tree := Tree(rows.bins))
            n_levels = _grow_trees(
                cache, [tree], max_depth, cache_node_ids, previous_tree
            )
            if iteration == len(weights) or not max_depth:
                _finish(cache, [tree], n_levels)
            if iteration < len(weights):
                residual_args = (
                    tree.routes,
                    n_levels,
                    2.0 if iteration == 1 else 1.0,
                    2 * weight * tree.predictions,
                )
                checkpoint = (
                    checkpoint_interval > 0 and iteration % checkpoint_interval == 0
                )
                cache.change(
                    histograms.residuals, *residual_args, checkpoint=checkpoint
                )
    return trees


class _BlockCache:
    """Cached blocks that are updated between passes. Each version stays persisted until the next is materialized.

    The original packed rows are never unpersisted here, because other fits share them.
    """

    def __init__(self, rows: PackedRows):
        self._spark, self.rdd = rows.spark, rows.blocks
        self._versions: list[RDD] = []
        self._checkpoints: list[RDD] = []

    def replace(self, rdd: RDD) -> None:
        """Make `rdd` the current version. The next job materializes and caches it."""
        self.rdd = rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self._versions.append(self.rdd)

    def change(self, func, *args, checkpoint: bool = False) -> None:
        """Replace each partition's blocks with `func(blocks, *args)`, evaluated lazily in the next job."""
        self.replace(self.rdd.mapPartitions(lambda blocks: func(blocks, *args)))
        if checkpoint:
            self.rdd.checkpoint()
            self._checkpoints.append(self.rdd)

    def release(self, everything: bool = False) -> None:
        """Unpersist the versions and delete the checkpoints that are no longer needed. Call this after a job."""
        n_to_keep = 0 if everything else 1
        while len(self._versions) > n_to_keep:
            self._versions.pop(0).unpersist()
        while len(self._checkpoints) > n_to_keep:
            if checkpoint_file := self._checkpoints.pop(0).getCheckpointFile():
                fs, hadoop_path = files.resolve_hadoop_path(
                    self._spark, checkpoint_file
                )
                fs.delete(hadoop_path, True)


@contextmanager
def _managed_block_cache(rows: PackedRows) -> Iterator[_BlockCache]:
    cache = _BlockCache(rows)
    try:
        yield cache
    finally:
        cache.release(everything=True)


@contextmanager
def _pack_rows(encoded: DataFrame, label: str, bins: Bins) -> Iterator[PackedRows]:
    blocks = _blocks(encoded, label, bins).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Materialize the cache now, or tasks from concurrent fits would occupy cores waiting for the same partition.
        blocks.count()
        yield PackedRows(encoded.sparkSession, bins, blocks)
    finally:
        blocks.unpersist()


def _blocks(encoded: DataFrame, label: str, bins: Bins) -> RDD:
    edges = bins.edges
    starts = bins.starts
    bin_batches = histograms.binned

    def pack(batches):
        for bin_indices, labels in bin_batches(batches, edges, starts):
            yield pa.record_batch(
                {"bins": [bin_indices.tobytes()], "labels": [labels.tobytes()]}
            )

    def unpack(rows):
        for bin_indices, labels in rows:
            yield np.frombuffer(bin_indices, np.uint16).reshape(
                -1, len(edges)
            ), np.frombuffer(labels), None, None, None

    df = encoded.select(
        vector_to_array(F.col(FEATURES_COLUMN)).alias("values"),
        named(label).cast("double").alias("label"),
    )
    return df.mapInArrow(pack, "bins binary, labels binary").rdd.mapPartitions(unpack)


def _grow_trees(
    cache: _BlockCache,
    trees: Sequence[Tree],
    max_depth: int,
    cache_node_ids: bool = False,
    previous_tree: Tree | None = None,
) -> int:
    """Grow the trees together, level by level. Return how many levels the cached rows must still traverse to reach a leaf.

    `previous_tree` is the boosted tree whose residuals they fit. The first job also computes its leaf totals.
    """
    n_levels = 0
    for depth in range(1, max_depth + 1):
        if not (active_trees := [tree for tree in trees if len(tree.wanted)]):
            break
        if cache_node_ids and n_levels:
            cache.change(histograms.with_nodes, trees[0].routes)
            n_levels = 0
        level_hists = _aggregate_histograms(
            cache.rdd,
            active_trees,
            n_levels,
            len(previous_tree.left) if previous_tree else 0,
        )
        for tree in active_trees:
            tree.split(
                next(level_hists).reshape(-1, tree.bins.total),
                goes_on=depth < max_depth,
            )
        if previous_tree:
            leaf_sums = next(level_hists)
            previous_tree.finish(
                np.column_stack(
                    [
                        leaf_sums.real,
                        previous_tree.sums.imag,
                        leaf_sums.imag,
                        leaf_sums.real,
                    ]
                )
            )
        cache.release()
        n_levels, previous_tree = n_levels + 1, None
    return n_levels


def _finish(cache: _BlockCache, trees: Sequence[Tree], n_levels: int) -> None:
    traversals = {tree.number: (tree.routes, n_levels) for tree in trees}
    leaf_totals = histograms.leaf_totals
    partition_totals = cache.rdd.mapPartitions(
        lambda partition: leaf_totals(partition, traversals)
    ).collect()
    cache.release()
    for tree in trees:
        tree.finish(sum(totals[tree.number] for totals in partition_totals))


def _aggregate_histograms(
    blocks: RDD, trees: Sequence[Tree], n_levels: int, n_previous_nodes: int
) -> Iterator[np.ndarray]:
    """Yield each tree's `wanted` histograms over all rows, then the sums for the previous tree's `n_previous_nodes` nodes.

    Partial histograms are summed in partition order, so results are deterministic.
    """
    n_bins = trees[0].bins.total
    n_partitions = blocks.getNumPartitions()
    requests = {tree.number: (tree.routes, tree.wanted) for tree in trees}
    n_cells = {tree.number: len(tree.wanted) * n_bins for tree in trees} | {
        histograms.PREVIOUS: n_previous_nodes
    }
    node_histograms = histograms.node_histograms
    sum_histograms = histograms.added
    to_sparse = histograms.filled
    partials_rdd = blocks.mapPartitions(
        lambda partition: node_histograms(partition, requests, n_levels, n_bins)
    )
    n_reducers = math.ceil(n_partitions * sum(n_cells.values()) / MAX_COLLECTED_CELLS)

    def shard_by_reducer(partition_id: int, partials):
        for tree_id, (cells, sums) in partials:
            bounds = np.searchsorted(
                cells, np.linspace(0, n_cells[tree_id], n_reducers + 1)
            )
            for reducer in range(n_reducers):
                shard = slice(bounds[reducer], bounds[reducer + 1])
                yield reducer, (tree_id, partition_id, (cells[shard], sums[shard]))

    def merge_shards(records):
        shards = sorted((shard for _, shard in records), key=lambda shard: shard[:2])
        for tree_id, size in n_cells.items():
            yield tree_id, to_sparse(
                sum_histograms(
                    (hist for key, _, hist in shards if key == tree_id), size
                )
            )

    if n_reducers > 1 and n_partitions > 2:
        partials_rdd = (
            partials_rdd.mapPartitionsWithIndex(shard_by_reducer)
            .partitionBy(n_reducers, int)
            .mapPartitions(merge_shards)
        )
    collected = partials_rdd.collect()
    for tree_id, size in n_cells.items():
        yield sum_histograms((hist for key, hist in collected if key == tree_id), size)


def _find_best_splits(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ordered cells, return the best split's variance reduction, last left bin and both children's sums."""
    cumulative = cells.cumsum(axis=1)
    total = cumulative[:, -1:]
    n_left = cumulative.real[:, :-1]
    left_sum = cumulative.imag[:, :-1]
    weight_product = n_left * (total.real - n_left)
    deviation = left_sum - n_left * (total.imag / total.real)
    valid = (weight_product > 0) & (cells.real[:, :-1] > 0)
    gains = np.divide(
        deviation * deviation,
        weight_product,
        out=np.zeros(weight_product.shape),
        where=valid,
    )
    rows = np.arange(len(cells))
    split_bin = gains.argmax(axis=1)
    total = total[:, 0]
    # Constant targets can produce a tiny gain from rounding error, which is treated as zero.
    best_gain = np.where(
        gains[rows, split_bin] > 1e-20 * (total.imag / total.real) ** 2 + 1e-24,
        gains[rows, split_bin],
        0,
    )
    return (
        best_gain,
        split_bin,
        np.column_stack(
            [cumulative[rows, split_bin], total - cumulative[rows, split_bin]]
        ),
    )


def _compute_bin_thresholds(
    value_counts: list[list[float]], max_bins: int
) -> np.ndarray:
    values, counts = np.array(sorted(value_counts)).T
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    stride = target = counts.sum() / max_bins
    split_indices = []
    for index, (count_before, count_after) in enumerate(
        pairwise(counts.cumsum().tolist())
    ):
        if abs(count_before - target) < abs(count_after - target):
            split_indices.append(index)
            target += stride
    return midpoints[split_indices]
