"""Executor-side operations on blocks of binned rows: route rows to tree nodes and aggregate by node and bin.

Each histogram cell is a complex number: the real part is the sum of row weights, and the imaginary
part is the weighted sum of targets.
"""

import gc
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_ROWS = 30_000
# A live object count above this comes from imported modules rather than from a task.
GC_FREEZE_THRESHOLD = 10_000
# Sentinel tree ID for the previous boosted tree's leaf statistics, which are stored in the blocks.
PREVIOUS = -1

# Bins by row and feature; targets; weights by tree and row (None if all 1); cached node IDs (or None);
# and the previous boosted tree's per-leaf row count + i * sum of squared targets (or None).
Block = tuple[
    np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None, np.ndarray | None
]
# Per node: split feature, its first bin, left child (a leaf points to itself), and a bitmask of bins that go right.
Routes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def binned(
    batches: Iterable, edges: Sequence[np.ndarray | None], starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Convert Arrow batches of features and labels into blocks of bin indices and labels.

    Categorical features have no edges and use the category index as the bin.
    """
    bins, labels = [], []
    for batch in batches:
        values = batch.column(0).flatten().to_numpy().reshape(-1, len(edges))
        labels.append(batch.column(1).to_numpy(zero_copy_only=False))
        if not (np.isfinite(values).all() and np.isfinite(labels[-1]).all()):
            raise ValueError("Features and labels must be finite")
        columns = [
            x if bin_edges is None else np.searchsorted(bin_edges, x)
            for x, bin_edges in zip(values.T, edges)
        ]
        bins.append((np.column_stack(columns) + starts[:-1]).astype(np.uint16))
        if sum(map(len, labels)) >= BLOCK_ROWS:
            yield np.concatenate(bins), np.concatenate(labels)
            bins, labels = [], []
    if labels:
        yield np.concatenate(bins), np.concatenate(labels)


def freeze_gc() -> None:
    """Exclude objects from this worker's imported modules from garbage collection.

    A reused worker runs a collection after every task, and traversing NumPy and pandas objects takes
    as long as computing the histograms for one tree level.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def make_node_router(routes: Routes, steps: int):
    """Return a function that routes the given rows of a block `steps` levels down a tree and returns their node IDs."""
    feature, first_bin, left, bitmask = routes
    goes_right = np.unpackbits(bitmask, axis=1)
    node_offsets, goes_right = (
        np.arange(len(left)) * goes_right.shape[1] - first_bin,
        goes_right.ravel(),
    )

    def route(block: Block, rows: np.ndarray) -> np.ndarray:
        bins, cached_nodes = block[0], block[3]
        flat_bins = bins.ravel()
        row_offsets = rows * bins.shape[1]
        nodes = (
            np.zeros(len(rows), np.intp)
            if cached_nodes is None
            else cached_nodes.take(rows).astype(np.intp)
        )
        for _ in range(steps):
            value_indices = feature.take(nodes, mode="clip")
            value_indices += row_offsets
            mask_indices = node_offsets.take(nodes, mode="clip")
            mask_indices += flat_bins.take(value_indices, mode="clip")
            nodes = left.take(nodes, mode="clip")
            nodes += goes_right.take(mask_indices, mode="clip")
        return nodes

    return route


def bagged(
    blocks: Iterable[Block], n_bags: int, seed: int, partition: int
) -> Iterator[Block]:
    """Add a Poisson bootstrap weight per tree and row to a partition's blocks."""
    rng = np.random.default_rng([seed, partition, n_bags])
    for bins, targets, *_ in blocks:
        yield bins, targets, rng.poisson(1.0, (n_bags, len(targets))).astype(
            np.uint8
        ), None, None


def get_bagged_rows(block: Block, tree_id: int) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the indices and weights of a tree's in-bag rows. The weights are None for an unweighted block."""
    targets, weights = block[1:3]
    if weights is None:
        return np.arange(len(targets)), None
    rows = np.flatnonzero(weights[tree_id] > 0)
    return rows, weights[tree_id].take(rows)


def node_histograms(
    blocks: Iterable[Block],
    wanted: dict[int, tuple[Routes, np.ndarray]],
    steps: int,
    n_bins: int,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield each tree's concatenated histograms for the requested nodes, as sparse (cell indices, sums).

    At the root level, the previous boosted tree's leaf statistics are also summed and yielded under `PREVIOUS`.
    """
    freeze_gc()
    tree_states = []
    previous_stats = np.zeros(1, complex)
    for tree_id, (routes, nodes) in wanted.items():
        node_offsets = np.full(len(routes[0]), -1)
        node_offsets[nodes] = np.arange(len(nodes)) * n_bins
        tree_states.append(
            (
                tree_id,
                make_node_router(routes, steps),
                node_offsets,
                np.zeros(len(nodes) * n_bins, complex),
            )
        )
    for block in blocks:
        bins, targets = block[:2]
        if not steps and block[4] is not None:
            previous_stats = previous_stats + block[4]
        for tree_id, route, node_offsets, sums in tree_states:
            rows, weights = get_bagged_rows(block, tree_id)
            cell_offsets = node_offsets.take(route(block, rows))
            selected = np.flatnonzero(cell_offsets >= 0)
            rows = rows.take(selected)
            row_stats = 1 + 1j * targets.take(rows)
            if weights is not None:
                row_stats *= weights.take(selected)
            cells = bins.take(rows, axis=0).T.astype(np.intp, order="C")
            cells += cell_offsets.take(selected)
            for feature_cells in cells:
                np.add.at(sums, feature_cells, row_stats)
    for tree_id, _, _, sums in tree_states:
        yield tree_id, filled(sums)
    yield PREVIOUS, filled(previous_stats)


def filled(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a dense histogram to sparse form: the indices and sums of its non-empty cells."""
    cells = np.flatnonzero(sums.real > 0)
    return cells.astype(np.int32), sums.take(cells)


def added(parts: Iterable[tuple[np.ndarray, np.ndarray]], n_cells: int) -> np.ndarray:
    """Merge sparse partial histograms from several tasks into one dense histogram."""
    total = np.zeros(n_cells, complex)
    for cells, sums in parts:
        # Cell indices are unique within a task, and `np.add.at` is many times slower on unpickled arrays.
        total[cells] += sums
    return total


def leaf_totals(
    blocks: Iterable[Block], trees: dict[int, tuple[Routes, int]]
) -> Iterator[dict[int, np.ndarray]]:
    """Aggregate by tree and leaf: total weight, weighted sum and sum of squares of the targets, and row count."""
    routers = {
        tree_id: make_node_router(*router_args)
        for tree_id, router_args in trees.items()
    }
    totals = {
        tree_id: np.zeros((len(routes[0]), 4)) for tree_id, (routes, _) in trees.items()
    }
    for block in blocks:
        for tree_id, total in totals.items():
            rows, weights = get_bagged_rows(block, tree_id)
            nodes = routers[tree_id](block, rows)
            targets = block[1].take(rows)
            weighted_targets = targets if weights is None else weights * targets
            for column, values in enumerate(
                (weights, weighted_targets, weighted_targets * targets, None)
            ):
                total[:, column] += np.bincount(nodes, values, len(total))
    yield totals


def with_nodes(blocks: Iterable[Block], routes: Routes) -> Iterator[Block]:
    """Route each row one level further down the tree and cache its node ID in the block."""
    route = make_node_router(routes, 1)
    for block in blocks:
        yield *block[:3], route(block, np.arange(len(block[1]))).astype(np.int32), None


def residuals(
    blocks: Iterable[Block],
    routes: Routes,
    steps: int,
    scale: float,
    explained: np.ndarray,
) -> Iterator[Block]:
    """Replace each block's targets with the residuals `scale * target - explained[leaf]`.

    Each block also stores the per-leaf row count and sum of squares of its input targets.
    """
    freeze_gc()
    route = make_node_router(routes, steps)
    for block in blocks:
        bins, targets = block[:2]
        leaves = route(block, np.arange(len(targets)))
        counts, sum_squares = (
            np.bincount(leaves, values, len(explained))
            for values in (None, targets * targets)
        )
        yield bins, scale * targets - explained.take(
            leaves
        ), None, None, counts + 1j * sum_squares


def squared_errors(
    blocks: Iterable[Block], trees: Sequence[tuple[Routes, int, np.ndarray]]
) -> Iterator[complex]:
    """Yield row count + i * sum of squared errors for an ensemble that predicts the sum of its leaf values."""
    routers = [
        (make_node_router(routes, steps), leaf_values)
        for routes, steps, leaf_values in trees
    ]
    total = 0j
    for block in blocks:
        rows = np.arange(len(block[1]))
        errors = block[1] - sum(
            leaf_values.take(route(block, rows)) for route, leaf_values in routers
        )
        total += complex(len(rows), np.square(errors).sum())
    yield total


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
