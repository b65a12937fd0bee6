"""Exact near-duplicate search among embeddings by PCA-ordered tiled comparison.

Unit vectors are rotated onto their principal axes. Beyond the leading axes, the remainder of a dot
product is bounded by the product of the two suffix norms, so most pairs are pruned using a fraction
of the dimensions. Vectors are also partitioned into tiles along the first axis, and tiles too far
apart on it are never compared. There are no false negatives: pruning uses provable bounds, and the
remaining candidates are verified on all dimensions.

The number of tile pairs is still quadratic in the number of tiles within range of each other. Data
without a dominant axis incurs the full quadratic cost, although task size stays constant.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import is_finite, named
from offblock.llm.components import aggregate_link_summaries, summarize_links
from offblock.llm.rows import require_integer_id, deduplicate_by_id, store
from offblock.llm.workers import make_chunked_udf, iter_chunks, ship_library

AXIS_BINS = 1024
BLOCK_ROWS = 1024

# Pruning bounds are computed in float32, so they are relaxed by a margin well above its rounding error.
PRUNING_TOLERANCE = 1e-3


def find_embedding_duplicates(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    tile_rows: int = 4096,
) -> DataFrame:
    """Link all pairs of vectors whose double-precision cosine similarity is at least `threshold`.

    Returns each vector's id, `n_links`, `component_id` (the smallest id in its connected component) and
    `kept`. Vectors that are null, empty or zero, or contain null or non-finite elements, are never
    linked, nor are vectors of different dimensions. Rows are deduplicated by id; rows with a null id are
    kept unlinked. Ids must be integers. Other columns are ignored, and empty input produces empty output.
    """
    ship_library(vectors.sparkSession)
    deduped_df = deduplicate_by_id(
        vectors.select(
            require_integer_id(vectors, id_column), named(vector_column).alias("vector")
        ),
        "id",
        "vector",
    )
    is_valid = (
        F.forall("vector", is_finite)
        & F.exists("vector", lambda x: x != 0)
        & F.col("id").isNotNull()
    )
    valid_df = deduped_df.filter(is_valid)
    distinct_df = store(
        valid_df.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )

    dim_counts = (
        distinct_df.groupBy(F.size("vector").alias("width"))
        .count()
        .filter(F.col("count") > 1)
        .collect()
    )
    empty_df = distinct_df.select(
        "id", F.col("weight").alias("n_links"), F.col("id").alias("peer")
    ).limit(0)
    summary_dfs = (
        _compute_link_summaries(
            distinct_df.filter(F.size("vector") == dim), dim, threshold, tile_rows
        )
        for dim, _ in dim_counts
    )
    components_df = distinct_df.join(
        aggregate_link_summaries(reduce(DataFrame.union, summary_dfs, empty_df)),
        "id",
        "left",
    ).select(
        "vector",
        (F.col("weight") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    linked_df = valid_df.join(
        components_df.filter(F.col("n_links") > 0), "vector"
    ).drop("vector")
    component_id = F.coalesce("component", "id")
    return (
        deduped_df.select("id")
        .join(linked_df, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def compute_principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as orthonormal columns, by decreasing variance."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            for chunk in iter_chunks(batch["vector"]):
                augmented = np.pad(
                    _normalize_rows(chunk), ((0, 0), (0, 1)), constant_values=1
                )
                gram += augmented.T @ augmented
        if gram[-1, -1]:
            yield pa.record_batch([np.arange(gram.size), gram.ravel()], ["cell", "sum"])

    partial_sums_df = vectors.select("vector").mapInArrow(
        accumulate_moments, "cell long, sum double"
    )
    cell_sums = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    gram = cell_sums["sum"].to_numpy().reshape(dim + 1, dim + 1)
    mean = gram[-1, :-1] / gram[-1, -1]
    return np.linalg.eigh(gram[:-1, :-1] / gram[-1, -1] - np.outer(mean, mean))[1][
        :, ::-1
    ].copy()


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all pairs of unit vectors whose dot product is at least `threshold`.

    The axes are processed a quarter at a time. After each step, rows and columns in which no pair can
    still reach the threshold are pruned, and the loop exits early if no candidates remain.
    """
    a = (left @ axes).astype(np.float32)
    b = (right @ axes).astype(np.float32)
    rows = np.arange(len(a))
    columns = np.arange(len(b))
    boundaries = np.unique(np.linspace(0, len(axes), 5).astype(int))
    partial_dots = np.float32(0)
    for start, end in zip(boundaries[:-2], boundaries[1:-1]):
        partial_dots = partial_dots + a[rows, start:end] @ b[columns, start:end].T
        suffix_norms = np.linalg.norm(a[rows, end:], axis=1), np.linalg.norm(
            b[columns, end:], axis=1
        )
        is_candidate = (
            partial_dots + np.outer(*suffix_norms) >= threshold - PRUNING_TOLERANCE
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dots = partial_dots[row_mask][:, column_mask]
        if not len(rows):
            break
    left_idx, right_idx = np.nonzero(left[rows] @ right[columns].T >= threshold)
    return rows[left_idx], columns[right_idx]


def _compute_link_summaries(
    vectors: DataFrame, dim: int, threshold: float, tile_rows: int
) -> DataFrame:
    """Compare all pairs of tiles within range of each other and summarize links per vector, not per pair."""
    spark = vectors.sparkSession
    basis = compute_principal_axes(vectors, dim)
    first_axis = basis[:, 0].copy()
    broadcast_axes = spark.sparkContext.broadcast(basis)

    def assign_bin(chunk: pa.Array) -> pa.Array:
        return pa.array(
            ((_normalize_rows(chunk) @ first_axis + 1) / 2 * AXIS_BINS)
            .astype(np.int32)
            .clip(0, AXIS_BINS - 1)
        )

    binned_df = store(
        vectors.withColumn(
            "bin", make_chunked_udf(spark, assign_bin, "int")(F.col("vector"))
        )
    )
    bin_counts = np.zeros(AXIS_BINS, np.int64)
    for bin_id, count in binned_df.groupBy("bin").count().collect():
        bin_counts[bin_id] = count
    max_bin_distance = (
        math.ceil(math.sqrt(max(2 - 2 * threshold, 0)) / 2 * AXIS_BINS) + 1
    )
    first_tile, n_tiles, min_tile, max_tile = map(
        _lookup_by_bin, _plan_tiles(bin_counts, tile_rows, max_bin_distance)
    )

    tile = first_tile + F.pmod(F.xxhash64("id"), n_tiles)
    replicated_df = binned_df.select(
        "id",
        "weight",
        "vector",
        tile.alias("tile"),
        F.explode(F.sequence(min_tile, max_tile)).alias("other"),
    )

    def compare_tiles(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        unit_vectors = _normalize_rows(table["vector"].combine_chunks())
        tile_ids = table["tile"].to_numpy()
        ids = table["id"].to_numpy()
        weights = table["weight"].to_numpy()
        tile_blocks = [
            _blocks(np.flatnonzero(tile_ids == tile_id.as_py())) for tile_id in key
        ]
        summaries = [summarize_links(ids[:0], weights[:0], ids[:0], ids[:0])]
        for i, left in enumerate(tile_blocks[0]):
            for right in tile_blocks[1][i if key[0] == key[1] else 0 :]:
                src, dst = find_similar_pairs(
                    unit_vectors[left],
                    unit_vectors[right],
                    broadcast_axes.value,
                    threshold,
                )
                dedup_mask = (left[src] < right[dst]) | (left[0] != right[0])
                summaries.append(
                    summarize_links(
                        ids, weights, left[src[dedup_mask]], right[dst[dedup_mask]]
                    )
                )
        return pa.concat_tables(map(pa.table, summaries))

    keyed_df = replicated_df.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    return keyed_df.groupBy("low", "high").applyInArrow(
        compare_tiles, "id long, n_links long, peer long"
    )


def _plan_tiles(
    bin_counts: np.ndarray, tile_rows: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return, per bin, its slab's first tile and tile count, and the min and max tile within `reach` bins.

    Adjacent bins are merged into slabs of up to `tile_rows` rows. An oversized bin becomes a slab of
    several tiles, and its vectors are hash-partitioned across them.
    """
    slab_ids = np.zeros(len(bin_counts), np.int64)
    slab_sizes = [0]
    for bin_id, count in enumerate(bin_counts):
        if count and slab_sizes[-1] and slab_sizes[-1] + count > tile_rows:
            slab_sizes.append(0)
        slab_sizes[-1] += count
        slab_ids[bin_id] = len(slab_sizes) - 1
    n_tiles = -(-np.array(slab_sizes) // tile_rows)
    last_tile = np.cumsum(n_tiles) - 1
    bins = np.arange(len(bin_counts))
    first_tile = last_tile - n_tiles + 1
    min_slab = slab_ids[np.maximum(bins - reach, 0)]
    max_slab = slab_ids[np.minimum(bins + reach, len(bin_counts) - 1)]
    return (
        first_tile[slab_ids],
        n_tiles[slab_ids],
        first_tile[min_slab],
        last_tile[max_slab],
    )


def _lookup_by_bin(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[bin]")


def _blocks(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + BLOCK_ROWS]
        for start in range(0, len(indices), BLOCK_ROWS)
    ]


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into matrix rows, rescaling first to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
