"""Tests for embedding near-deduplication and connected components against an all-pairs reference."""

import math
import random

import numpy as np
import pytest

from offblock.llm import embedding_dedup
from offblock.llm.components import connected_components
from offblock.llm.embedding_dedup import find_embedding_duplicates, find_similar_pairs
from offblock.llm.queries import embedding_near_dedup
from offblock.llm.sql import EMBEDDING_COMPONENTS_SQL
from tests.llm.samples import components_and_degrees, collect_sorted
from tests.tables import assert_same_table, run_sql


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("width", [1, 2, 7, 64])
def test_pruning_bounds_preserve_all_similar_pairs(width):
    rng = np.random.default_rng(width)
    left = l2_normalize(rng.normal(size=(300, width)))
    right = l2_normalize(left + rng.normal(size=left.shape) * 0.33 / math.sqrt(width))
    axes, _ = np.linalg.qr(rng.normal(size=(width, width)))
    expected = set(zip(*np.nonzero(left @ right.T >= 0.95)))
    assert (
        expected and set(zip(*find_similar_pairs(left, right, axes, 0.95))) == expected
    )


def test_distant_tiles_are_not_compared():
    first_tile, n_tiles, min_tile, max_tile = embedding_dedup._plan_tiles(
        np.array([4, 4, 0, 0, 30, 4, 0, 9]), 10, reach=1
    )
    assert (first_tile.tolist(), n_tiles[4]) == ([0, 0, 0, 0, 1, 4, 4, 5], 3)
    assert (max_tile[0], min_tile[7]) == (0, 4)


def test_handles_transitive_matches_duplicates_and_skew_across_tiles(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(350, 6)) * [3, 1, 1, 0.5, 0.5, 0.2]
    matrix = np.vstack(
        [
            base_vectors,
            base_vectors[0] + rng.normal(size=(200, 6)) * 1e-4,
            base_vectors[:50],
            base_vectors[50:60] * 1e200,
        ]
    )
    vectors = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>"
    )
    normalized = l2_normalize(matrix / np.abs(matrix).max(axis=1, keepdims=True))
    expected = components_and_degrees(
        range(len(matrix)),
        np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1)).tolist(),
    )
    actual = find_embedding_duplicates(vectors.coalesce(2), tile_rows=60)
    assert collect_sorted(actual) == [
        (i, degree, root, i == root) for i, (root, degree) in expected.items()
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [2.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = spark.createDataFrame(
        [(*row, "x") for row in rows],
        "vec_id long, embedding array<float>, kept string",
    )
    expected = {(i, 0, i, True) for i in (*range(len(invalid_vectors)), 22, None)} | {
        (20, 1, 20, True),
        (21, 1, 20, False),
    }
    assert (
        set(map(tuple, find_embedding_duplicates(vectors.coalesce(1)).collect()))
        == expected
    )
    assert find_embedding_duplicates(vectors.limit(0)).collect() == []


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [2.0, 0.0, 0.0, 0.0]),
        (2, [1.0, 1.0, 1.0, 1.0]),
        (3, [1.0, -1.0, -1.0, -1.000001]),
    ]
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(1)
    actual = collect_sorted(find_embedding_duplicates(vectors, threshold=0.5))
    assert actual == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_table(
        embedding_near_dedup(spark, small_dir),
        run_sql(small_dir, EMBEDDING_COMPONENTS_SQL),
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    nodes = random.Random(3).sample(range(-100, 200), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((999, node) for node in nodes[200:]),
        (500, 500),
    ]
    expected = components_and_degrees({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(4)
    )
    assert collect_sorted(actual) == sorted(
        (node, root) for node, (root, _) in expected.items() if node != root
    )
