"""Distributed connected components over integer ids. No component has to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.rows import store
from offblock.llm.workers import ship_library

EDGES_PER_PASS = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest id in its component.

    In each iteration, tasks contract their local edges to star graphs. Every node then keeps its
    smallest root, propagates it to its other roots, and moves to its grandparent (pointer jumping).
    Edges point from the larger id to the smaller and are grouped by the larger, so the root of a
    large component is never a grouping key, which avoids skew.
    """
    ship_library(edges.sparkSession)
    edges = edges.toDF("node", "root")
    while True:
        star_edges_df = edges.mapInArrow(_reduce_to_stars, "node long, root long")
        roots_df = store(
            star_edges_df.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        parents_df = roots_df.select(
            "node",
            F.col("roots")[0].alias("root"),
            F.slice("roots", 2, F.size("roots")).alias("others"),
        )
        grandparents_df = roots_df.select(
            F.col("node").alias("root"), F.col("roots")[0].alias("above")
        )
        joined_df = parents_df.join(grandparents_df, "root", "left")
        if joined_df.filter(
            F.col("above").isNotNull() | (F.size("others") > 0)
        ).isEmpty():
            return parents_df.select("node", "root")
        nodes_to_relink = F.explode(F.array_append("others", F.col("node")))
        edges = joined_df.select(
            nodes_to_relink.alias("node"), F.coalesce("above", "root").alias("root")
        )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 of an in-memory graph with the smallest node in their component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def summarize_links(
    ids: np.ndarray, weights: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> dict[str, np.ndarray]:
    """Summarize the edges between row indices `src` and `dst` as one record per linked row, not per pair.

    Each record has the row's `id`, the total weight of its neighbours (`n_links`), and the
    representative of its connected component under these edges (`peer`).
    """
    n_links = np.bincount(src, weights[dst], len(ids)) + np.bincount(
        dst, weights[src], len(ids)
    )
    linked_idx = np.flatnonzero(n_links)
    root_ids = ids[find_component_roots(len(ids), src, dst)]
    return {
        "id": ids[linked_idx],
        "n_links": n_links[linked_idx].astype(np.int64),
        "peer": root_ids[linked_idx],
    }


def aggregate_link_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate `summarize_links` records into the total `n_links` and `component` of each linked `id`."""
    summaries = store(summaries)
    roots_df = connected_components(summaries.select("id", "peer")).toDF("id", "root")
    totals_df = summaries.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return totals_df.join(roots_df, "id", "left").select(
        "id", "n_links", F.coalesce("root", "id").alias("component")
    )


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += len(batch)
        if n_buffered >= EDGES_PER_PASS:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_idx = np.unique(edges, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *endpoint_idx.reshape(edges.shape))]
    return pa.record_batch(
        [nodes[nodes != roots], roots[nodes != roots]], ["node", "root"]
    )
