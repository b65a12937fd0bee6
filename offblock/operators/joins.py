"""Lookup joins, upserts, hierarchy resolution and ID range filters."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.sources.tables import materialize

BROADCAST_LIMIT_BYTES = 32 * 2**20


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's uncompressed size is within the limit.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= limit_bytes else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    key: str,
    value: str,
    alias: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join the lookup where its `key` equals `on`, and add its `value` column as `alias`.

    Unmatched rows get null, and multiple matches produce one row each. An existing column named
    `alias` is overwritten.
    """
    entries = lookup.select(named(key).alias("_key"), named(value).alias("_value"))
    joined = df.join(
        broadcast_if_small(entries, limit_bytes), named(on) == F.col("_key"), "left"
    )
    return joined.withColumn(alias, F.col("_value")).drop("_key", "_value")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target`, replacing entire rows with matching keys and keeping the rest.

    Keys must not be null. Columns missing from either side are filled with null.
    """
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(updates, allowMissingColumns=True)


def resolve_roots(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """Replace each node's `parent` with its root ancestor, and add the distance to it as `n_hops`.

    Uses pointer jumping, so a chain of n edges takes log2(n) joins and is never collected in a single
    task. Expects one row per node, and raises ValueError on a cycle.
    """
    ancestors = edges.withColumn("n_hops", F.lit(1))
    for _ in range(30):
        next_hops = ancestors.select(node, parent, "n_hops").toDF(
            parent, "_next", "_more"
        )
        joined = materialize(ancestors.join(next_hops, parent, "left"))
        if joined.filter(F.col("_next").isNotNull()).isEmpty():
            return ancestors
        updates = {
            parent: F.coalesce("_next", parent),
            "n_hops": F.col("n_hops") + F.coalesce("_more", F.lit(0)),
        }
        ancestors = joined.withColumns(updates).select(*ancestors.columns)
    raise ValueError(f"The links from {node} to {parent} run in a circle")


def filter_by_id_ranges(
    df: DataFrame, ids: DataFrame, id_column: str, n_ranges: int = 64
) -> DataFrame:
    """Filter the integer `id_column` to at most `n_ranges` ranges that cover all its values in `ids`.

    Unlike a join, range predicates are pushed down to the scan, which skips non-matching row groups.
    The IDs are grouped into at most 4,097 bins, and the ranges are split at the widest gaps between bins.
    """
    id_col = named(id_column)
    min_id, max_id = ids.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return df.limit(0)
    by_bin = ids.filter(id_col.isNotNull()).groupBy(
        F.floor(id_col / ((max_id - min_id) / 4096 + 1))
    )
    bins = sorted(row[1:] for row in by_bin.agg(F.min(id_col), F.max(id_col)).collect())
    indices_by_gap = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1][1] - bins[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: n_ranges - 1]), len(bins)]
    return df.filter(
        reduce(
            or_,
            (
                id_col.between(bins[start][0], bins[end - 1][1])
                for start, end in pairwise(splits)
            ),
        )
    )
