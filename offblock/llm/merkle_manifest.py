"""A Merkle manifest of a dataset, stored as a content-addressed DAG, with proofs built by top-down traversal.

Every row is a leaf. Each group's leaves form a tree ordered by id, and the groups' subroots form
a top-level tree. The trees are stored only as a mapping from each internal node's digest to its
children's digests.

A leaf's rank, written with the fan-out as its base, encodes its path from the root. At each level,
a request looks up its current node, moves to the child selected by the next digit, and records the
siblings. The recorded siblings, in reverse order, form the proof. Requests with the same leading
digits are deduplicated into one row, so the root is looked up once and no join has a hot key.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.llm.rows import filter_by_ids, store
from offblock.operators.ranking import with_positions
from offblock.sources import files
from offblock.sources.tables import create_small_table

PROOF_SCHEMA = "array<struct<position: int, siblings: array<string>>>"

_MANIFEST_TABLES = ("leaves", "groups", "nodes")


@dataclass(frozen=True)
class ManifestLayout:
    """The columns hashed into each leaf, the columns that order and group the leaves, and the tree fan-out."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "source"
    fan_out: int = 16

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("A node needs room for two children or more")

    def leaf(self) -> Column:
        """Return a row's SHA-256. Null fields are encoded as `-`, and all others as `<byte length>:<text>`."""
        values = [named(name).cast("string") for name in self.fields]
        sizes = (F.octet_length(value).cast("string") for value in values)
        prefixes = (
            F.coalesce(F.concat(size, F.lit(":")), F.lit("-")) for size in sizes
        )
        return F.sha2(
            F.concat_ws("", *(part for pair in zip(prefixes, values) for part in pair)),
            256,
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle root (None if it is empty) and the tables needed to build inclusion proofs.

    `leaves` has each row's `id`, `leaf`, `tree` and `rank` within that tree. `groups` has each tree's
    `rank` and `height`. `nodes` has each internal node's `digest`, `children` and `level` above the
    leaves or subroots.
    """

    layout: ManifestLayout
    root: str | None
    top_height: int
    group_height: int
    leaves: DataFrame
    groups: DataFrame
    nodes: DataFrame

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last, so a partial save cannot be loaded."""
        self.leaves.write.parquet(join(path, "leaves"))
        self.groups.write.parquet(join(path, "groups"))
        self.nodes.write.partitionBy("level").parquet(join(path, "nodes"))
        header = {
            "layout": asdict(self.layout),
            "root": self.root,
            "top_height": self.top_height,
            "group_height": self.group_height,
            **{name: getattr(self, name).schema.toDDL() for name in _MANIFEST_TABLES},
        }
        files.write_text(
            self.leaves.sparkSession,
            join(path, "manifest.json"),
            json.dumps(header, indent=1),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a saved manifest from `path`."""
        if (text := files.read_text(spark, join(path, "manifest.json"))) is None:
            raise FileNotFoundError(f"{path} holds no complete manifest")
        header = json.loads(text)
        tables = {
            name: spark.read.schema(header[name]).parquet(join(path, name))
            for name in _MANIFEST_TABLES
        }
        return cls(**header | tables | {"layout": ManifestLayout(**header["layout"])})


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash every row in full and build the Merkle trees bottom-up. Only digests are shuffled.

    Leaves are sorted by id, nulls first, then by digest; duplicate rows get separate leaves. Groups
    are sorted by name in byte order, nulls first. A large group is ranked across many tasks. Columns
    outside the layout are ignored, and empty input produces a manifest with no root.
    """
    tree_key = F.coalesce(
        F.concat(F.lit("="), named(layout.group_column).cast("string")), F.lit("")
    )
    hashed = store(
        docs.select(
            tree_key.alias("tree"),
            named(layout.id_column).alias("id"),
            layout.leaf().alias("digest"),
        )
    )
    leaves = _with_rank(hashed, ["id", "digest"])
    group_nodes, group_height = _build_tree_levels(leaves, layout.fan_out)

    subroots = group_nodes.filter(F.col("width") == 1).select(
        F.lit("").alias("tree"),
        F.col("tree").alias("group"),
        F.col("level").alias("height"),
        "digest",
    )
    groups = _with_rank(subroots, ["group"])
    top_nodes, top_height = _build_tree_levels(groups, layout.fan_out)

    root_row = top_nodes.filter(
        (F.col("level") == top_height) & (F.col("width") == 1)
    ).first()
    internal_nodes = (
        group_nodes.union(top_nodes)
        .filter(F.col("level") > 0)
        .select("digest", "children", "level")
    )
    return Manifest(
        layout,
        root_row["digest"] if root_row else None,
        top_height,
        group_height,
        leaves.select("id", F.col("digest").alias("leaf"), "tree", "rank"),
        groups.select(F.col("group").alias("tree"), "rank", "height"),
        internal_nodes.dropDuplicates(["level", "digest"]),
    )


def build_proofs(manifest: Manifest, ids: DataFrame | None = None) -> DataFrame:
    """Return the id, `leaf`, `subroot`, `root` and `proof` for every leaf, or only those with the given ids.

    A proof has one segment per level, from leaf to root, with the node's `position` among its
    `siblings`. A single-row dataset has an empty proof. Unknown ids are ignored.
    """
    leaves = (
        manifest.leaves if ids is None else filter_by_ids(manifest.leaves, "id", ids)
    )
    proofs = _with_proofs(manifest, leaves.select("id", "tree", "rank"))
    return proofs.select(
        F.col("id").alias(manifest.layout.id_column), "leaf", "subroot", "root", "proof"
    )


def verify_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each row against the manifest, returning the `build_proofs` columns plus `folded_root` and `verified`.

    `folded_root` is the root recomputed from the input row and the proof of its matching leaf. Rows are
    matched by digest, falling back to the first leaf with the same id. Unmatched rows have a null
    `folded_root` and fail verification. Duplicate rows each get a result, and other columns are ignored.
    """
    layout = manifest.layout
    first_location = F.min(F.struct("tree", "rank"))
    requests = (
        docs.select(named(layout.id_column).alias("id"), layout.leaf().alias("given"))
        .join(
            manifest.leaves.groupBy(F.col("leaf").alias("given")).agg(
                first_location.alias("equal")
            ),
            "given",
            "left",
        )
        .join(
            manifest.leaves.groupBy("id").agg(first_location.alias("namesake")),
            "id",
            "left",
        )
        .select("id", "given", F.coalesce("equal", "namesake").alias("place"))
    )
    proofs = _with_proofs(manifest, store(requests.select("id", "given", "place.*")))
    return proofs.withColumn(
        "folded_root", compute_root_from_proof(F.col("given"), F.col("proof"))
    ).select(
        F.col("id").alias(layout.id_column),
        "leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias(
            "verified"
        ),
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return the id, `change`, `n_removed` and `n_added` for each id whose rows differ between two manifests.

    Unlike `verify_rows`, this detects missing rows and extra duplicates. `change` is `added` or `removed`
    if the id only gained or only lost rows, and `changed` otherwise. Null ids are treated as a single
    id. No text is read, and groups with the same subroot in both manifests are pruned before aggregation.
    """
    if (*old.layout.fields, old.layout.id_column) != (
        *new.layout.fields,
        new.layout.id_column,
    ):
        raise ValueError(
            "The manifests cover different columns, so their leaves cannot be compared"
        )
    unchanged_trees = store(
        _get_subroots(old).intersect(_get_subroots(new)).select("tree")
    )
    old_leaves, new_leaves = (
        filter_by_ids(manifest.leaves, "tree", unchanged_trees, keep=False).select(
            "id", "leaf", F.lit(sign).alias("gain")
        )
        for manifest, sign in ((old, -1), (new, 1))
    )
    delta = F.col("gain")
    changed_leaves = (
        old_leaves.union(new_leaves)
        .groupBy("id", "leaf")
        .agg(F.sum(delta).alias("gain"))
        .filter(delta != 0)
    )
    totals = changed_leaves.groupBy("id").agg(
        F.sum(F.greatest(-delta, F.lit(0))).alias("n_removed"),
        F.sum(F.greatest(delta, F.lit(0))).alias("n_added"),
    )
    change = (
        F.when(F.col("n_removed") == 0, "added")
        .when(F.col("n_added") == 0, "removed")
        .otherwise("changed")
    )
    return totals.select(
        F.col("id").alias(old.layout.id_column),
        change.alias("change"),
        "n_removed",
        "n_added",
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof. No manifest is required."""

    def hash_parent(node: Column, segment: Column) -> Column:
        return _hash_children(
            F.array_insert(segment["siblings"], segment["position"] + 1, node)
        )

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, ordered from leaf to root and left to right."""
    return _hash_children(F.flatten(proof["siblings"]))


def _hash_children(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_rank(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `rank` within its `tree`, and the tree's `width` in nodes."""
    ranked = with_positions(nodes, ["tree"], order_by).withColumnRenamed(
        "group_size", "width"
    )
    return store(ranked.withColumn("rank", F.col("position") - 1).drop("position"))


def _build_tree_levels(ranked: DataFrame, fan_out: int) -> tuple[DataFrame, int]:
    """Return the input nodes and their ancestors, each with its `level` and `children`, and the maximum level."""
    max_width = ranked.agg(F.max("width")).first()[0] or 0
    levels = [
        ranked.select(
            "tree",
            "rank",
            "width",
            F.lit(None).cast("array<string>").alias("children"),
            "digest",
        )
    ]
    while fan_out ** (len(levels) - 1) < max_width:
        parents = (
            levels[-1]
            .filter(F.col("width") > 1)
            .groupBy(
                "tree",
                _integer_divide(F.col("rank"), fan_out).alias("rank"),
                _integer_divide(F.col("width") + fan_out - 1, fan_out).alias("width"),
            )
            .agg(
                F.sort_array(F.collect_list(F.struct("rank", "digest")))[
                    "digest"
                ].alias("children")
            )
        )
        levels.append(
            store(parents.withColumn("digest", _hash_children(F.col("children"))))
        )
    numbered_levels = (
        nodes.withColumn("level", F.lit(level)) for level, nodes in enumerate(levels)
    )
    return reduce(DataFrame.union, numbered_levels), len(levels) - 1


def _get_subroots(manifest: Manifest) -> DataFrame:
    """Return each `tree` and its `subroot`, found by traversing to the tree's first leaf."""
    first_leaves = manifest.leaves.filter(F.col("rank") == 0).select("tree", "rank")
    return _with_proofs(manifest, first_leaves).select("tree", "subroot")


def _with_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add `leaf`, `subroot`, `root` and `proof` to requests that identify a leaf by `tree` and `rank`."""
    column_types = {
        "tree": "string",
        "rank": "bigint",
        "digest": "string",
        "height": "int",
    }
    root = create_small_table(
        requests.sparkSession,
        [("", 0, manifest.root, manifest.top_height)],
        column_types,
    )
    groups = manifest.groups.join(requests.select("tree").distinct(), "tree")
    group_requests = groups.select(
        F.lit("").alias("tree"), "rank", F.struct("tree", "height").alias("group")
    )
    subroots = _traverse_to_leaves(
        manifest,
        root.withColumn("path", F.array().cast(PROOF_SCHEMA)),
        group_requests,
        manifest.top_height,
    )
    start_nodes = subroots.select(
        "group.*",
        F.lit(0).alias("rank"),
        "digest",
        "path",
        F.col("digest").alias("subroot"),
    )
    return _traverse_to_leaves(
        manifest, start_nodes, requests, manifest.group_height
    ).withColumns(
        {
            "leaf": F.col("digest"),
            "root": F.lit(manifest.root).cast("string"),
            "proof": F.reverse("path"),
        }
    )


def _traverse_to_leaves(
    manifest: Manifest, start_nodes: DataFrame, requests: DataFrame, height: int
) -> DataFrame:
    """Add to each request the `digest` at its `rank` in its `tree`, and the `path` to that node.

    `start_nodes` has each tree's root `digest` at `rank` 0, its `height` and the `path` so far. Trees
    shorter than the tallest stay at their root until the traversal reaches their level.
    """
    fan_out = manifest.layout.fan_out
    children = F.col("children")
    child_index = (F.col("rank") % fan_out).cast("int")
    siblings = F.concat(
        F.slice(children, 1, child_index), F.slice(children, child_index + 2, fan_out)
    )
    segment = F.struct(child_index.alias("position"), siblings.alias("siblings"))

    frontier = start_nodes
    for level in range(max(height, 1), 0, -1):
        level_nodes = manifest.nodes.filter(F.col("level") == level).drop("level")
        parents = frontier.withColumnRenamed("rank", "parent").join(
            level_nodes, "digest", "left"
        )
        rank_prefix = _integer_divide(F.col("rank"), fan_out ** (level - 1)).alias(
            "rank"
        )
        level_requests = (
            requests if level == 1 else requests.select("tree", rank_prefix).distinct()
        )
        should_descend = F.col("height") >= level
        frontier = (
            level_requests.withColumn("parent", _integer_divide(F.col("rank"), fan_out))
            .join(parents, ["tree", "parent"], "left")
            .withColumn(
                "digest",
                F.when(should_descend, F.get(children, child_index)).otherwise(
                    F.col("digest")
                ),
            )
            .withColumn(
                "path",
                F.when(should_descend, F.array_append("path", segment)).otherwise(
                    F.col("path")
                ),
            )
            .drop("parent", "children")
        )
    return frontier
