"""Tests for manifest digests and inclusion proofs against in-memory Merkle trees."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from offblock.llm.merkle_manifest import (
    ManifestLayout,
    Manifest,
    build_manifest,
    diff_manifests,
    build_proofs,
    verify_rows,
)
from tests.llm.brute_force import folded_root, leaf_digest, build_manifest_rows
from tests.llm.samples import EDGE_CASE_TEXTS

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# Group sizes near powers of three (the fan-out), and source names that sort differently in UTF-8 and UTF-16.
GROUP_SIZES = {"hot": 28, None: 9, "": 1, "a": 3, "B": 4, "￮": 2, "\U0001f600": 10}
ROWS = [
    (
        50 - 7 * i - size,
        source,
        "en" if i % 2 else None,
        i or None,
        EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
    )
    for source, size in GROUP_SIZES.items()
    for i in range(size)
]
ROWS += [(5, "copies", "en", 1, "x")] * 7 + [
    (5, "copies", "en", 1, "y"),
    (None, "copies", None, None, None),
]


def collect_proofs(df) -> list[tuple]:
    return sorted(
        (
            (*row[:4], [tuple(segment) for segment in row["proof"]])
            for row in df.collect()
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def manifest(spark) -> Manifest:
    colliding_cols = {
        name: F.lit(0) for name in ("tree", "rank", "digest", "leaf", "id", "position")
    }
    return build_manifest(
        spark.createDataFrame(ROWS, SCHEMA).coalesce(3).withColumns(colliding_cols),
        ManifestLayout(fan_out=3),
    )


def test_proofs_match_in_memory_reference(manifest):
    assert collect_proofs(build_proofs(manifest)) == sorted(
        build_manifest_rows(ROWS, 3), key=repr
    )


def test_identical_subtrees_are_deduplicated(manifest):
    duplicate_digest = leaf_digest((5, "copies", "en", 1, "x"))
    assert [row["children"] for row in manifest.nodes.collect()].count(
        [duplicate_digest] * 3
    ) == 1


def test_only_unchanged_rows_pass_verification(spark, manifest):
    changed = (*ROWS[20][:4], "other")
    moved = (ROWS[21][0], "a", *ROWS[21][2:])
    unknown = (999, "a", "en", 1, "x")
    results = verify_rows(
        manifest, spark.createDataFrame([*ROWS, changed, moved, unknown], SCHEMA)
    ).collect()
    proofs = {doc_id: proof for doc_id, *_, proof in build_manifest_rows(ROWS, 3)}
    assert sum(row["verified"] for row in results) == len(ROWS) == len(results) - 3
    assert {
        row["doc_id"]: row["folded_root"] for row in results if not row["verified"]
    } == {
        999: None,
        **{
            row[0]: folded_root(leaf_digest(row), proofs[row[0]])
            for row in (changed, moved)
        },
    }


def test_reloaded_manifest_builds_proofs_for_selected_ids(spark, manifest, root):
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, root)
    manifest.save(root)
    ids_df = spark.createDataFrame([(ROWS[27][0],), (999,)], "doc_id long")
    expected = [row for row in build_manifest_rows(ROWS, 3) if row[0] == ROWS[27][0]]
    assert collect_proofs(build_proofs(Manifest.load(spark, root), ids_df)) == expected


@pytest.mark.parametrize("rows", [[], ROWS[:1]])
def test_root_is_leaf_digest_for_single_row_and_none_for_empty_input(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    manifest = build_manifest(docs)
    assert manifest.root == (leaf_digest(rows[0]) if rows else None)
    assert verify_rows(manifest, docs).select("proof", "verified").collect() == [
        ([], True)
    ] * len(rows)


def test_diff_reports_removed_added_and_changed_rows(spark, manifest):
    removed = ROWS[3]
    changed = ROWS[20]
    moved = ROWS[21]
    duplicate = ROWS[-3]
    null_id_row = ROWS[-1]
    new_rows = [
        row for row in ROWS if row not in (removed, changed, moved, null_id_row)
    ]
    new_rows += [
        (*changed[:4], "other"),
        (moved[0], None, *moved[2:]),
        duplicate,
        duplicate,
        (999, "new", "en", 1, "x"),
    ]
    new_manifest = build_manifest(
        spark.createDataFrame(new_rows, SCHEMA).coalesce(2), manifest.layout
    )
    assert {
        row[0]: row[1:] for row in diff_manifests(manifest, new_manifest).collect()
    } == {
        removed[0]: ("removed", 1, 0),
        changed[0]: ("changed", 1, 1),
        moved[0]: ("changed", 1, 1),
        duplicate[0]: ("added", 0, 2),
        None: ("removed", 1, 0),
        999: ("added", 0, 1),
    }


def test_diff_handles_identical_and_empty_manifests_and_rejects_column_mismatch(
    spark, manifest
):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert diff_manifests(manifest, manifest).collect() == []
    assert sum(
        row["n_added"]
        for row in diff_manifests(build_manifest(empty_df), manifest).collect()
    ) == len(ROWS)
    with pytest.raises(ValueError, match="different columns"):
        diff_manifests(
            manifest, replace(manifest, layout=ManifestLayout(fields=["text"]))
        )
