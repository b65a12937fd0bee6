"""Tests for the Chosen Path Jaccard similarity join against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offblock.llm import jaccard_join as join_module
from offblock.llm.jaccard_join import ChosenPathConfig, jaccard_join
from offblock.llm.queries import ngram_jaccard_join
from offblock.llm.shingles import (
    compute_minhash_sketches,
    pairwise_intersection_sizes,
    compute_shingle_sets,
)
from offblock.llm.workers import lengths_to_offsets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    components_and_degrees,
    documents,
    collect_sorted,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def jaccard_dedup_brute_force(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    pairs = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    )
    return [
        (i, root, degree, i == root)
        for i, (root, degree) in components_and_degrees(
            range(len(texts)), pairs
        ).items()
    ]


def test_shingle_set_and_intersection_sizes_match_reference():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("aAb", k=rng.randrange(30))) for _ in range(80)),
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), 5)
    expected = list(map(shingles, texts))
    assert list(map(len, shingle_sets)) == list(map(len, expected))
    overlaps = pairwise_intersection_sizes(
        np.concatenate(shingle_sets), lengths_to_offsets(list(map(len, shingle_sets)))
    )
    assert all(
        overlaps[i, j] == len(expected[i] & expected[j])
        for i, j in combinations(range(len(texts)), 2)
    )


def test_minhash_agreement_matches_recall_model():
    rng = random.Random(2)
    texts = [words(rng, 54) for _ in range(1500)]
    full, truncated = (
        compute_shingle_sets(pa.array(" ".join(text[:n]) for text in texts), 5)
        for n in (54, 44)
    )
    agreement = (
        compute_minhash_sketches(full, 128) == compute_minhash_sketches(truncated, 128)
    ).sum(axis=1)
    assert agreement.mean() == pytest.approx(0.8 * 128, abs=0.5)
    assert agreement.var() == pytest.approx(0.8 * 0.2 * 128, rel=0.15)
    assert agreement.min() >= ChosenPathConfig().least_agreement


def test_required_runs_increase_with_depth_and_recall():
    assert (
        ChosenPathConfig(max_depth=1).runs_needed()
        < ChosenPathConfig().runs_needed()
        < ChosenPathConfig(recall=0.999999).runs_needed()
    )


def test_handles_boilerplate_skew_and_pairs_at_threshold(spark):
    rng = random.Random(3)
    boilerplate, base = words(rng, 30), words(rng, 80)
    texts = [boilerplate + words(rng, 30) for _ in range(90)]
    texts += [text[:length] for text, length in zip(texts, [50, 49, 48] * 10)]
    texts += [base[:i] + words(rng, 1) + base[i + 1 :] for i in range(0, 80, 2)]
    texts += [base + words(rng, 1) for _ in range(40)] + [base] * 30
    for _ in range(25):
        text = words(rng, 54)
        texts += [text, text[:44], text[:43]]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, "X"]
    actual = jaccard_join(
        documents(spark, texts),
        search=ChosenPathConfig(task_limit=40, bucket_limit=8, tile_rows=30),
    )
    assert collect_sorted(actual) == jaccard_dedup_brute_force(texts)


def test_pages_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    rng, cluster_sizes = random.Random(4), []
    template = words(rng, 79)
    texts = [template + words(rng, rng.randrange(14, 26)) for _ in range(600)]
    texts += [text[:-2] for text in texts[:10]]
    texts, original_compare = list(map(" ".join, texts)), join_module._compare_in_tiles

    def spy_compare(sets_df, config):
        cluster_sizes.extend(
            size for _, size in sets_df.groupBy("cluster").count().collect()
        )
        return original_compare(sets_df, config)

    monkeypatch.setattr(join_module, "_compare_in_tiles", spy_compare)
    assert collect_sorted(
        jaccard_join(documents(spark, texts))
    ) == jaccard_dedup_brute_force(texts)
    assert cluster_sizes == [2] * 10


def test_large_near_duplicate_cluster_does_not_explode_shingles(spark, monkeypatch):
    rng = random.Random(5)
    plans = []
    original_store = join_module.store
    base = words(rng, 150)
    edit_positions = (
        set(rng.sample(range(150), rng.randrange(1, 5))) for _ in range(300)
    )
    texts = [
        " ".join(
            words(rng, 1)[0] if i in positions else word for i, word in enumerate(base)
        )
        for positions in edit_positions
    ]

    def spy_store(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_store(df)

    monkeypatch.setattr(join_module, "store", spy_store)
    assert collect_sorted(
        jaccard_join(documents(spark, texts))
    ) == jaccard_dedup_brute_force(texts)
    assert any("delta" in plan for plan in plans) and not any(
        "explode(delta" in plan for plan in plans
    )


def test_handles_empty_input_and_rejects_non_integer_ids(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    with pytest.raises(TypeError, match="must be integers"):
        jaccard_join(spark.createDataFrame([("a", "b")], "doc_id string, text string"))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "a b", 0), (1, "a b", 0), (2, "A  b", 0), (None, "a b", 0)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, class_id long"
    ).coalesce(1)
    assert sorted(map(tuple, jaccard_join(docs).collect()), key=str) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, None, 0, True),
    ]


def test_query_matches_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_sorted(
        ngram_jaccard_join(spark, small_dir)
    ) == jaccard_dedup_brute_force(texts)
