"""Tests for exact deduplication against a reference that groups by the full text, ignoring whitespace."""

import random
import re

from pyspark.sql import functions as F

from offblock.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from offblock.llm.queries import exact_dedup
from offblock.llm.sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted
from tests.tables import assert_same_table, run_sql


def exact_dedup_brute_force(texts: list[str | None]) -> list[tuple]:
    keys = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in texts]
    groups = [
        [doc_id for doc_id, key in enumerate(keys) if key == group_key]
        for group_key in keys
    ]
    canonical_ids = [
        min(group, key=lambda i: (-len(texts[i] or ""), i)) for group in groups
    ]
    return [
        (i, canonical_ids[i], len(groups[i]), i == canonical_ids[i])
        for i in range(len(texts))
    ]


def test_distinguishes_texts_with_shared_blocks(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab \n", k=rng.randrange(14))) for _ in range(400)] + [
        "é" * 3,
        "é é\x0bé",
        "é\xa0éé",
    ]
    assert collect_sorted(
        find_exact_duplicates(documents(spark, texts), block_bytes=2)
    ) == exact_dedup_brute_force(texts)


def test_handles_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " ", EDGE_CASE_TEXTS[-1] + "!"]
    assert collect_sorted(
        find_exact_duplicates(documents(spark, texts), block_bytes=2**16)
    ) == exact_dedup_brute_force(texts)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (None, "ab"), (3, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"kept": F.lit(0), "_listed": F.lit(1)}
    )
    assert set(map(tuple, deduped_rows := drop_exact_duplicates(docs).collect())) == {
        (1, "a b", 0, 1),
        (None, "ab", 0, 1),
        (3, "c", 0, 1),
    }
    assert len(deduped_rows) == 3
    assert find_exact_duplicates(docs.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_table(
        exact_dedup(spark, small_dir), run_sql(small_dir, EXACT_DUPLICATE_GROUPS_SQL)
    )
