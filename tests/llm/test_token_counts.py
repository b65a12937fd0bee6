"""Tests for incremental token counting against a full re-encode of the edited text."""

import os
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offblock.llm.queries import BPE_RANKS_FILE, token_counts
from offblock.llm.secret_scan import redact_secrets
from offblock.llm.token_counts import (
    Edit,
    SegmentTree,
    apply_edits,
    count_tokens,
    edit_text,
    split_into_leaves,
    token_counter,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents

RANKS_PATH = str(Path(os.environ["TOKENIZER_DIR"], BPE_RANKS_FILE))
TOKEN_COUNTER = token_counter(Path(RANKS_PATH).read_bytes())
REFERENCE_TOKENIZER = Tokenizer.from_file(
    str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
)
REFERENCE_TOKENIZER.encode_special_tokens = True
TEXT_STRATEGY = st.lists(
    st.sampled_from([*"  \n\t'.,s1é日。\xa0\x1c_", "the", "ll", "ing"]), max_size=40
).map("".join)


def whole_count(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=500, deadline=None)
@given(TEXT_STRATEGY, st.data())
def test_token_count_stays_exact_after_repeated_edits(text, data):
    tree = SegmentTree.over(split_into_leaves(text, TOKEN_COUNTER, leaf_chars=1))
    for _ in range(3):
        offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
        edits = [
            Edit(start, end, data.draw(TEXT_STRATEGY))
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        expected = text
        for start, end, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[end:]
        text, tree, _ = edit_text(text, tree, edits, TOKEN_COUNTER)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(expected),
            whole_count(expected),
        )


def test_edit_reencodes_only_nearby_text_and_large_insert_adds_leaves():
    text = EDGE_CASE_TEXTS[-1]
    tree = SegmentTree.over(split_into_leaves(text, TOKEN_COUNTER))
    text, tree, n_encoded = edit_text(
        text, tree, [Edit(1000, 1001, "new words " * 500)], TOKEN_COUNTER
    )
    assert n_encoded < 5600 and tree.tokens[1] == whole_count(text)
    assert edit_text(text, tree, [Edit(3000, 3002, "x")], TOKEN_COUNTER)[2] < 600


def test_counts_tokens_in_very_long_whitespace_run():
    assert (
        sum(
            tokens
            for _, tokens in split_into_leaves(" " * 1_200_000 + "x", TOKEN_COUNTER)
        )
        == 1_200_000
    )


def test_handles_edge_case_texts_malformed_edits_and_conflicting_columns(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"n_tokens": F.lit("old"), "token_tree": F.lit(0)}
    )
    counted_df = count_tokens(docs, RANKS_PATH)
    assert [row["n_tokens"] for row in counted_df.collect()] == list(
        map(whole_count, EDGE_CASE_TEXTS)
    )
    malformed_edits = [
        (-5, 1, "A"),
        (0, 2, None),
        (None, 1, "ignored"),
        None,
        (999_999, 999_999, " z"),
    ]
    rows = [
        (doc_id, malformed_edits if doc_id != 1 else None)
        for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    edits_df = spark.createDataFrame(
        rows,
        "doc_id long, edits array<struct<start: int, end: int, replacement: string>>",
    )
    edited_df = apply_edits(counted_df.join(edits_df, "doc_id"), RANKS_PATH).orderBy(
        "doc_id"
    )
    expected = [
        f"A{(text or '')[2:]} z" if doc_id != 1 else ""
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert edited_df.select("text", "n_tokens").collect() == [
        (text, whole_count(text)) for text in expected
    ]
    assert count_tokens(docs.limit(0), RANKS_PATH).collect() == []


def test_token_counts_deduplicates_by_doc_id(spark, tmp_path):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "b c"), (1, "b c"), (2, None)], "doc_id long, text string"
    )
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(
        token_counts(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
    ) == [(1, 2), (2, 0)]


def test_corpus_token_counts_before_and_after_redaction(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    texts = (
        redact_secrets(docs.withColumn("original", F.col("text")))
        .select("doc_id", "original", "text")
        .collect()
    )
    actual = {row["doc_id"]: row for row in token_counts(spark, sample_dir).collect()}
    assert len(actual) == len(texts) and any(row["n_edits"] for row in actual.values())
    for doc_id, original, redacted in texts:
        assert (actual[doc_id]["n_tokens"], actual[doc_id]["n_tokens_edited"]) == (
            TOKEN_COUNTER(original),
            TOKEN_COUNTER(redacted),
        )
