"""Tests for periodic runs, Lyndon arrays and longest common extensions against brute-force references."""

import random
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offblock.llm.lyndon import LongestCommonExtensions, lyndon_lengths
from offblock.llm.periodic_runs import (
    collapse_runs,
    find_runs,
    longest_run,
    find_sequence_runs,
)
from tests.llm.brute_force import collapsed, find_runs_brute_force, split_words
from tests.llm.samples import EDGE_CASE_TEXTS, documents


def fibonacci_word(length: int) -> str:
    word, previous = "ab", "a"
    while len(word) < length:
        word, previous = word + previous, word
    return word[:length]


def generate_periodic_text(rng: random.Random) -> str:
    """Generate repeating word sequences with varied periods and lengths near the minimum run length."""
    words = []
    for _ in range(rng.randrange(1, 7)):
        pattern = rng.choices(
            ["a", "b", "A", "é", "w\xa0x"][: rng.randrange(1, 6)],
            k=rng.randrange(1, 15),
        )
        words += (pattern * 30)[: rng.randrange(8, 32)]
    return "".join(
        word + rng.choice([" ", "\n", " \t", "\x0b\x0c\r"]) for word in words
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_lyndon_word_ends_at_next_smaller_suffix(symbols):
    n = len(symbols)
    expected = [
        next(j for j in range(i + 1, n + 1) if symbols[j:] < symbols[i:]) - i
        for i in range(n)
    ]
    assert lyndon_lengths(np.array(symbols, np.int32)).tolist() == expected


def test_longest_common_extensions_forward_and_backward():
    word = fibonacci_word(200)
    first, second = np.triu_indices(len(word) + 1, 1)
    extensions = LongestCommonExtensions(np.frombuffer(word.encode(), np.uint8))

    def common_prefix_length(a: str, b: str) -> int:
        return next(
            (index for index, (x, y) in enumerate(zip(a, b)) if x != y),
            min(len(a), len(b)),
        )

    pairs = list(zip(first.tolist(), second.tolist()))
    assert extensions.after(first, second).tolist() == [
        common_prefix_length(word[i:], word[j:]) for i, j in pairs
    ]
    assert extensions.before(first, second).tolist() == [
        common_prefix_length(word[:i][::-1], word[:j][::-1]) for i, j in pairs
    ]


def test_runs_match_brute_force_on_all_short_binary_sequences():
    for symbols in (
        symbols for length in range(11) for symbols in product([0, 1], repeat=length)
    ):
        actual = [
            (start, length, period)
            for start, period, length in find_sequence_runs(
                np.array(symbols, np.int32), 2
            ).tolist()
        ]
        assert actual == find_runs_brute_force(symbols, 2)


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "x " * 11,
        "x " * 11,
        "x " * 12,
        " ".join(fibonacci_word(700)),
    ]
    texts += [generate_periodic_text(rng) for _ in range(300)]
    rows = (
        find_runs(documents(spark, texts))
        .withColumn("longest", longest_run(F.col("runs")))
        .collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        words = split_words(row["text"])
        runs = find_runs_brute_force(words)
        assert (row["n_words"], row["runs"], row["collapsed"]) == (
            len(words),
            runs,
            collapsed(words, runs),
        )
        assert row["longest"] == min(runs, key=lambda run: (-run[1], run), default=None)


def test_find_runs_handles_very_long_runs_and_periods(spark):
    page = " ".join(map(str, range(30_000)))
    rows = (
        find_runs(documents(spark, [EDGE_CASE_TEXTS[-1], f"so {page} {page} 0 end"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["runs"] for row in rows] == [[(0, 80_000, 4)], [(1, 60_001, 30_000)]]
    assert [row["collapsed"] for row in rows] == ["a very long text.", f"so {page} end"]


def test_find_runs_overwrites_conflicting_columns_and_handles_empty_input(spark):
    docs = documents(spark, ["ha ha ha no"]).withColumns(
        {"runs": F.lit(1), "_record": F.lit(2)}
    )
    (row,) = find_runs(docs, min_length=3).collect()
    assert (row["runs"], row["_record"], row["collapsed"]) == ([(0, 3, 1)], 2, "ha no")
    assert find_runs(documents(spark, [])).collect() == []
    assert find_runs(documents(spark, [None])).first()[2:] == (0, [], "")


def test_collapse_runs_preserves_whitespace_and_other_columns(spark):
    text = "Menü:\n\n  " + "buy now\n" * 7 + "\n\tThe end 😀\n"
    docs = spark.createDataFrame([(text, 1, 2)] * 2, "body string, cuts int, _cut int")
    assert (
        collapse_runs(docs, "body").collect()
        == [("Menü:\n\n  buy now\n\n\tThe end 😀\n", [(16, 64)], 2)] * 2
    )
    assert collapse_runs(docs.limit(0), "body").collect() == []
    assert collapse_runs(documents(spark, [None])).collect() == [(0, None, [])]


def test_cut_spans_remove_exactly_the_collapsed_words(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(
            rng.choice([str, str.strip])(generate_periodic_text(rng))
            for _ in range(300)
        ),
        None,
        "",
    ]
    rows = sorted(
        collapse_runs(documents(spark, [*texts, EDGE_CASE_TEXTS[-1]])).collect()
    )
    assert rows.pop()[1:] == (
        "a very long text. ",
        [(17, len(EDGE_CASE_TEXTS[-1]) - 1)],
    )
    for text, row in zip(texts, rows, strict=True):
        offsets, words = [
            0,
            *(offset for cut in row["cuts"] for offset in cut),
            None,
        ], split_words(text)
        assert row["text"] == (
            text
            and "".join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
        )
        assert " ".join(split_words(row["text"])) == collapsed(
            words, find_runs_brute_force(words)
        )
