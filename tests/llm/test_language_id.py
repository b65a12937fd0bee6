"""Tests for language identification: held-out accuracy, false-positive correction and edge cases."""

import random
import re
import tracemalloc
import zlib
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offblock.llm.language_id import (
    LanguageFilters,
    identify_language,
    filter_known_languages,
    train_language_filters,
)
from offblock.llm.queries import language_id
from tests.llm.samples import EDGE_CASE_TEXTS, documents


def generate_text(language: int, rng: random.Random, n_words: int) -> str:
    """Generate random words from a four-character alphabet unique to the language."""
    alphabet = [chr(0x4E00 + 4 * language + offset) for offset in range(4)]
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(n_words))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = language_id(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_classifies_many_languages_despite_high_false_positive_rates(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(language, rng, 300), f"l{language}") for language in range(11)
    ]
    filters = train_language_filters(
        spark.createDataFrame(rows, "text string, lang string").coalesce(1),
        filter_bytes=2048,
    )
    assert filters.slots.nbytes <= 2048 and filters.false_positive_rates.min() > 0.2
    predictions, scores = filters.classify(
        pa.array([generate_text(language, rng, 200) for language in range(12)])
    )
    assert list(predictions[:11]) == [f"l{language}" for language in range(11)]
    assert scores[:11].min() > 0.9 and scores[11] < 0.4


def extract_ngrams(text: str) -> list[str]:
    """Return the character 1- to 4-grams of each word, after padding it with a space on both sides."""
    padded_words = [f" {word} " for word in re.findall("[a-z]+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


@pytest.fixture(scope="module")
def two_languages(spark) -> tuple[dict[str, str], LanguageFilters]:
    texts = {
        "first": "A bad cab faced a deaf bee.",
        "second": "Our rotor spun, not us: 12 turns!",
    }
    train_df = spark.createDataFrame(
        texts.items(), "lang string, text string"
    ).coalesce(1)
    return texts, train_language_filters(train_df)


@pytest.mark.parametrize("window", [1, 5, 2**19])
def test_scores_match_exact_ngram_hit_rates_for_any_window_size(
    two_languages, monkeypatch, window
):
    monkeypatch.setattr("offblock.llm.language_id.WINDOW_CHARS", window)
    (train_texts, filters), texts = two_languages, [
        "a faded cabbage",
        "b",
        "spurs on a bed, torn up",
        "ace 42 sorts of runs",
    ]
    hit_rates = [
        [
            fmean(ngram in extract_ngrams(train_text) for ngram in extract_ngrams(text))
            for train_text in train_texts.values()
        ]
        for text in texts
    ]
    predictions, scores = filters.classify(pa.array([*texts, "", "42"]))
    assert list(scores) == pytest.approx([*map(max, hit_rates), 0, 0])
    assert list(predictions) == ["first", "first", "second", "second", "und", "und"]


def test_peak_memory_is_bounded_for_very_long_text(two_languages):
    filters = two_languages[1]
    sentence = "a faded cabbage "
    expected = filters.classify(pa.array([sentence]))[1]
    long_text = pa.array([sentence * 1_000_000])
    tracemalloc.start()
    scores = filters.classify(long_text)[1]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores == pytest.approx(expected) and peak_bytes < 150e6


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    train_rows = [
        ("the cat and the hat", "en"),
        ("the cat and the hat", "de"),
        (None, "fr"),
        ("12", "es"),
        ("zzz", None),
    ]
    filters = train_language_filters(
        spark.createDataFrame(train_rows, "text string, lang string").coalesce(1)
    )
    assert filters.languages == ("de", "en")
    docs = documents(spark, [*EDGE_CASE_TEXTS, "123 !?", "the hat"]).withColumns(
        {"score": F.lit("old"), "_row": F.lit(1)}
    )
    predictions = identify_language(docs, filters).orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in predictions] == ["und"] * 3 + ["de"] * (
        len(EDGE_CASE_TEXTS) - 3
    ) + ["und", "de"]
    assert filter_known_languages(docs, filters, min_score=0.6).collect() == [
        (len(EDGE_CASE_TEXTS) + 1, "the hat", "old", 1)
    ]


def test_empty_training_set_predicts_undetermined(spark):
    filters = train_language_filters(
        spark.createDataFrame([], "text string, lang string")
    )
    docs = documents(spark, ["text", "12"])
    assert identify_language(docs, filters).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0.0)]
    assert filter_known_languages(docs, filters).collect() == [(0, "text")]
    assert identify_language(docs.limit(0), filters).collect() == []
