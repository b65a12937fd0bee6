"""Tests for language model scoring against a sequential byte-level reference model and SQL."""

import math
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offblock.llm import partial_matching, text_scores
from offblock.llm.key_index import KeyIndex
from offblock.llm.partial_matching import PartialMatchModel, train_partial_matching
from offblock.llm.queries import lm_scoring
from offblock.llm.sql import UNIGRAM_SCORES_SQL
from offblock.llm.text_scores import score_texts
from offblock.llm.unigrams import train_unigrams
from tests.llm.brute_force import SequentialMatcher
from tests.llm.samples import EDGE_CASE_TEXTS, documents, words
from tests.tables import assert_same_table, run_sql

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    "The cat sat on the mat.",
    "the cat ate the rat",
    " ".join(words(random.Random(1), 300)),
]
UNSEEN_TEXTS = [
    "the rat sat on THE cat",
    "zzz \x7f ßß 漢字",
    " ".join(words(random.Random(2), 50)),
    "qx" * 1_500_000,
]
ORDER = 3


@pytest.fixture(scope="module")
def model(spark):
    return train_partial_matching(documents(spark, TRAINING_TEXTS), order=ORDER)


def test_scores_match_sequential_model_regardless_of_broadcast_limit(spark, model):
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    reference = SequentialMatcher(TRAINING_TEXTS, ORDER)
    scored_dfs = (
        score_texts(documents(spark, texts), {"ppm": model}, common_bytes=limit)
        for limit in (0, 2_000)
    )
    scores = [[row["ppm"] for row in sorted(df.collect())] for df in scored_dfs]
    assert [score["n_keys"] for score in scores[0]] == [
        len((text or "").encode()) + 1 for text in texts
    ]
    assert [score["n_known"] == score["n_keys"] for score in scores[0]] == [
        text in TRAINING_TEXTS for text in texts
    ]
    assert [score["log10_p"] for score in scores[0]] == pytest.approx(
        list(map(reference.log10_p, texts)), rel=1e-6
    )
    assert scores[0][:-1] == scores[1][:-1]


def test_incremental_training_of_saved_model_matches_full_training(spark, root):
    with pytest.raises(FileNotFoundError):
        PartialMatchModel.load(spark, root)
    initial_texts = TRAINING_TEXTS[::2]
    new_texts = [*TRAINING_TEXTS[1::2], TRAINING_TEXTS[-2]]
    train_partial_matching(documents(spark, initial_texts), order=ORDER).save(root)
    extended = PartialMatchModel.load(spark, root).extended(documents(spark, new_texts))
    texts = TRAINING_TEXTS + UNSEEN_TEXTS[:-1]
    reference = SequentialMatcher(initial_texts + new_texts, ORDER)
    scores = sorted(score_texts(documents(spark, texts), {"ppm": extended}).collect())
    assert [row["ppm"]["log10_p"] for row in scores] == pytest.approx(
        list(map(reference.log10_p, texts)), rel=1e-6
    )


def test_saved_empty_model_preserves_order_and_fold_case(spark, root):
    train_partial_matching(documents(spark, []), order=1, fold_case=False).save(root)
    counts = (
        PartialMatchModel.load(spark, root).extended(documents(spark, ["A"])).counts
    )
    assert dict(counts.collect()) == {
        int.from_bytes(b"\xffA"): 1,
        int.from_bytes(b"A\xff"): 1,
    }


def test_byte_probabilities_sum_to_one_in_each_context(spark, model):
    contexts = list(
        map(
            int.from_bytes,
            (b"the", b" ca", b"qat", b"\x01\x02t", b"\x01\x02\x03", b"\xff" * 3),
        )
    )
    keys = spark.createDataFrame(
        [(context * 256 + byte,) for context in contexts for byte in range(256)],
        "key long",
    )
    sums = (
        model.probabilities(keys)
        .groupBy(F.shiftright("key", 8))
        .sum("probability")
        .collect()
    )
    assert [total for _, total in sums] == pytest.approx([1] * len(contexts))


def test_counts_are_independent_of_chunk_size_and_flush_threshold(model, monkeypatch):
    monkeypatch.setattr(partial_matching, "GRAMS_PER_PORTION", 1_000)
    monkeypatch.setattr(text_scores, "HELD_KEYS", 50)
    batches = list(
        text_scores._count_partition_keys(
            model.keys, [pa.record_batch({"text": TRAINING_TEXTS})]
        )
    )
    totals = pa.Table.from_batches(batches).group_by("key").aggregate([("n", "sum")])
    assert len(batches) > 1
    assert dict(zip(totals["key"].to_pylist(), totals["n_sum"].to_pylist())) == dict(
        model.counts.collect()
    )


@pytest.mark.parametrize(
    "keys",
    [
        [*range(-2_000, 2_000)],
        [
            "",
            "\x00",
            *map(str, range(3_000)),
            *(f"the same {n} both ends" for n in range(40)),
        ],
    ],
    ids=["integers", "strings"],
)
def test_key_index_has_few_misses_and_no_false_positives(keys):
    indexed_keys = keys[::2]
    positions = KeyIndex(pa.array(indexed_keys)).places(pa.array(keys)).tolist()
    assert all(
        position == -1 or indexed_keys[position] == key
        for key, position in zip(keys, positions)
    )
    assert positions[0] == 0 and positions[::2].count(-1) < 0.01 * len(indexed_keys)


def test_empty_models_score_every_row_including_duplicate_and_null_ids(spark):
    empty_df = documents(spark, [])
    models = {
        "row": train_unigrams(empty_df),
        "n": train_partial_matching(empty_df, order=0),
    }
    docs = spark.createDataFrame(
        [("a", "x y", 1)] * 2 + [(None, None, 2)], "doc_id string, text string, id int"
    )
    results = sorted(
        (row["doc_id"] or "", *row["row"], *row["n"])
        for row in score_texts(docs, models).collect()
    )
    one_byte_score, four_byte_score = (
        pytest.approx(-n_bytes * math.log10(256)) for n_bytes in (1, 4)
    )
    assert (
        results
        == [("", 1, 0, 0, 1, 0, one_byte_score)]
        + [("a", 3, 0, 0, 4, 0, four_byte_score)] * 2
    )
    assert score_texts(empty_df, models).collect() == []


def test_lm_scoring_trains_on_90_percent_split(spark, small_dir, tmp_path):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "held_out": held_out})
    pq.write_table(table, tmp_path / "documents.parquet")
    scores = lm_scoring(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    assert_same_table(
        scores.drop_columns(["score", "bits_per_byte"]),
        run_sql(tmp_path, UNIGRAM_SCORES_SQL),
    )
    reference = SequentialMatcher(
        (text for text, is_held_out in zip(texts, held_out) if not is_held_out), 5
    )
    assert scores["score"].to_pylist() == pytest.approx(
        list(map(reference.log10_p, texts)), rel=1e-6
    )
