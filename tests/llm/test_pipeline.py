"""Tests for the corpus pipeline and its individual stages. All credentials in this file are fake."""

import random
from itertools import groupby
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from offblock.llm.rows import store
from tests.llm.samples import words
from tests.llm.test_packing import packed_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_only_expected_documents(spark):
    rng = random.Random(1)
    first, second, third = (" ".join(words(rng, 100)) for _ in range(3))
    texts = {
        0: first,
        1: None,
        2: "12 34 !",
        3: "Текст на языке без меток",
        4: first + "\n",
        5: second,
        6: second + " ending",
        7: third + " password: hunter2hunter2",
        8: " ".join(words(rng, 3000)),
    }
    rows = [
        (i, text, None if i == 3 else "xx", None, len(text or ""))
        for i, text in texts.items()
    ]
    rows += [rows[-1], (None, "abc", "xx", "s", None)]
    extra_columns = {
        name: F.lit("extra") for name in ("score", "id", "kept", "secrets", "length")
    }
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns).coalesce(1)
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""))
        assert docs.columns == columns
        ids_by_stage.append([row["doc_id"] for row in docs.orderBy("doc_id").collect()])
    assert ids_by_stage == [
        [None, 0, 4, 5, 6, 7, 8, 8],
        [None, 4, 5, 6, 7, 8],
        [None, 4, 5, 7, 8],
        [None, 4, 5, 7, 8],
    ]
    redacted = third + " password: <secret>"
    assert docs.filter("doc_id = 7").select("text", "n_chars", "secrets").first() == (
        redacted,
        len(redacted),
        "extra",
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {row["doc_id"] for row in chunks_df.collect()} == {None, 4, 5, 7, 8}


def test_run_packs_clean_texts_without_truncation_and_removes_intermediate_tables(
    spark, tmp_path
):
    prose = "a basic 3-dimensional model at http://example.com:8080/api/v2/items, author: McDonaldSmith"
    long_text = " ".join(words(random.Random(2), 40_000))
    texts = ["", prose, prose, long_text, 'db_pwd = "Xk9@mQ2^vL7(pR4zW" opens it']
    rows = [(doc_id, text, "xx", "s", len(text)) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())

    chunks = (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    )
    by_document = groupby(chunks, key=lambda chunk: chunk["doc_id"])
    assert {
        doc_id: b"".join(chunk["ids"] for chunk in doc_chunks)
        for doc_id, doc_chunks in by_document
    } == {
        1: packed_ids(prose),
        3: packed_ids(long_text),
        4: packed_ids('db_pwd = "<secret>" opens it'),
    }
    assert [
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - paths_before
        if path.is_dir()
    ] == ["packing"]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
