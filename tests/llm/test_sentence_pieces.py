"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from offblock.llm.queries import SENTENCEPIECE_MODEL_FILE, sentencepiece_round_trip
from offblock.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE))
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel(Path(TOKENIZER_PATH).read_bytes())


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(max_size=40) | st.text(" -=.aeht▁é\n", max_size=200),
        min_size=1,
        max_size=8,
    )
)
def test_encode_matches_reference_tokenizer(model, texts):
    ids, offsets = model.encode(pa.array(texts), with_ends=False)
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == REFERENCE_TOKENIZER.encode(texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(3, 400) | st.integers(3, 31_999) | st.just(0), max_size=12))
def test_decode_matches_reference_tokenizer(model, ids):
    ids = [1, *ids, 2]
    assert model.decode(np.array(ids), np.array([0, len(ids)])).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def test_round_trip_handles_edge_cases_and_overwrites_conflicting_columns(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"ids": F.lit("old"), "decoded": F.lit(0), "_record": F.lit(7)}
    )
    for row in decode_pieces(
        encode_pieces(docs, TOKENIZER_PATH), TOKENIZER_PATH
    ).collect():
        assert row["ids"] == REFERENCE_TOKENIZER.encode(
            row["text"] or "", add_bos=True, add_eos=True
        )
        assert row["decoded"] == REFERENCE_TOKENIZER.decode(row["ids"])
    assert encode_and_decode(docs, TOKENIZER_PATH).select(
        "_record", "decoded"
    ).first() == (7, "")
    assert encode_and_decode(docs.limit(0), TOKENIZER_PATH).collect() == []


def test_null_ids_decode_to_empty_string(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, *REFERENCE_TOKENIZER.encode("so")],)], "ids array<int>"
    )
    assert [
        row["decoded"] for row in decode_pieces(ids_df, TOKENIZER_PATH).collect()
    ] == ["", "", "so"]


def test_corpus_digests_match_reference_tokenizer(spark, small_dir):
    actual = {
        row["doc_id"]: tuple(row)[1:]
        for row in sentencepiece_round_trip(spark, small_dir).collect()
    }
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = REFERENCE_TOKENIZER.encode(doc["text"], add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        assert actual[doc["doc_id"]] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
