"""Tests for sequence packing: each token is packed exactly once, no sequence overflows, and padding stays low."""

import math
import os
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offblock.llm import word_encoder
from offblock.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_windows,
    largest_differencing,
    pack_pieces,
    redistribute_overflow,
)
from offblock.llm.queries import PACKING_TOKENIZER, sequence_packing
from offblock.llm.word_encoder import WordEncoder
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER))
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def packed_ids(text: str | None) -> bytes:
    ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]
    return struct.pack(f"<{len(ids)}I", *ids)


def group_contiguous_pieces(rows, key_col: str, offset_col: str) -> dict[int, list]:
    """Group pieces by document or sequence, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[row[key_col]].append(row)
    for pieces in groups.values():
        assert [piece[offset_col] for piece in pieces] == [
            0,
            *accumulate(piece["length"] for piece in pieces[:-1]),
        ]
    return groups


def test_largest_differencing_matches_textbook_partitions():
    items = [(length, item) for item, length in enumerate([8, 7, 6, 5, 4])]
    assert [load for load, *_ in largest_differencing(items, 2)] == [14, 16]
    assert [load for load, *_ in largest_differencing(items, 3)] == [8, 11, 11]


def test_window_count_increases_until_all_items_fit():
    assert len(pack_windows([6] * 10, 10)) == 10
    with pytest.raises(ValueError, match="does not fit"):
        pack_windows([11], 10)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_item_is_packed_once_within_window_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 20 for window in windows)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_zero_max_padding_packs_each_token_once_in_fewest_windows(lengths):
    windows = redistribute_overflow(
        pack_windows(lengths, 20, max_padding=0), lengths, 20
    )
    tokens = [
        (item, start + i)
        for window in windows
        for item, start, length in window
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (item, i) for item, length in enumerate(lengths) for i in range(length)
    ]
    assert all(sum(part.length for part in window) <= 20 for window in windows)
    assert len(windows) == math.ceil(sum(lengths) / 20) and sum(
        map(len, windows)
    ) <= len(lengths) + len(windows)


@pytest.mark.parametrize(
    "lengths",
    [[700] * 200, [1100] * 200, range(1025, 2048, 5)],
    ids=["700", "1100", "over half"],
)
def test_poorly_fitting_documents_are_split_to_reduce_padding(spark, lengths):
    texts = [
        " ".join(["so", "it", "is"][i % 3] for i in range(length - 1))
        for length in lengths
    ]
    rows = pack_pieces(
        split_into_pieces(documents(spark, texts), TOKENIZER_PATH, end_id=1)
    ).collect()
    by_document = group_contiguous_pieces(rows, "doc_id", "start")
    assert all(
        b"".join(piece["ids"] for piece in by_document[i]) == packed_ids(text)
        for i, text in enumerate(texts)
    )
    seq_lengths = [
        sum(piece["length"] for piece in pieces)
        for pieces in group_contiguous_pieces(rows, "sequence_id", "offset").values()
    ]
    assert (
        sum(seq_lengths) == sum(lengths)
        and max(seq_lengths) <= 2048
        and sum(seq_lengths) > 0.98 * 2048 * len(seq_lengths)
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    encoder = WordEncoder(Path(os.environ["TOKENIZER_DIR"], name).read_bytes())
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "so",
        ", it.s?! (a,) it's, é.",
        "a\xa0b\x1cc  \xa0 ́x",
    ]
    rng = random.Random(1)
    latin_letters = [letter for letter in map(chr, range(0x260)) if letter.isalpha()]
    texts.append(
        " ".join(
            "".join(
                rng.choices(latin_letters + list("aeNst") * 99, k=rng.randrange(1, 9))
            )
            for _ in range(9000)
        )
    )
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_texts_are_split_packed_and_assembled_losslessly(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("length", F.lit("extra"))
    pieces_df = split_into_pieces(
        docs.union(docs.filter("doc_id = 3")), TOKENIZER_PATH, end_id=1
    ).withColumn("offset", F.lit("old"))
    packed_df = pack_pieces(pieces_df, group_size=30)
    rows = packed_df.collect()
    by_document = group_contiguous_pieces(rows, "doc_id", "start")
    assert [
        b"".join(piece["ids"] for piece in by_document[i])
        for i in range(len(EDGE_CASE_TEXTS))
    ] == list(map(packed_ids, EDGE_CASE_TEXTS))
    by_sequence = group_contiguous_pieces(rows, "sequence_id", "offset")
    for sequence_id, n_tokens, ids in assemble_sequences(packed_df, pad_id=9).collect():
        padding = 0 if n_tokens.bit_count() == 1 else 2048 - n_tokens
        assert (
            ids
            == b"".join(piece["ids"] for piece in by_sequence[sequence_id])
            + struct.pack("<I", 9) * padding
        )
    assert collect_sorted(
        pack_pieces(packed_df.repartition(3), group_size=30).drop("ids")
    ) == collect_sorted(packed_df.drop("ids"))
    assert pack_pieces(pieces_df.limit(0)).collect() == []


def test_query_packs_corpus_with_low_padding(spark, sample_dir):
    rows = sequence_packing(spark, sample_dir).collect()
    by_document = group_contiguous_pieces(rows, "doc_id", "start")
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids, pieces = packed_ids(doc["text"]), by_document[doc["doc_id"]]
        assert (
            {piece["doc_tokens"] for piece in pieces}
            == {len(ids) // 4}
            == {sum(piece["length"] for piece in pieces)}
        )
        assert len(pieces) == 1 or len(ids) > 4 * 2048
        assert all(
            zlib.crc32(ids[4 * p["start"] :][: 4 * p["length"]]) == p["ids_crc32"]
            for p in pieces
        )
    seq_lengths = [
        sum(piece["length"] for piece in pieces)
        for pieces in group_contiguous_pieces(rows, "sequence_id", "offset").values()
    ]
    assert max(seq_lengths) <= 2048 and sum(seq_lengths) > 0.98 * 2048 * len(
        seq_lengths
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch, small_dir):
    monkeypatch.setattr(word_encoder, "REMEMBERED_BYTES", 20_000)
    encoder = WordEncoder(Path(TOKENIZER_PATH).read_bytes())
    for text in pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()[
        :40
    ]:
        assert encoder.encode(pa.array([text]))[0].tobytes() == packed_ids(text)[:-4]
