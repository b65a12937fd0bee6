"""Encode and decode text with a SentencePiece BPE model.

Token ids match those of the sentencepiece library, which is only used here to parse the model file.
Every function runs in a single pass with no shuffle. The model's lookup tables are built once and
broadcast; their size scales with the vocabulary, not the corpus.
"""

import codecs
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from offblock.functions.values import named
from offblock.llm.prefix_table import PrefixTable
from offblock.llm.rows import with_struct_fields
from offblock.llm.workers import (
    to_binary_array,
    make_chunked_udf,
    flatten_bytes,
    read_model_file,
)

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"

codecs.register_error("replace_each_byte", lambda error: ("\ufffd", error.start + 1))


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    ids_column: str = "ids",
    with_ends: bool = True,
) -> DataFrame:
    """Add an array of token ids for each full text, wrapped in BOS and EOS ids if `with_ends` is set.

    Null text is treated as empty. All rows are preserved, including duplicates, an existing `ids_column`
    is overwritten, and empty input returns an empty DataFrame.
    """
    model = _broadcast_model(docs, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = model.value.encode(texts, with_ends)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    return docs.withColumn(
        ids_column,
        make_chunked_udf(docs.sparkSession, encode, "array<int>")(named(text_column)),
    )


def decode_pieces(
    docs: DataFrame,
    model_path: str,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add the decoded text for each array of token ids.

    A null array decodes to an empty string, null ids are skipped, and each invalid UTF-8 byte becomes U+FFFD.
    An out-of-vocabulary id raises an error. All rows are preserved; an existing `text_column` is overwritten.
    """
    model = _broadcast_model(docs, model_path)

    def decode(id_arrays: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_arrays).fill_null(0).to_numpy()
        ids = id_arrays.flatten().fill_null(model.value.begin).to_numpy()
        return model.value.decode(ids, np.concatenate([[0], np.cumsum(lengths)]))

    return docs.withColumn(
        text_column,
        make_chunked_udf(docs.sparkSession, decode, "string")(named(ids_column)),
    )


def encode_and_decode(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `packed_ids` (token ids as little-endian 32-bit integers) and `decoded` (the round-tripped text).

    Use this to produce training data and check for tokenization loss in a single Python UDF pass. Edge
    cases are handled as in `encode_pieces`, and BOS and EOS ids are always included.
    """
    model = _broadcast_model(docs, model_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids, offsets = model.value.encode(texts, with_ends=True)
        fields = [
            to_binary_array(ids.astype("<u4"), offsets),
            model.value.decode(ids, offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

    round_trip_udf = make_chunked_udf(
        docs.sparkSession, round_trip, "packed_ids binary, decoded string"
    )
    return with_struct_fields(
        docs, round_trip_udf(named(text_column)), ["packed_ids", "decoded"]
    )


class SentencePieceModel:
    """A `PrefixTable` wrapper that applies the model's whitespace, byte fallback and BOS/EOS conventions."""

    def __init__(self, content: bytes):
        proto = ModelProto.FromString(content)
        piece_types = ModelProto.SentencePiece
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        if (
            trainer.model_type != TrainerSpec.BPE
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for piece in proto.pieces
            )
        ):
            raise ValueError(
                "Expected a BPE model with byte fallback, no normalisation and no user-defined pieces"
            )
        self.begin = trainer.bos_id
        self.end = trainer.eos_id
        self.adds_space = normalizer.add_dummy_prefix

        piece_to_id = {}
        byte_ids = [0] * 256
        piece_bytes = []
        for piece_id, piece in enumerate(proto.pieces):
            if piece.type == piece_types.NORMAL:
                piece_to_id[text := piece.piece.replace(SPACE_MARKER, " ")] = piece_id
                piece_bytes.append(text.encode())
            elif piece.type == piece_types.BYTE:
                byte_ids[byte := int(piece.piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes([byte]))
            else:
                piece_bytes.append(
                    trainer.unk_surface.encode()
                    if piece.type == piece_types.UNKNOWN
                    else b""
                )
        _, ranks = np.unique(
            [-piece.score for piece in proto.pieces], return_inverse=True
        )
        self.table = PrefixTable(piece_to_id, ranks.tolist(), byte_ids)
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.is_silent = np.array([not surface for surface in piece_bytes])
        self.opens_with_space = np.array(
            [piece.piece.startswith(SPACE_MARKER) for piece in proto.pieces]
        )

    def encode(self, texts: pa.Array, with_ends: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARKER, " "))
        if self.adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + np.concatenate([[0], np.cumsum(is_nonempty)])
        ids, offsets = self.table.encode(to_binary_array(data, offsets))
        if not with_ends:
            return ids, offsets
        bos_eos_ids = np.tile([self.begin, self.end], len(texts))
        return np.insert(
            ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids
        ), offsets + 2 * np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids, stripping the leading space added during encoding."""
        data, byte_offsets = flatten_bytes(self.spellings.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        if self.adds_space:
            visible_indices = np.flatnonzero(~self.is_silent[ids])
            is_nonempty = ends > starts
            starts[is_nonempty] += self.opens_with_space[
                ids[
                    visible_indices[
                        np.searchsorted(visible_indices, offsets[:-1][is_nonempty])
                    ]
                ]
            ]
        texts = (
            str(data[start:end], "utf-8", "replace_each_byte")
            for start, end in zip(starts, ends)
        )
        return pa.array(texts, pa.string())


_parse_model_cached = lru_cache(maxsize=2)(SentencePieceModel)


def _broadcast_model(docs: DataFrame, model_path: str):
    spark = docs.sparkSession
    return spark.sparkContext.broadcast(
        _parse_model_cached(read_model_file(spark, model_path))
    )
