"""Detect and collapse periodic runs (consecutive repetitions of a word sequence) in text.

A run is a maximal periodic span that is at least two periods long. By the runs theorem (Bannai et
al., 2017), every run has a period that is the longest Lyndon word starting at its position, under
one of two opposite word orderings. The Lyndon arrays of both orderings therefore give two candidate
roots per position, and longest common extension (LCE) queries in both directions determine which
candidates belong to a run.
"""

import math
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.llm.lyndon import LongestCommonExtensions, lyndon_lengths
from offblock.llm.rows import unique_column_name, with_struct_fields
from offblock.llm.words import split_words, word_end_offsets
from offblock.llm.workers import (
    to_binary_array,
    make_chunked_udf,
    flatten_bytes,
    lengths_to_offsets,
    splitmix64_mix,
)

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"
CUTS_SCHEMA = "array<struct<start: long, end: long>>"
ROOTS_PER_CHUNK = 2**16


def find_runs(
    docs: DataFrame, text_column: str = "text", min_length: int = 12
) -> DataFrame:
    """Add `n_words`, the `runs` of at least `min_length` words, and the `collapsed` text for each full text.

    Runs use zero-based word offsets, report their smallest period, and are sorted by start and then by
    period; they may overlap. `collapsed` drops every word after the first period of a run and joins the
    rest with single spaces. A null or blank text has no runs and collapses to an empty string. All rows
    are preserved, including duplicates, and empty input gives empty output. Existing columns with these
    three names are overwritten.

    Requires no shuffle. Each task needs about 120 bytes of memory per word of its longest text.
    """
    schema = f"n_words long, runs {RUNS_SCHEMA}, collapsed string"
    detect_udf = make_chunked_udf(
        docs.sparkSession, partial(_detect_runs, min_length), schema
    )
    return with_struct_fields(
        docs, detect_udf(named(text_column)), ["n_words", "runs", "collapsed"]
    )


def collapse_runs(
    docs: DataFrame, text_column: str = "text", min_length: int = 12
) -> DataFrame:
    """Remove the words that `find_runs` collapses, preserving the remaining line breaks and spacing.

    Each word is removed along with its leading whitespace. `cuts` lists the removed spans as end-exclusive
    code point offsets into the original text, overwriting any existing column of that name. Texts without
    runs, including null and blank ones, are unchanged and have no cuts. All rows are preserved, and empty
    input gives empty output.
    """
    cut_udf = make_chunked_udf(
        docs.sparkSession, partial(_cut, min_length), f"text string, cuts {CUTS_SCHEMA}"
    )
    temp_column = unique_column_name(docs, "_cut")
    columns = {
        text_column: F.col(temp_column)["text"],
        "cuts": F.col(temp_column)["cuts"],
    }
    return (
        docs.withColumn(temp_column, cut_udf(named(text_column)))
        .withColumns(columns)
        .drop(temp_column)
    )


def longest_run(runs: Column) -> Column:
    """Return the longest run, or null if there is none. Ties go to the smallest start, then the smallest period."""
    ranked = F.transform(
        runs, lambda run: F.struct((-run["length"]).alias("rank"), run.alias("run"))
    )
    return F.array_min(ranked)["run"]


def find_sequence_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the runs in an integer sequence as sorted (start, period, length) rows."""
    lyndon_arrays = lyndon_lengths(symbols), lyndon_lengths(-symbols)
    lce = LongestCommonExtensions(symbols)
    run_chunks = [np.empty((0, 3), np.int32)]
    for lyndon_array, chunk_start in product(
        lyndon_arrays, range(0, len(symbols), ROOTS_PER_CHUNK)
    ):
        periods = lyndon_array[chunk_start : chunk_start + ROOTS_PER_CHUNK]
        roots = np.arange(chunk_start, chunk_start + len(periods), dtype=np.int32)
        left_lce = lce.before(roots, roots + periods)
        is_leftmost = left_lce < periods
        roots = roots[is_leftmost]
        periods = periods[is_leftmost]
        left_lce = left_lce[is_leftmost]
        lengths = left_lce + periods + lce.after(roots, roots + periods)
        run_chunks.append(
            np.stack([roots - left_lce, periods, lengths], 1)[
                lengths >= np.maximum(2 * periods, min_length)
            ]
        )
    # Deduplicate, because a run that reaches the end of the sequence is found under both orderings.
    return np.unique(np.concatenate(run_chunks), axis=0).astype(np.int64)


def _detect_runs(min_length: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    starts, periods, lengths = _find_runs_within_texts(
        words.dictionary_encode().indices.to_numpy(), offsets, min_length
    )

    keep_mask = _compute_keep_mask(len(words), starts, periods, lengths)
    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets],
        words.filter(keep_mask).cast(pa.string()),
    )
    text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, lengths, periods], ["start", "length", "period"]
    )
    fields = {
        "n_words": pa.array(np.diff(offsets)),
        "runs": pa.ListArray.from_arrays(np.searchsorted(starts, offsets), runs),
        "collapsed": pc.binary_join(kept_words, " "),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _cut(min_length: int, texts: pa.Array) -> pa.Array:
    words, word_offsets = split_words(texts)
    runs = _find_runs_within_texts(
        words.dictionary_encode().indices.to_numpy(), word_offsets, min_length
    )
    # The first word of a text is always kept, so every cut spans from the end of one word to the end of a later one.
    byte_bounds = word_end_offsets(texts)[
        np.flatnonzero(np.diff(_compute_keep_mask(len(words), *runs), append=True))
    ]

    data, offsets = flatten_bytes(texts)
    keep_mask = np.repeat(
        np.arange(len(byte_bounds) + 1) % 2 == 0,
        np.diff(byte_bounds, prepend=0, append=len(data)),
    )
    cut_offsets = np.searchsorted(byte_bounds[::2], offsets)
    collapsed = to_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(byte_bounds[1::2] - byte_bounds[::2])[cut_offsets],
    )

    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    char_bounds, text_starts = (
        pos - np.searchsorted(continuation_bytes, pos)
        for pos in (byte_bounds, offsets[:-1])
    )
    char_bounds -= np.repeat(text_starts, 2 * np.diff(cut_offsets))
    cuts = pa.StructArray.from_arrays(
        [char_bounds[::2], char_bounds[1::2]], ["start", "end"]
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), collapsed.cast(pa.string()), None),
        "cuts": pa.ListArray.from_arrays(cut_offsets, cuts),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_keep_mask(
    n_words: int, starts: np.ndarray, periods: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask that is false for words inside a run after its first period, and true elsewhere."""
    coverage_deltas = np.zeros(n_words + 1, np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)
    return np.cumsum(coverage_deltas[:-1]) == 0


def _find_runs_within_texts(
    codes: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, periods and lengths of the runs in a batch of concatenated texts.

    All candidate spans are searched as a single sequence, separated by unique sentinel symbols.
    """
    row_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    width = math.ceil(max(min_length, 1) / 2)
    positions = np.flatnonzero(
        _repeated_block_mask(row_indices * np.int64(2**32) + codes, width)
    ).astype(np.int32)
    breaks = (
        np.flatnonzero((np.diff(positions) > 1) | (np.diff(row_indices[positions]) > 0))
        + 1
    )
    starts, periods, lengths = find_sequence_runs(
        np.insert(codes[positions], breaks, -1 - np.arange(len(breaks))), min_length
    ).T
    return np.insert(positions, breaks, -1)[starts], periods, lengths


def _repeated_block_mask(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the symbols covered by a block of `width` symbols that occurs more than once.

    At least half of a run repeats one period later, so the mask covers every run of at least
    `2 * width - 1` symbols. Blocks are compared by hash; a collision only adds a few false positives.
    """
    n_blocks = max(len(symbols) - width + 1, 0)
    hashes = np.zeros(n_blocks, np.uint64)
    for shift in range(width):
        hashes = splitmix64_mix(
            hashes + symbols[shift : shift + n_blocks].view(np.uint64)
        )
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ).to_numpy(zero_copy_only=False)
    is_covered = np.zeros(len(symbols), bool)
    for shift in range(width):
        is_covered[shift : shift + n_blocks] |= is_repeated
    return is_covered
