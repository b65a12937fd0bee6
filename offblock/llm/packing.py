"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are tokenized, and initially split only if they exceed the sequence capacity. The pieces are
hash-partitioned into groups of a few thousand. Within a group, differencing balances them across a
number of windows, and that number is increased until no window is over capacity. If this would
require too much padding, the window count is capped, and the overflow is split off and moved to the
least loaded windows.
"""

import heapq
import math
from bisect import insort
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.llm.rows import deduplicate_by_id, store, unique_column_name
from offblock.llm.word_encoder import WordEncoder
from offblock.llm.workers import (
    to_binary_array,
    make_chunked_udf,
    lengths_to_offsets,
    read_model_file,
    ship_library,
)

PIECES_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)


class ItemSlice(NamedTuple):
    """A slice of `length` tokens from an item, starting at offset `skipped`."""

    item: int
    skipped: int
    length: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    min_filler_length: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split the token ids using `compute_piece_starts`.

    Returns one row per piece with the document id, `start`, `length`, `doc_tokens`, and `ids` as
    little-endian 32-bit integers. A null or empty text produces one piece containing only `end_id`. Rows
    are deduplicated by id; rows with a null id are split like any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        WordEncoder(read_model_file(spark, tokenizer_path))
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_lengths = np.diff(offsets)
        starts_per_doc = [
            compute_piece_starts(length, capacity, min_filler_length)
            for length in doc_lengths.tolist()
        ]
        list_offsets = lengths_to_offsets(list(map(len, starts_per_doc)))
        starts = np.concatenate(starts_per_doc)
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(list_offsets))
        boundaries = np.append(offsets[doc_indices] + starts, len(ids))
        fields = {
            "start": starts,
            "length": np.diff(boundaries),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(ids, boundaries),
        }
        pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), pieces)

    texts = deduplicate_by_id(
        docs.select(named(id_column).alias("id"), named(text_column).alias("text")),
        "id",
        "text",
    )
    return texts.select(
        F.col("id").alias(id_column),
        F.inline(
            make_chunked_udf(spark, tokenize_and_split, PIECES_SCHEMA, 2**22)(
                F.col("text")
            )
        ),
    )


def compute_piece_starts(
    n_tokens: int, capacity: int, min_filler_length: int
) -> list[int]:
    """Return the start offsets of a document's pieces. A document that fits in one sequence is not split.

    A longer document is split into full sequences, and the remainder is repeatedly halved down to
    `min_filler_length`. Differencing needs these small items to balance its windows.
    """
    starts = list(range(0, n_tokens, capacity))
    while n_tokens > capacity > n_tokens - starts[-1] >= 2 * min_filler_length:
        starts.append((starts[-1] + n_tokens + 1) // 2)
    return starts


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    keys: Sequence[str] = ("doc_id", "start"),
    group_size: int = 4096,
    max_padding: float = 0.015,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, contiguous from 0.

    Padding per group is at most the fraction `max_padding` of its sequences, or less than one sequence.
    Pieces are split further only as needed to meet this limit; each slice gets its own `start`, `length`
    and, if that column is present, `ids`. A `max_padding` of 1 disables splitting.

    The result depends only on `keys` and `length`, not on partitioning or row order. Each task holds
    one group of about `group_size` pieces at a time. Existing `sequence_id` and `offset` columns are
    overwritten, and other columns are passed through. A piece over capacity raises an error, and empty
    input produces empty output.
    """
    ship_library(pieces.sparkSession)
    pieces = store(pieces.drop("sequence_id", "offset"))
    n_groups = max(math.ceil(pieces.count() / group_size), 1)
    group_column = unique_column_name(pieces, "_group")

    def pack_group(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns(group_column).sort_by(
            [(name, "ascending") for name in (*keys, "length")]
        )
        lengths = rows["length"].to_pylist()
        windows = redistribute_overflow(
            pack_windows(lengths, capacity, max_padding), lengths, capacity
        )
        sequence_ids = np.repeat(
            np.arange(len(windows)) * n_groups + key[0].as_py(), list(map(len, windows))
        )
        offsets = [
            offset
            for parts in windows
            for offset in accumulate((part.length for part in parts[:-1]), initial=0)
        ]
        rows = _slice_pieces(rows, [part for parts in windows for part in parts])
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = pieces.withColumns(
        {name: F.lit(None).cast("long") for name in ("sequence_id", "offset")}
    ).schema
    bucketed = pieces.withColumn(
        group_column, F.pmod(F.xxhash64(*map(named, keys), "length"), F.lit(n_groups))
    )
    # Rows are small but expensive to process, so set the partition count explicitly rather than by data size.
    return (
        bucketed.repartition(n_groups, group_column)
        .groupBy(group_column)
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, and the packed `ids` padded to `capacity`.

    A sequence whose length is a power of two is left unpadded.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float = 1
) -> list[list[int]]:
    """Bin-pack items into a small number of windows and return the item indices in each.

    The window count is found by exponential search, starting from the minimum implied by the total
    length, until the fullest window fits. Binary search then corrects any overshoot. The count is
    capped so that padding does not exceed `max_padding`; windows may overflow only at that cap.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens does not fit a sequence of {capacity}"
        )
    full_windows = [[item] for item, length in enumerate(lengths) if length == capacity]
    items = [(length, item) for item, length in enumerate(lengths) if length < capacity]
    if not items:
        return full_windows
    min_windows = max(math.ceil(sum(lengths) / capacity) - len(full_windows), 1)
    max_windows = (
        int(sum(lengths) / capacity / (1 - max_padding)) - len(full_windows)
        if max_padding < 1
        else len(items)
    )
    low, high = min_windows - 1, min_windows
    while (windows := largest_differencing(items, high))[-1][
        0
    ] > capacity and high < max_windows:
        low, high = high, min(high + 2 * (high - low), max_windows)
    while windows[-1][0] <= capacity and high - low > 1:
        mid = (low + high) // 2
        if (candidate := largest_differencing(items, mid))[-1][0] > capacity:
            low = mid
        else:
            high, windows = mid, candidate
    return full_windows + [sorted(members) for _, *members in windows]


def redistribute_overflow(
    windows: Sequence[Sequence[int]], lengths: Sequence[int], capacity: int
) -> list[list[ItemSlice]]:
    """Bring every window within capacity by moving the tail of its longest item to the least loaded window.

    Each split leaves one of the two windows exactly full, so there are fewer splits than windows.
    """
    window_parts = [
        [ItemSlice(item, 0, lengths[item]) for item in window] for window in windows
    ]
    loads = [sum(part.length for part in window) for window in window_parts]
    load_heap = sorted(
        (load, index) for index, load in enumerate(loads) if load < capacity
    )
    for window, load in zip(window_parts, loads):
        while load > capacity:
            window.sort(key=lambda part: part.length)
            (item, offset, length), (target_load, target) = window.pop(), load_heap[0]
            n_moved = min(load - capacity, capacity - target_load, length)
            if n_moved < length:
                window.append(ItemSlice(item, offset, length - n_moved))
            window_parts[target].append(
                ItemSlice(item, offset + length - n_moved, n_moved)
            )
            heapq.heapreplace(load_heap, (target_load + n_moved, target))
            load -= n_moved
    return window_parts


def largest_differencing(
    items: Sequence[tuple[int, int]], n_windows: int
) -> list[tuple[int, ...]]:
    """Balance items across windows and return the non-empty ones as `(load, *items)`, in ascending load order.

    Each `(length, item)` starts as its own partition. The two partitions with the largest difference
    between their maximum and minimum load are merged, pairing high loads with low, until one remains.
    """
    partitions = [(-length, item, [(length, item)]) for length, item in items]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        larger, smaller = (
            (first, second) if len(first) >= len(second) else (second, first)
        )
        overlap = max(len(larger) + len(smaller) - n_windows, 0)
        merged = [
            *_merge_partitions(larger[:overlap], smaller[:overlap]),
            *smaller[overlap:],
        ]
        del larger[:overlap]
        for window in merged:
            insort(larger, window)
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(partitions, (min_load - larger[-1][0], tiebreaker, larger))
    return partitions[0][2]


def _slice_pieces(pieces: pa.Table, parts: Sequence[ItemSlice]) -> pa.Table:
    items, offsets, lengths = np.array(parts).T
    rows = pieces.take(items)
    if len(rows) == len(pieces):
        return rows
    updated_columns = {"start": rows["start"].to_numpy() + offsets, "length": lengths}
    if "ids" in rows.column_names:
        updated_columns["ids"] = [
            ids.as_py()[4 * part.skipped :][: 4 * part.length]
            for ids, part in zip(rows["ids"], parts)
        ]
    return pa.table(
        {name: updated_columns.get(name, rows[name]) for name in rows.column_names},
        schema=rows.schema,
    )


def _merge_partitions(
    first: Sequence[tuple], second: Sequence[tuple]
) -> Iterator[tuple]:
    """Merge two equal-length lists of windows, pairing the least loaded of one with the most loaded of the other."""
    return ((a[0] + b[0], *a[1:], *b[1:]) for a, b in zip(first, reversed(second)))
