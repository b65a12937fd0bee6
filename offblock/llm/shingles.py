"""Compute hashed word shingle sets, their MinHash sketches, and exact pairwise intersection sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offblock.llm.workers import lengths_to_offsets, splitmix64_mix

# Shingles in at most this many sets are counted pairwise; more frequent ones use a matrix product.
MAX_RARE_FREQUENCY = 16
MAX_MATRIX_CELLS = 2**22


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of `n_words` consecutive lowercased words.

    Words are split on whitespace. A text with fewer words yields one shingle, or none if it has no words.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices]
    is_word = hashes != np.uint64(xxhash.xxh3_64_intdigest(b""))
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ]

    # Zero-pad each text so that shingles don't cross text boundaries and short texts fill one shingle.
    padded = np.insert(hashes[is_word], np.repeat(offsets[1:], n_words), 0)
    shingles = np.zeros(len(padded) - n_words + 1, np.uint64)
    for shift in range(n_words):
        shingles = splitmix64_mix(shingles + padded[shift : shift + len(shingles)])
    starts = offsets[:-1] + n_words * np.arange(len(texts))
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - n_words + 1, np.minimum(lengths, 1))
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def compute_minhash_sketches(sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Return the low 32 bits of each set's minimum under `num_perm` fixed permutations, or zeros for an empty set."""
    sketches = np.zeros((num_perm, len(sets)), np.uint64)
    lengths = np.array([len(members) for members in sets])
    if lengths.any():
        members = np.concatenate(sets)
        starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
        permuted = np.empty_like(members)
        for sketch, multiplier in zip(
            sketches,
            splitmix64_mix(np.arange(1, num_perm + 1, dtype=np.uint64)) | np.uint64(1),
        ):
            sketch[lengths > 0] = np.minimum.reduceat(
                np.multiply(members, multiplier, out=permuted), starts
            )
    return np.ascontiguousarray(sketches.T.astype(np.uint32))


def pairwise_intersection_sizes(members: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Given concatenated sets, return a matrix with the intersection size of sets i and j at [i, j], for i < j."""
    n_sets = len(offsets) - 1
    order = np.argsort(members, kind="stable")
    members = members[order]
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))[order]
    is_first = np.concatenate([[True], members[1:] != members[:-1]])[: len(members)]
    frequency = np.diff(np.flatnonzero(np.append(is_first, True)))
    frequency = np.repeat(frequency, frequency)

    intersections = np.zeros((n_sets, n_sets), np.int32)
    indices = np.flatnonzero((frequency > 1) & (frequency <= MAX_RARE_FREQUENCY))
    for distance in range(1, MAX_RARE_FREQUENCY):
        indices = indices[indices + distance < len(members)]
        indices = indices[members[indices] == members[indices + distance]]
        if not len(indices):
            break
        np.add.at(
            intersections.ravel(),
            set_ids[indices] * n_sets + set_ids[indices + distance],
            np.int32(1),
        )

    is_frequent = frequency > MAX_RARE_FREQUENCY
    set_ids = set_ids[is_frequent]
    columns = np.cumsum(is_first[is_frequent]) - 1
    block_width = max(MAX_MATRIX_CELLS // n_sets, 1)
    for block_start in range(0, columns[-1] + 1 if len(columns) else 0, block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        incidence = np.zeros((n_sets, columns[block][-1] + 1 - block_start), np.float32)
        incidence[set_ids[block], columns[block] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]
