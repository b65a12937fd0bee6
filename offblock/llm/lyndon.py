"""Lyndon arrays and longest common extensions of a sequence of integers."""

from itertools import groupby

import numpy as np
import pyarrow as pa

# Block IDs are stored for widths 1, 16, 256, ..., so an extension takes at most 15 steps per width.
_DOUBLINGS_PER_LEVEL = 4


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word starting at each position.

    This is phase one of Baier's suffix sorting algorithm ("Linear-time suffix sorting", 2016). Positions
    are grouped by a shared Lyndon prefix, initially their symbol. Groups are processed in descending
    order: each member's prefix is final, and is appended to that of its parent, the nearest unprocessed
    position to its left. The parents move to new groups just above their old ones, ordered so that
    those with more appended copies rank higher.
    """
    n = len(symbols)
    members, slots, group_starts, group_sizes = map(
        memoryview, _group_by_symbol(symbols)
    )
    lengths = memoryview(np.ones(n, np.int32))
    prev_unprocessed = memoryview(np.arange(-1, n, dtype=np.int32))

    def move_to_new_groups(positions: list[int]) -> None:
        for position in positions:
            group = group_starts[position]
            group_sizes[group] -= 1
            last_slot = group + group_sizes[group]
            current_slot = slots[position]
            displaced = members[last_slot]
            members[current_slot], slots[displaced] = displaced, current_slot
            members[last_slot], slots[position] = position, last_slot
        for position in positions:
            group_starts[position] += group_sizes[group_starts[position]]
        for position in positions:
            group_sizes[group_starts[position]] += 1

    end = n
    while end:
        start = group_starts[members[end - 1]]
        child_counts = {}
        for position in sorted(members[start:end]):
            parent = prev_unprocessed[position + lengths[position]] = prev_unprocessed[
                position
            ]
            if parent >= 0:
                lengths[parent] += lengths[position]
                child_counts[parent] = child_counts.get(parent, 0) + 1
        for _, parents in groupby(
            sorted(child_counts, key=child_counts.get, reverse=True),
            key=child_counts.get,
        ):
            move_to_new_groups(list(parents))
        end = start
    return np.asarray(lengths)


def _group_by_symbol(symbols: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the positions sorted by symbol, each position's slot and group start, and group sizes by start slot."""
    members = np.argsort(symbols, kind="stable").astype(np.int32)
    group_starts = np.searchsorted(symbols[members], symbols).astype(np.int32)
    group_sizes = np.bincount(group_starts, minlength=len(symbols)).astype(np.int32)
    return members, np.argsort(members).astype(np.int32), group_starts, group_sizes


class LongestCommonExtensions:
    """Vectorized longest common extension (LCE) queries over pairs of positions in a sequence.

    Prefix doubling assigns equal IDs to equal blocks until all blocks are distinct. IDs are exact, not hashes.
    """

    def __init__(self, symbols: np.ndarray):
        self._names_by_width: dict[int, np.ndarray] = {}
        blocks, doublings = symbols, 0
        while len(blocks):
            encoded = pa.array(blocks).dictionary_encode()
            if len(encoded.dictionary) == len(blocks):
                break
            block_ids = encoded.indices.to_numpy()
            width = 2**doublings
            if doublings % _DOUBLINGS_PER_LEVEL == 0:
                self._names_by_width[width] = block_ids
            blocks = (
                block_ids[:-width] * np.int64(len(encoded.dictionary))
                + block_ids[width:]
            )
            doublings = doublings + 1

    def after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the common prefix starting at both positions. Requires `first < second`."""
        return self._extend(first, second, backwards=False)

    def before(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the common suffix ending just before both positions. Requires `first < second`."""
        return self._extend(first, second, backwards=True)

    def _extend(
        self, first: np.ndarray, second: np.ndarray, backwards: bool
    ) -> np.ndarray:
        match_lengths = np.zeros(len(first), np.int32)
        for width, block_ids in reversed(self._names_by_width.items()):
            active_pairs = np.arange(len(first))
            while len(active_pairs):
                shift = (
                    -match_lengths[active_pairs] - width
                    if backwards
                    else match_lengths[active_pairs]
                )
                left = first[active_pairs] + shift
                right = second[active_pairs] + shift
                is_match = block_ids.take(left, mode="clip") == block_ids.take(
                    right, mode="clip"
                )
                active_pairs = active_pairs[
                    is_match & (left >= 0) & (right < len(block_ids))
                ]
                match_lengths[active_pairs] += width
        return match_lengths
