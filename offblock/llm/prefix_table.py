"""Byte-pair encoding (BPE) using a dynamic programming table of the last piece of each prefix.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text. So among the pieces that end at a given byte, only one is compatible with
the last piece of the preceding prefix. An Aho-Corasick automaton enumerates the candidates, a
pairwise compatibility check selects the right one, and the ids are recovered by backtracking through
the table. No merges are applied to the text itself.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from offblock.llm.workers import to_binary_array, flatten_bytes, lengths_to_offsets

NO_MERGE_RANK = np.iinfo(np.int32).max
CACHE_SLOTS = 4_194_301
MAX_LANE_LENGTH = 128


class PrefixTable:
    """A BPE encoder holding the Aho-Corasick automaton and compatibility check for one vocabulary.

    `ids` maps each piece to its id. Pieces with a lower value in `ranks` are merged first, with ties
    going to the leftmost. `byte_ids` are the byte fallback ids for out-of-vocabulary characters.
    """

    def __init__(
        self, ids: Mapping[str, int], ranks: Sequence[int], byte_ids: Sequence[int]
    ):
        self.n_ids = len(ranks)
        self.byte_ids = np.array(byte_ids, np.int32)
        histories = {
            piece: steps
            for piece in ids
            if (steps := _merge_history(piece, ids, ranks))
        }
        bytes_to_id = {piece.encode(): ids[piece] for piece in histories}
        self.length = np.ones(self.n_ids, np.int32)
        self.length[list(bytes_to_id.values())] = list(map(len, bytes_to_id))

        self.history = np.full(
            (3, self.n_ids, max(map(len, histories.values()))), NO_MERGE_RANK, np.int32
        )
        self.history[1:] = np.arange(self.n_ids)[:, None]
        for piece, steps in histories.items():
            self.history[:, ids[piece], : len(steps)] = list(zip(*steps))
        merges = sorted(
            (ids[piece[:split]] * self.n_ids + ids[piece[split:]], ranks[piece_id])
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self.join_keys, self.join_ranks = np.array(
            [*merges, (self.n_ids**2, NO_MERGE_RANK)]
        ).T.copy()

        self.adjacent = np.zeros((256, 256), bool)
        for piece in map(str.encode, ids):
            self.adjacent[list(piece[:-1]), list(piece[1:])] = True
        self._build_automaton(bytes_to_id)
        self._memo = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text.

        Texts are split into segments between any two bytes that are never adjacent in a piece. Each
        distinct segment is encoded only once.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = self._encode_segments(*flatten_bytes(segments.dictionary))
        packed, byte_offsets = flatten_bytes(
            to_binary_array(ids, id_offsets).take(segments.indices)
        )
        return (
            packed.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _build_automaton(self, bytes_to_id: Mapping[bytes, int]) -> None:
        """Build the transition table `step`, each state's `longest` match, and each piece's next `shorter` match."""
        prefixes = sorted(
            {piece[:n] for piece in bytes_to_id for n in range(len(piece) + 1)}, key=len
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        depth, parent, byte, piece_ids = np.array(
            [
                (
                    len(p),
                    prefix_to_state[p[:-1]],
                    p[-1] if p else 0,
                    bytes_to_id.get(p, -1),
                )
                for p in prefixes
            ]
        ).T
        self.step = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self.longest, failure_links = np.full(
            len(prefixes), -1, np.int32
        ), np.zeros_like(parent)
        for level in range(1, depth[-1] + 1):
            states = np.flatnonzero(depth == level)
            failure_links[states] = self.step[
                failure_links[parent[states]], byte[states]
            ]
            self.step[parent[states], byte[states]] = states
            self.step[states] = self.step[failure_links[states]]
            self.longest[states] = np.where(
                piece_ids[states] >= 0,
                piece_ids[states],
                self.longest[failure_links[states]],
            )
        self.shorter = np.full(self.n_ids, -1, np.int32)
        self.shorter[piece_ids[piece_ids >= 0]] = self.longest[
            failure_links[piece_ids >= 0]
        ]

    def _encode_segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fill the table (vectorized for short segments, sequentially for the rare long ones), then backtrack."""
        last_piece = self.byte_ids[data]
        is_end = np.zeros(len(data), bool)
        lengths = np.diff(offsets)
        for segment in np.flatnonzero(lengths > MAX_LANE_LENGTH):
            span = slice(offsets[segment], offsets[segment + 1])
            self._walk_alone(data[span].tobytes(), last_piece[span], is_end[span])
        starts = offsets[:-1][lengths <= MAX_LANE_LENGTH]
        lengths = lengths[lengths <= MAX_LANE_LENGTH]
        self._fill_abreast(data, starts, lengths, last_piece)
        pos = starts + lengths - 1
        while len(pos):
            is_end[pos] = True
            pos = pos - self.length[last_piece[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        return last_piece[is_end], lengths_to_offsets(is_end)[offsets]

    def _fill_abreast(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_piece: np.ndarray,
    ) -> None:
        states = np.zeros(len(starts), self.step.dtype)
        for depth in range(lengths.max(initial=0)):
            active = lengths > depth
            starts, lengths = starts[active], lengths[active]
            pos = starts + depth
            states = self.step[states[active], data[pos]]
            piece = self.longest[states]
            while (matched := piece >= 0).any():
                pos, piece = pos[matched], piece[matched]
                size = self.length[piece]
                is_valid = size > depth
                non_initial = np.flatnonzero(~is_valid)
                is_valid[non_initial] = self._compatible(
                    last_piece[pos[non_initial] - size[non_initial]], piece[non_initial]
                )
                last_piece[pos[is_valid]] = piece[is_valid]
                pos = pos[~is_valid]
                piece = self.shorter[piece[~is_valid]]

    def _walk_alone(
        self, segment: bytes, last_piece: np.ndarray, is_end: np.ndarray
    ) -> None:
        is_compatible = lru_cache(2**18)(
            lambda left, right: self._compatible(np.array([left]), np.array([right]))[0]
        )
        state = 0
        for pos, byte in enumerate(segment):
            state = self.step.item(state, byte)
            piece = self.longest.item(state)
            while piece >= 0:
                size = self.length.item(piece)
                if size > pos or is_compatible(last_piece.item(pos - size), piece):
                    last_piece[pos] = piece
                    break
                piece = self.shorter.item(piece)
        pos = len(segment) - 1
        while pos >= 0:
            is_end[pos] = True
            pos -= self.length.item(last_piece.item(pos))

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize `_stay_apart` in a fixed-size, direct-mapped cache where new pairs evict old ones."""
        if self._memo is None:
            self._memo = np.full(CACHE_SLOTS, -1, np.int64)
        keys = left.astype(np.int64) * self.n_ids + right
        entries = self._memo[keys % CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != keys)
        entries[misses] = keys[misses] << 1 | self._stay_apart(
            left[misses], right[misses]
        )
        self._memo[keys[misses] % CACHE_SLOTS] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes back to the same two pieces.

        The merges of both pieces are replayed in rank order. A pair is incompatible if, at any step,
        the next merge would cross the boundary between them.
        """
        next_rank, first_symbol, last_symbol = self.history
        is_compatible = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        i, j = np.zeros((2, len(left)), np.intp)
        while len(pairs):
            boundary_key = (
                last_symbol[left, i].astype(np.int64) * self.n_ids
                + first_symbol[right, j]
            )
            key_index = np.searchsorted(self.join_keys, boundary_key)
            boundary_rank = np.where(
                self.join_keys[key_index] == boundary_key,
                self.join_ranks[key_index],
                NO_MERGE_RANK,
            )
            left_rank = next_rank[left, i]
            right_rank = next_rank[right, j]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            complete = (left_rank == NO_MERGE_RANK) & (right_rank == NO_MERGE_RANK)
            is_compatible[pairs[complete & ~merged]] = True
            i = i + (left_rank <= right_rank)
            j = j + (left_rank > right_rank)
            active = ~(merged | complete)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            i = i[active]
            j = j[active]
        return is_compatible


def _merge_history(
    piece: str, ids: Mapping[str, int], ranks: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Return the steps that build a piece from its characters, as (next merge rank, first symbol, last symbol).

    The list is empty if encoding can never produce the piece.
    """
    symbols, steps = list(piece), []
    if not all(symbol in ids for symbol in symbols):
        raise ValueError(
            f"The piece {piece!r} holds a character that is no piece itself"
        )
    while len(symbols) > 1:
        merges = [
            (ranks[ids[a + b]], pos)
            for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if a + b in ids
        ]
        if not merges:
            return []
        rank, pos = min(merges)
        steps.append((rank, ids[symbols[0]], ids[symbols[-1]]))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*steps, (NO_MERGE_RANK, ids[piece], ids[piece])]
