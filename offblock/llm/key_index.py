"""Vectorized lookup of integers or strings in a fixed key set, using a prebuilt hash table.

Arrow's `index_in` would rebuild its hash table for every batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.workers import flatten_bytes, splitmix64_mix

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """A linear-probing hash index from distinct keys to their positions. Earlier keys win collisions.

    A key that finds no free slot within `max_probes` is omitted, which bounds the work on any input.
    Use the index only where a miss falls back to a slower path rather than causing a wrong result.
    """

    def __init__(self, keys: pa.Array, max_probes: int = 8):
        self._keys, self._max_probes = keys, max_probes
        self._n_bits = (2 * len(keys)).bit_length() or 1
        self._slots = np.full(2**self._n_bits + max_probes, -1, np.int32)
        pending = np.arange(len(keys), dtype=np.int32)
        slots = self._home_slots(keys)
        for _ in range(max_probes):
            target_slots, first_indices = np.unique(slots, return_index=True)
            is_free = self._slots[target_slots] < 0
            self._slots[target_slots[is_free]] = pending[first_indices[is_free]]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = slots[collided] + 1

    def places(self, keys: pa.Array) -> np.ndarray:
        """Return each key's position in the key set, or -1 if it is not found."""
        slots = self._home_slots(keys)
        positions = self._slots[slots]
        if not len(self._keys):
            return positions
        unresolved = np.flatnonzero(self._holds_another(positions, keys))
        for probe in range(1, self._max_probes):
            positions[unresolved] = self._slots[slots[unresolved] + probe]
            unresolved = unresolved[
                self._holds_another(positions[unresolved], keys.take(unresolved))
            ]
        positions[unresolved] = -1
        return positions

    def _holds_another(self, positions: np.ndarray, keys: pa.Array) -> np.ndarray:
        differs = pc.not_equal(self._keys.take(np.maximum(positions, 0)), keys)
        return differs.to_numpy(zero_copy_only=False) & (positions >= 0)

    def _home_slots(self, keys: pa.Array) -> np.ndarray:
        int_keys = (
            keys.to_numpy().view(np.uint64)
            if pa.types.is_integer(keys.type)
            else _sampled_hashes(keys)
        )
        return ((int_keys * _HASH_MULTIPLIER) >> np.uint64(64 - self._n_bits)).view(
            np.int64
        )


def _sampled_hashes(strings: pa.Array) -> np.ndarray:
    """Hash the first, middle and last eight bytes of each string."""
    data, offsets = flatten_bytes(strings)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = (
        uint64_windows[starts]
        & np.array([256**n - 1 for n in range(9)], np.uint64)[np.minimum(lengths, 8)]
    )
    long_rows = np.flatnonzero(lengths > 8)
    for sample_offsets in ((lengths[long_rows] - 8) // 2, lengths[long_rows] - 8):
        hashes[long_rows] = (
            splitmix64_mix(hashes[long_rows])
            + uint64_windows[starts[long_rows] + sample_offsets]
        )
    return hashes
