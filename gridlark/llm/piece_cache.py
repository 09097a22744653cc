"""Per-worker cache of values computed for short strings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlark.llm.hashing import hash_strings
from gridlark.llm.ragged import Ragged, from_binary, merge_by_mask

CACHE_ENTRIES = 2**20

_MEAN_KEY_BYTES, _MEAN_VALUE_BYTES = 16, 20
_LONGEST_KEY_BYTES = 64
_EMPTY_SLOT = -1


class _ByteArena:
    """Byte strings stored contiguously in a fixed-size buffer."""

    def __init__(self, entries: int, mean_bytes: int) -> None:
        self._data = np.empty(entries * mean_bytes, np.uint8)
        self._offsets = np.zeros(entries + 1, np.int64)
        self.size = 0

    def has_room_for(self, strings: Ragged) -> bool:
        bytes_left = len(self._data) - self._offsets[self.size]
        return (
            self.size + len(strings.offsets) <= len(self._offsets)
            and len(strings.values) <= bytes_left
        )

    def extend(self, strings: Ragged) -> None:
        start = self._offsets[self.size]
        self._data[start : start + len(strings.values)] = strings.values
        self._offsets[self.size : self.size + len(strings.offsets)] = (
            start + strings.offsets
        )
        self.size += len(strings.offsets) - 1

    def take(self, entries: np.ndarray) -> pa.Array:
        return Ragged(self._data, self._offsets).to_binary().take(entries)


class PieceCache:
    """Vectorized cache from string keys to binary values.

    Implemented as a linear-probing hash table over flat buffers, using at most 60 bytes for each
    of its ``entries``. The cache is cleared when full; frequent strings quickly repopulate it.
    """

    def __init__(self, entries: int = CACHE_ENTRIES) -> None:
        self._slots = np.full(2 * entries, _EMPTY_SLOT, np.int32)
        self._keys = _ByteArena(entries, _MEAN_KEY_BYTES)
        self._values = _ByteArena(entries, _MEAN_VALUE_BYTES)

    def get(
        self, pieces: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each piece. Cache misses are deduplicated and computed in one batch."""
        entries = self._find(pieces.cast(pa.large_binary()))
        is_miss = entries == _EMPTY_SLOT
        misses = pieces.filter(is_miss).dictionary_encode()
        computed = compute(misses.dictionary)
        values = merge_by_mask(
            is_miss, computed.take(misses.indices), self._values.take(entries[~is_miss])
        )
        is_cacheable = from_binary(misses.dictionary).lengths <= _LONGEST_KEY_BYTES
        self._add(misses.dictionary.filter(is_cacheable), computed.filter(is_cacheable))
        return values

    def _first_slots(self, keys: pa.Array) -> np.ndarray:
        return (hash_strings(keys) % len(self._slots)).astype(np.int64)

    def _find(self, keys: pa.Array) -> np.ndarray:
        slots = self._first_slots(keys)
        entries = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        while len(pending):
            entries[pending] = self._slots.take(slots[pending], mode="wrap")
            pending = pending[entries[pending] != _EMPTY_SLOT]
            pending = pending[
                np.asarray(
                    pc.not_equal(self._keys.take(entries[pending]), keys.take(pending))
                )
            ]
            slots[pending] += 1
        return entries

    def _add(self, keys: pa.Array, values: pa.Array) -> None:
        additions = [
            (self._keys, from_binary(keys)),
            (self._values, from_binary(values)),
        ]
        if not all(arena.has_room_for(strings) for arena, strings in additions):
            self._slots.fill(_EMPTY_SLOT)
            self._keys.size = self._values.size = 0
            return
        slots = self._first_slots(keys)
        entries = self._keys.size + np.arange(len(keys))
        while len(entries):
            is_free = self._slots[slots] == _EMPTY_SLOT
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            slots = (slots[collided] + 1) % len(self._slots)
            entries = entries[collided]
        for arena, strings in additions:
            arena.extend(strings)
