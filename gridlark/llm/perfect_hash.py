"""A minimal perfect hash over byte strings (Limasset et al., "BBHash", 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlark.llm.hashing import hash_strings, mix64
from gridlark.llm.ragged import lengths_to_offsets

MISSING = -1

_BITS_PER_KEY = 2


class PerfectHashTable:
    """An immutable map from ``n`` byte strings to non-negative integers, stored in exactly ``n`` slots.

    Keys are hashed into a bit array. Keys without a collision set their bit, and the rest are
    rehashed into a smaller array at the next level. A key's slot is its rank: the number of set
    bits before its own. The keys are also stored so that lookups never return false positives.
    """

    def __init__(self, keys: pa.Array, values: np.ndarray) -> None:
        hashes = hash_strings(keys)
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("the keys, and their 64-bit hashes, must be distinct")
        levels, pending = [], hashes
        while len(pending):
            size = 64 * -(-_BITS_PER_KEY * len(pending) // 64)
            positions = _bit_positions(pending, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        self._level_sizes = [len(level) for level in levels]
        self._bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._bits))
        slot_order = np.argsort(self.slots(hashes))
        self._keys = keys.cast(pa.large_binary()).take(slot_order)
        self._values = np.asarray(values, np.int32)[slot_order]

    def __len__(self) -> int:
        return len(self._values)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each key hash. Unknown hashes map to ``MISSING`` or an arbitrary slot."""
        slots = np.full(len(hashes), MISSING)
        pending = np.arange(len(hashes))
        level_offset = 0
        for level, size in enumerate(self._level_sizes):
            word, bit = np.divmod(
                level_offset + _bit_positions(hashes[pending], level, size), 64
            )
            prefix_bits = self._bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >= 2**63
            slots[pending[is_set]] = (
                self._set_before[word[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots

    def get(self, strings: pa.Array) -> np.ndarray:
        """Return the value for each string, or ``MISSING`` if it is not a key."""
        slots = self.slots(hash_strings(strings))
        found = np.flatnonzero(slots != MISSING)
        is_key = pc.equal(
            self._keys.take(slots[found]), strings.cast(pa.large_binary()).take(found)
        )
        found = found[is_key.to_numpy(zero_copy_only=False)]
        values = np.full(len(strings), MISSING)
        values[found] = self._values[slots[found]]
        return values


def _bit_positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)
