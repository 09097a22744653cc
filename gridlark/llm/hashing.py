"""Vectorized 64-bit hashing of short byte strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from gridlark.llm.ragged import from_binary

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``. Short spans are hashed in vectorized passes of eight bytes each."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts

    def update_hash(
        state: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return mix64(
            state
            ^ (uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
        )

    hashes = update_hash(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64 + GOLDEN_RATIO_64, starts, lengths
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(padded[starts[index] : ends[index]])
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each value of a string or binary array."""
    data, offsets = from_binary(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])
