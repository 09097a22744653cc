"""Ragged arrays: variable-length rows in one flat NumPy array, the layout Arrow uses for strings and lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Offsets run from 0 to ``len(values)``.
    """

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers or booleans."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> Ragged:
        """Concatenate each group of consecutive rows into a single row."""
        return Ragged(self.values, self.offsets[group_offsets])

    def as_sets(self) -> Ragged:
        """Sort and deduplicate the values within each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        byte_offsets = (
            self.offsets
            if self.values.itemsize == 1
            else self.offsets * self.values.itemsize
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def consecutive_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build a ragged array whose row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def from_binary(strings: pa.Array, dtype: str = "u1") -> Ragged:
    """View string or binary values as rows of ``dtype`` without copying. Nulls become empty rows."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = strings.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return Ragged(values, (byte_offsets - byte_offsets[0]) // values.itemsize)


def from_matrix(matrix: np.ndarray) -> Ragged:
    """Build a ragged array from the rows of a 2D array."""
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_lists(rows: Iterable[Sequence[int]]) -> Ragged:
    """Build a uint32 ragged array from sequences of token ids."""
    values, offsets = [], [0]
    for row in rows:
        values += row
        offsets.append(len(values))
    return Ragged(np.array(values, "<u4"), np.array(offsets, np.int64))


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list via NumPy, which is several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
