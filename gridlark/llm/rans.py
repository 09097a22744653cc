"""Static range asymmetric numeral systems (rANS) with interleaved lanes (Duda, 2013; Giesen, 2014).

A block's symbols are assigned round-robin to ``LANES`` coders, each with a 63-bit state, that share
one stream of 32-bit words. The final states form the block's checkpoint: given the checkpoint and
the frequency table, each block can be decoded independently. Encoding and decoding are vectorized
across all lanes of all input blocks, which is what makes them fast in NumPy.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from gridlark.llm.ragged import Ragged, lengths_to_offsets, consecutive_ranges

LANES = 4
PRECISION_BITS = 20
TOTAL_FREQUENCY = 2**PRECISION_BITS

_STATE_LOWER_BOUND = 2**31


class CorruptBlock(ValueError):
    """Raised when a block fails an integrity check during decoding."""


def normalize_frequencies(counts: Mapping[int, int]) -> dict[int, int]:
    """Scale symbol counts to sum to ``TOTAL_FREQUENCY``, with a minimum frequency of 1."""
    free_slots = TOTAL_FREQUENCY - len(counts)
    total_count = sum(counts.values())
    if free_slots < 0:
        raise ValueError(f"at most {TOTAL_FREQUENCY:,} distinct symbols can be coded")
    frequencies = {
        symbol: 1 + counts[symbol] * free_slots // total_count
        for symbol in sorted(counts)
    }
    if frequencies:
        frequencies[max(frequencies, key=frequencies.get)] += TOTAL_FREQUENCY - sum(
            frequencies.values()
        )
    return frequencies


class _BlockLayout(NamedTuple):
    """Layout of blocks in a grid of ``LANES`` symbols per row, with each block padded to a full row.

    ``by_length`` holds block indices in descending order of length, so the blocks still active at
    a step are its first ``active[step]`` entries. ``places`` holds the indices of the non-padding
    symbols in the flattened grid.
    """

    by_length: np.ndarray
    first_rows: np.ndarray
    active: list[int]
    row_offsets: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> _BlockLayout:
        row_counts = -(-lengths // LANES)
        row_offsets = lengths_to_offsets(row_counts)
        by_length = np.argsort(-row_counts, kind="stable")
        active_counts = len(row_counts) - np.cumsum(np.bincount(row_counts))[:-1]
        symbol_indices = consecutive_ranges(row_offsets[:-1] * LANES, lengths).values
        return cls(
            by_length,
            row_offsets[by_length],
            active_counts.tolist(),
            row_offsets,
            symbol_indices,
        )


class RansCoder:
    """Encodes and decodes blocks of symbols using a static table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: Mapping[int, int]) -> None:
        self._frequency = np.zeros(max(frequencies, default=0) + 1, np.int64)
        self._frequency[list(frequencies)] = list(frequencies.values())
        self._first_slot = lengths_to_offsets(self._frequency)
        symbols = np.arange(
            len(self._frequency), dtype=np.min_scalar_type(len(self._frequency))
        )
        self._symbol_in_slot = np.repeat(symbols, self._frequency)

    def encode(self, blocks: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return each block's checkpoint (a row of ``LANES`` states) and its encoded words."""
        if (
            blocks.values.max(initial=0) >= len(self._frequency)
            or not (self._frequency > 0)[blocks.values].all()
        ):
            raise ValueError("a symbol is not in the frequency table")
        layout = _BlockLayout.of(blocks.lengths)
        grid = np.full((layout.row_offsets[-1], LANES), self._frequency.argmax())
        grid.ravel()[layout.places] = blocks.values
        words = np.empty(grid.shape, "<u4")
        is_emitted = np.empty(grid.shape, bool)
        states = np.full((len(layout.by_length), LANES), _STATE_LOWER_BOUND)
        # rANS is last-in, first-out, so encode in reverse to decode in the original order.
        for step, num_active in reversed(list(enumerate(layout.active))):
            rows = layout.first_rows[:num_active] + step
            state = states[:num_active]
            symbols = grid.take(rows, axis=0)
            frequency = self._frequency.take(symbols)
            needs_renorm = state >> (63 - PRECISION_BITS) >= frequency
            words[rows], is_emitted[rows] = state, needs_renorm
            quotient, remainder = np.divmod(state >> 32 * needs_renorm, frequency)
            state[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + self._first_slot.take(symbols)
            )
        checkpoints = states[np.argsort(layout.by_length)].astype("<i8")
        return checkpoints, Ragged(words.ravel(), layout.row_offsets * LANES).where(
            is_emitted.ravel()
        )

    def decode(
        self, lengths: np.ndarray, checkpoints: np.ndarray, words: Ragged
    ) -> Ragged:
        """Decode blocks of the given lengths, checking that every lane ends in the encoder's initial state."""
        layout = _BlockLayout.of(lengths)
        grid = np.empty((layout.row_offsets[-1], LANES), "<u4")
        states = checkpoints[layout.by_length]
        cursors = words.offsets[layout.by_length]
        stream = np.append(words.values, np.uint32(0))
        for step, num_active in enumerate(layout.active):
            state = states[:num_active]
            slots = state & (TOTAL_FREQUENCY - 1)
            symbols = self._symbol_in_slot.take(slots).astype(np.int64)
            grid[layout.first_rows[:num_active] + step] = symbols
            state >>= PRECISION_BITS
            state *= self._frequency.take(symbols)
            state += slots - self._first_slot.take(symbols)
            # Renormalize: lanes below the lower bound read their block's next words, in lane order.
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            read_counts = np.bincount(renorm_lanes // LANES, minlength=num_active)
            next_words = stream.take(
                consecutive_ranges(cursors[:num_active], read_counts).values,
                mode="clip",
            )
            state.ravel()[renorm_lanes] = state.ravel()[renorm_lanes] << 32 | next_words
            cursors[:num_active] += read_counts
        if (states != _STATE_LOWER_BOUND).any() or (
            cursors != words.offsets[1:][layout.by_length]
        ).any():
            raise CorruptBlock("a block's words do not lead back to the initial state")
        return Ragged(grid.ravel()[layout.places], lengths_to_offsets(lengths))
