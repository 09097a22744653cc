"""Hashed character n-gram features and TF-IDF weights for full texts."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from gridlark.llm.ragged import Ragged

_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashing vectorizer that maps character n-grams of length 1 to ``longest`` to ``2 ** hash_bits`` features.

    Text is lowercased, and everything except letters and combining marks is normalised to a space,
    so n-grams capture word boundaries but not digits or punctuation.
    """

    longest: int = 3
    hash_bits: int = 18

    @property
    def size(self) -> int:
        """The number of features."""
        return 2**self.hash_bits

    def __getstate__(self) -> dict[str, int]:
        return {"longest": self.longest, "hash_bits": self.hash_bits}

    @cached_property
    def _reading(self) -> np.ndarray:
        """Lookup table that maps letters and marks to themselves and all other code points to a space."""
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        lookup = np.full_like(code_points, ord(" "))
        for match in regex.finditer(
            r"[\p{L}\p{M}]+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
        ):
            lookup[slice(*match.span())] = code_points[slice(*match.span())]
        return lookup

    def count(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's distinct feature indices and their counts. Every text has at least one feature."""
        # Pad with spaces so that n-grams at the end of one text never include characters from the next.
        padding = " " * self.longest
        padded = [
            padding + text for text in pc.utf8_lower(texts).fill_null("").to_pylist()
        ]
        characters = self._reading.take(
            np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")
        )
        num_positions = len(characters) - len(padding)
        key_dtype = np.uint32 if len(padded) * self.size < 2**32 else np.uint64
        key_offsets = (np.arange(len(padded) + 1) * self.size).astype(key_dtype)

        keys = np.tile(
            np.repeat(key_offsets[:-1], [len(text) for text in padded]),
            (self.longest, 1),
        )
        hashes = np.zeros(num_positions, np.uint32)
        for offset in range(self.longest):
            hashes = (
                (hashes ^ (hashes >> 15)) + characters[offset : offset + num_positions]
            ) * _MULTIPLIER
            keys[offset] += hashes >> (32 - self.hash_bits)
        unique_keys, counts = np.unique(keys, return_counts=True)
        return (
            Ragged(
                (unique_keys & (self.size - 1)).astype(np.int64),
                np.searchsorted(unique_keys, key_offsets),
            ),
            counts,
        )

    def tf_idf(self, texts: pa.Array, idf: np.ndarray) -> tuple[Ragged, Ragged]:
        """Return each text's feature indices and L2-normalised TF-IDF values.

        Raw counts are used instead of sublinear TF so that the majority language dominates in
        mixed-language text.
        """
        features, counts = self.count(texts)
        values = counts.astype(np.float32) * idf[features.values]
        norms = np.sqrt(np.add.reduceat(values * values, features.offsets[:-1]))
        return features, Ragged(
            values / np.repeat(norms, features.lengths), features.offsets
        )
