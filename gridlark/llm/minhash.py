"""Near-duplicate removal using MinHash with LSH banding (Broder, 1997; Indyk and Motwani, 1998)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridlark.llm.hashing import GOLDEN_RATIO_64, mix64
from gridlark.llm.linkage import (
    threshold_as_fraction,
    filter_kept_documents,
    find_similar_groups,
)
from gridlark.llm.ragged import Ragged, from_matrix
from gridlark.llm.words import hash_words, hash_shingles


@dataclass(frozen=True)
class MinHash:
    """MinHash similarity scheme over ASCII-lowercased shingles of ``shingle_words`` words.

    A signature holds a set's minimum under each of ``bands * rows`` multiply-add hash functions.
    Two sets have the same minimum with a probability equal to their Jaccard similarity. This
    determines how many bands and minima must match for a pair to become a candidate: each filter
    has a false negative rate below ``miss_rate`` for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 4
    miss_rate: float = 1e-5
    seed: int = 42

    def __post_init__(self) -> None:
        threshold_as_fraction(self.threshold)
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        if self.agreeing_bands < 1:
            raise ValueError(
                "this threshold needs more bands, or fewer rows in each, to keep the miss rate"
            )

    @cached_property
    def agreeing_bands(self) -> int:
        """The minimum number of fully matching bands required of a candidate pair."""
        return _binomial_lower_bound(
            self.bands, self.threshold**self.rows, self.miss_rate
        )

    @cached_property
    def agreeing_minima(self) -> int:
        """The minimum number of matching MinHash values required of a candidate pair."""
        return _binomial_lower_bound(
            self.bands * self.rows, self.threshold, self.miss_rate
        )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingles of each text as 64-bit hashes."""
        return hash_shingles(hash_words(pc.ascii_lower(texts)), self.shingle_words)

    def sketches(self, sets: Ragged) -> np.ndarray:
        """Compute the MinHash signatures, with each minimum hashed down to 16 bits."""
        hash_params = mix64(
            (
                np.arange(self.bands * self.rows, dtype=np.uint64)
                + np.uint64(self.seed << 16)
            )
            * GOLDEN_RATIO_64
        )
        multipliers = (hash_params >> 32).astype(np.uint32) | 1
        increments = hash_params.astype(np.uint32)
        shingles = sets.values.astype(np.uint32)
        non_empty = np.flatnonzero(sets.lengths)
        starts = sets.offsets[non_empty]
        hashed = np.empty_like(shingles)
        minima = np.zeros((len(sets.lengths), len(hash_params)), np.uint64)
        for slot, (multiplier, increment) in enumerate(zip(multipliers, increments)):
            np.multiply(shingles, multiplier, out=hashed)
            hashed += increment
            minima[non_empty, slot] = np.minimum.reduceat(hashed, starts)
        return (minima * GOLDEN_RATIO_64 >> 48).astype("<u2")

    def buckets(self, sets: Ragged, sketches: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return one LSH bucket key per band, and the number of bands that must match."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + sketches[:, row :: self.rows])
        return from_matrix(keys), np.full(len(keys), self.agreeing_bands)

    def slots_apart(self, sizes: np.ndarray, other_sizes: np.ndarray) -> int:
        """Return the maximum Hamming distance between near-duplicate signatures, regardless of set size."""
        return self.bands * self.rows - self.agreeing_minima


def _binomial_lower_bound(trials: int, probability: float, alpha: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= alpha`` for a binomial variable ``X``."""
    cdf = 0.0
    for successes in range(trials):
        cdf += (
            math.comb(trials, successes)
            * probability**successes
            * (1 - probability) ** (trials - successes)
        )
        if cdf > alpha:
            return successes
    return trials


def find_near_duplicate_groups(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` flag.

    Documents are linked if the Jaccard similarity of their full shingle sets meets the threshold.
    A text shorter than one shingle counts as a single shingle. Null or blank texts have no
    shingles and are never linked, nor are rows with a null id. Long texts are not truncated. Rows
    that share an id are kept or dropped together, other columns are ignored, and empty input
    produces empty output.
    """
    return find_similar_groups(docs, scheme, id_column, text_column).withColumnRenamed(
        "set_size", "n_shingles"
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id, unchanged, in each group from :func:`find_near_duplicate_groups`."""
    return filter_kept_documents(
        docs,
        find_near_duplicate_groups(docs, scheme, id_column, text_column),
        id_column,
    )
