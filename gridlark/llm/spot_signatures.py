"""SpotSigs fingerprints for near-duplicate detection (Theobald, Siddharth and Paepcke, 2008).

Common words such as articles are frequent in prose and rare in menus, banners and tables. A
signature combines one such anchor word with a short chain of the content words that follow it, so
a page's signature set represents its main content and ignores most boilerplate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.columns import as_column
from gridlark.llm.hashing import GOLDEN_RATIO_64, hash_strings, mix64
from gridlark.llm.linkage import threshold_as_fraction, find_similar_groups
from gridlark.llm.ragged import Ragged, lengths_to_offsets, consecutive_ranges
from gridlark.llm.tasks import sliced_arrow_udf
from gridlark.llm.words import ALPHANUMERIC_BYTES, extend_hash_chains, hash_words

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had
    der die das den dem des ein eine ist sind war hat
    le la les un une est sont ont
    el los las una es son
    """.split())
# Conjunctions, prepositions and pronouns in the same languages, skipped when building chains.
STOP_WORDS = tuple("""
    and or but of to in on at by for from with as it this that not
    und oder von zu im mit auf für sich nicht
    et ou de du à au en dans sur par pour avec que qui pas
    y o del al con por para se su lo no
    """.split())

_SKETCH_SLOTS = 256
_SHARED_SIGNATURES = 4
# Prose in a supported language rarely has this many consecutive words without an anchor.
_LONG_SPAN_WORDS = 25
# Longer spans are too large to be a menu or banner, regardless of the rest of the page.
_MAX_BOILERPLATE_WORDS = 250


@dataclass(frozen=True)
class SpotSigs:
    """Signature extraction settings and the Jaccard ``threshold`` at which documents are duplicates.

    Words are lowercased runs of letters and digits; all non-ASCII characters count as letters. A
    chain takes every ``spot_distance``-th content word after its anchor, up to ``chain_length``
    words. The first word of a text is always treated as an anchor.

    In body text without anchors, such as text in an unsupported language, every word is treated as
    an anchor. A span without anchors is long if it has at least 25 words or covers over half of the
    text. Long spans count as body text if together they cover over half of the text. Otherwise they
    count as boilerplate, except for spans of more than 250 words.
    """

    anchors: Sequence[str] = ANCHORS
    stop_words: Sequence[str] = STOP_WORDS
    spot_distance: int = 2
    chain_length: int = 3
    threshold: float = 0.8

    def __post_init__(self) -> None:
        threshold_as_fraction(self.threshold)
        if min(self.spot_distance, self.chain_length, len(self.anchors)) < 1:
            raise ValueError("anchors, a spot distance and a chain length are needed")

    @cached_property
    def _common_words(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of anchors and stop words, and a mask marking the anchors."""
        hashes = hash_strings(
            pc.utf8_lower(pa.array([*self.anchors, *self.stop_words]))
        )
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        return unique_hashes, first_indices < len(self.anchors)

    @cached_property
    def _partition_starts(self) -> np.ndarray:
        """The minimum set size of each length partition; similar sets fall in the same or adjacent partitions."""
        numerator, denominator = threshold_as_fraction(min(self.threshold, 0.99))
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(starts[-1] * denominator // numerator + 1)
        return np.array(starts)

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct signatures of each text as 64-bit hashes."""
        words = hash_words(pc.utf8_lower(texts), ALPHANUMERIC_BYTES)
        common_hashes, common_is_anchor = self._common_words
        lookup_indices = np.minimum(
            np.searchsorted(common_hashes, words.values), len(common_hashes) - 1
        )
        is_content = common_hashes[lookup_indices] != words.values
        is_anchor = ~is_content & common_is_anchor[lookup_indices]
        is_anchor |= _unanchored_body_mask(Ragged(is_anchor, words.offsets))
        is_anchor[words.offsets[:-1][words.lengths > 0]] = True

        anchors = words.where(is_anchor)
        content = words.where(is_content)
        starts = lengths_to_offsets(is_content)[1:][is_anchor] + self.spot_distance - 1
        ends = np.repeat(content.offsets[1:], anchors.lengths)
        chains = extend_hash_chains(
            anchors.values,
            content.values,
            starts,
            ends,
            self.chain_length,
            self.spot_distance,
        )
        return Ragged(chains, anchors.offsets).as_sets()

    def sketches(self, sets: Ragged) -> np.ndarray:
        """Sketch each set by summing its signatures per slot. A slot mismatch implies a signature mismatch."""
        sums = np.zeros(len(sets.lengths) * _SKETCH_SLOTS, "<u2")
        slots = sets.owners * _SKETCH_SLOTS + (sets.values % _SKETCH_SLOTS).astype(
            np.int64
        )
        np.add.at(sums, slots, (sets.values >> 16).astype("<u2"))
        return sums.reshape(-1, _SKETCH_SLOTS)

    def buckets(self, sets: Ragged, sketches: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return each set's bucket keys and the minimum number it must share with a similar set.

        Uses prefix filtering: similar sets overlap so much that their prefixes must share a few
        signatures, so only the prefix is indexed, in the set's own length partition and the next.
        """
        numerator, denominator = threshold_as_fraction(self.threshold)
        min_overlap = -(-sets.lengths * numerator // denominator)
        min_shared = np.minimum(min_overlap, _SHARED_SIGNATURES)
        prefixes = consecutive_ranges(
            sets.offsets[:-1], sets.lengths - min_overlap + min_shared
        )
        partitions = np.searchsorted(self._partition_starts, sets.lengths, "right")[
            prefixes.owners
        ]
        keys = (
            sets.values[prefixes.values, None]
            + (partitions[:, None] + [0, 1]).astype(np.uint64) * GOLDEN_RATIO_64
        )
        return Ragged(mix64(keys.ravel()), 2 * prefixes.offsets), min_shared

    def slots_apart(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the size of the symmetric difference of two similar sets."""
        return np.ceil(
            (sizes + other_sizes) * (1 - self.threshold) / (1 + self.threshold)
        )


def _unanchored_body_mask(is_anchor: Ragged) -> np.ndarray:
    """Mark the words in spans that have no anchor after their first word and are too large to be boilerplate."""
    is_span_start = is_anchor.values.copy()
    is_span_start[is_anchor.offsets[:-1][is_anchor.lengths > 0]] = True
    starts = np.flatnonzero(is_span_start)
    span_lengths = np.diff(starts, append=len(is_span_start))
    anchor_gaps = Ragged(
        span_lengths - is_anchor.values[starts],
        np.searchsorted(starts, is_anchor.offsets),
    )
    half_length = np.repeat(is_anchor.lengths // 2, anchor_gaps.lengths)
    is_long = (anchor_gaps.values >= _LONG_SPAN_WORDS) | (
        anchor_gaps.values > half_length
    )
    is_mostly_unanchored = (
        np.repeat(anchor_gaps.where(is_long).sums(), anchor_gaps.lengths) > half_length
    )
    return np.repeat(
        (is_long & is_mostly_unanchored)
        | (anchor_gaps.values > _MAX_BOILERPLATE_WORDS),
        span_lengths,
    )


def extract_signatures(text: Column, scheme: SpotSigs = SpotSigs()) -> Column:
    """Return an array of the text's distinct signatures, empty if the text is null or has no words."""
    signature_udf = sliced_arrow_udf(
        lambda texts: scheme.sets(texts).to_lists(), "array<bigint>", streamed=False
    )
    return signature_udf(F.make_valid_utf8(text))


def with_signatures(
    docs: DataFrame, scheme: SpotSigs = SpotSigs(), text_column: str = "text"
) -> DataFrame:
    """Add a ``signatures`` column to every row, including duplicates, without a shuffle.

    Identical texts get identical arrays, null or empty texts get an empty array, and long texts are
    not truncated. An existing ``signatures`` column is overwritten and all others are preserved.
    Empty input produces empty output.
    """
    return docs.withColumn(
        "signatures", extract_signatures(as_column(text_column), scheme)
    )


def signatures_to_hex(signatures: Column) -> Column:
    """Concatenate the signatures into one string of 16 hexadecimal digits each."""
    return F.lower(
        F.array_join(
            F.transform(
                signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
            ),
            "",
        )
    )


def jaccard_similarity(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or null if it is below ``at_least``.

    The intersection is skipped when the set sizes alone rule out a match. Two empty sets have a
    similarity of 1.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))

    def jaccard_from_overlap(overlap: Column) -> Column:
        similarity = overlap / (min_size + max_size - overlap)
        return F.when(similarity >= at_least, similarity)

    score = F.transform(
        F.array(F.size(F.array_intersect(left, right))), jaccard_from_overlap
    )[0]
    return F.when(max_size == 0, 1.0).when(min_size / max_size >= at_least, score)


def find_duplicate_groups(
    docs: DataFrame,
    scheme: SpotSigs = SpotSigs(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_signatures``, ``component_id`` and ``kept``.

    Documents are linked if their Jaccard similarity meets the threshold, and ``component_id`` is the
    minimum id in the connected component. Candidates are pruned only by exact bounds, so there are
    no false negatives. Documents with no signatures or a null id are never linked, and rows that
    share an id are kept or dropped together.
    """
    docs = docs.withColumn(text_column, F.make_valid_utf8(as_column(text_column)))
    return find_similar_groups(docs, scheme, id_column, text_column).withColumnRenamed(
        "set_size", "n_signatures"
    )
