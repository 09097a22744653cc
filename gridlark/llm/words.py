"""Word-level Spark expressions, and word and n-gram hashing for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlark.functions.columns import any_of
from gridlark.llm.hashing import GOLDEN_RATIO_64, hash_spans, mix64
from gridlark.llm.ragged import Ragged, from_binary, consecutive_ranges

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables marking which byte values can be part of a word.
NON_WHITESPACE_BYTES = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_BYTES = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends.

    Most lines are already normalized, and substring checks detect that much faster than a regex.
    """
    needs_replace = any_of(
        text.contains(separator) for separator in ("  ", *ASCII_WHITESPACE[1:])
    )
    return F.trim(
        F.when(
            needs_replace, F.regexp_replace(text, f"[{ASCII_WHITESPACE}]+", " ")
        ).otherwise(text)
    )


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def hash_words(texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_BYTES) -> Ragged:
    """Hash the words of each text, in order. A null text yields no hashes."""
    data, offsets = from_binary(texts)
    in_word = np.frombuffer(b"\0" + data.tobytes().translate(word_bytes) + b"\0", bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return Ragged(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def extend_hash_chains(
    hashes: np.ndarray,
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    length: int,
    step: int = 1,
) -> np.ndarray:
    """Combine each hash with up to ``length`` word hashes from ``words[start:end:step]``."""
    words = words if len(words) else np.zeros(1, np.uint64)
    for i in range(length):
        positions = starts + i * step
        hashes = hashes * GOLDEN_RATIO_64 + words.take(positions, mode="clip") * (
            positions < ends
        )
    return mix64(hashes)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingle hashes. A shorter, non-empty text yields one shingle."""
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts, offsets = consecutive_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    return Ragged(
        extend_hash_chains(
            words.values[starts], words.values, starts + 1, ends, width - 1
        ),
        offsets,
    ).as_sets()
