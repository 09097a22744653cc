"""Exact per-document token counts, using task-local lookups instead of a join on pre-tokens."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlark.functions.columns import as_column
from gridlark.llm.hashing import hash_strings
from gridlark.llm.perfect_hash import MISSING, PerfectHashTable
from gridlark.llm.piece_cache import PieceCache
from gridlark.llm.pieces import PIECE_SLICE_BYTES, PieceTokenizer, split_into_pieces
from gridlark.llm.ragged import Ragged, from_binary, from_matrix
from gridlark.llm.tasks import (
    sliced_arrow_udf,
    map_batches,
    broadcast_resource,
    slice_bounds,
)

TABLE_ENTRIES = 2**16
LONGEST_ENTRY_BYTES = 32


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    frequent: pa.Array | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add an ``n_tokens`` column matching the ``tokenizers`` library's count, excluding BOS and EOS tokens.

    Token counts for the ``frequent`` pre-tokens (computed from the corpus by default) are broadcast
    as a compact hash table. Other pre-tokens are encoded on demand and cached on each worker. The
    choice of ``frequent`` affects only performance, so the same list can be reused across runs.

    All rows are preserved, including duplicates, and none are shuffled. Null and empty texts have
    zero tokens, long texts are not truncated, and a special token's string counts as one token.
    An existing ``n_tokens`` column is overwritten and all others are preserved. Empty input
    produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if frequent is None:
        frequent = find_frequent_pre_tokens(docs, text_column=text_column)
    frequent = frequent.take(np.unique(hash_strings(frequent), return_index=True)[1])
    lengths = PieceTokenizer(tokenizer_json).encode(frequent).lengths
    get_counter = broadcast_resource(
        docs.sparkSession,
        partial(TokenCounter, tokenizer_json, PerfectHashTable(frequent, lengths)),
    )
    count_udf = sliced_arrow_udf(
        lambda texts: pa.array(get_counter().count(texts)), "bigint", PIECE_SLICE_BYTES
    )
    return docs.withColumn(
        "n_tokens", count_udf(F.make_valid_utf8(as_column(text_column)))
    )


class TokenCounter:
    """Counts tokens using a table of frequent pre-tokens, falling back to a per-worker cache and the tokenizer."""

    def __init__(self, tokenizer_json: str, frequent_lengths: PerfectHashTable) -> None:
        self._tokenizer = PieceTokenizer(tokenizer_json)
        self._frequent_lengths = frequent_lengths
        self._other_lengths = PieceCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces = self._tokenizer.cut(texts)
        lengths = self._frequent_lengths.get(pieces.distinct)
        is_missing = lengths == MISSING
        cached_lengths = self._other_lengths.get(
            pieces.distinct.filter(is_missing), self._measure
        )
        lengths[is_missing] = from_binary(cached_lengths, "<u4").values
        return Ragged(lengths[pieces.texts.values], pieces.texts.offsets).sums()

    def _measure(self, pieces: pa.Array) -> pa.Array:
        return from_matrix(
            self._tokenizer.encode(pieces).lengths[:, None].astype("<u4")
        ).to_binary()


def find_frequent_pre_tokens(
    docs: DataFrame, entries: int = TABLE_ENTRIES, text_column: str = "text"
) -> pa.Array:
    """Return up to ``entries`` heavy hitters among the short pre-tokens in the corpus.

    Each task builds a Misra-Gries summary of that size, and the summaries are merged by tree
    aggregation, which avoids a shuffle by pre-token. Any short pre-token that accounts for more than
    ``1 / entries`` of all occurrences is guaranteed to be included.
    """
    empty_summary = pa.table(
        {"piece": pa.array([], pa.large_string()), "count": pa.array([], pa.int64())}
    )

    def merge(left: pa.Table, right: pa.Table) -> pa.Table:
        totals = (
            pa.concat_tables([left, right])
            .group_by("piece", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return _prune_misra_gries(
            totals["piece"], totals["count_sum"].to_numpy(), entries
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = empty_summary
        for texts in (batch.column(0) for batch in batches):
            for start, end in slice_bounds(texts, PIECE_SLICE_BYTES):
                pieces = split_into_pieces(texts[start:end])
                is_short = from_binary(pieces.distinct).lengths <= LONGEST_ENTRY_BYTES
                counts = np.bincount(pieces.texts.values) * is_short
                summary = merge(
                    summary, _prune_misra_gries(pieces.distinct, counts, entries)
                )
        yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    corpus = docs.select(F.make_valid_utf8(as_column(text_column)).alias("text"))
    summaries = map_batches(corpus, summarize_partition, "summary binary")
    merged = summaries.rdd.map(lambda row: pickle.loads(row.summary)).treeAggregate(
        empty_summary, merge, merge, depth=3
    )
    return merged["piece"].combine_chunks()


def _prune_misra_gries(pieces: pa.Array, counts: np.ndarray, entries: int) -> pa.Table:
    """Decrement all counts until at most ``entries`` remain positive, and drop the rest."""
    if len(counts) > entries:
        counts = counts - np.partition(counts, -entries - 1)[-entries - 1]
    return pa.table({"piece": pieces, "count": counts}).filter(counts > 0)
