"""Byte-level BPE encoding and decoding using a merge ranks file.

Token ids are stored as one binary value per document, packed as little-endian unsigned 32-bit
integers, which a training data loader can read with ``numpy.frombuffer(value, "<u4")``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlark.functions.columns import as_column
from gridlark.llm.perfect_hash import MISSING, PerfectHashTable
from gridlark.llm.piece_cache import PieceCache
from gridlark.llm.pieces import PLAIN_WORD, split_into_pieces
from gridlark.llm.ragged import (
    to_string_list,
    from_binary,
    from_lists,
    from_matrix,
    merge_by_mask,
)
from gridlark.llm.tasks import (
    sliced_arrow_udf,
    broadcast_resource,
    to_struct_array,
    with_struct_fields,
)
from gridlark.llm.vocabularies import read_ranks

# Pre-tokens: English contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    decode_again: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, including duplicates, without a shuffle.

    Null and empty texts produce no ids. There are no special tokens, and long texts and words are
    never truncated. With ``decode_again``, the same pass adds the ``decoded`` bytes for round-trip
    validation. Existing columns with these names are overwritten and all others are preserved.
    Empty input produces empty output.
    """
    get_codec = _broadcast_codec(docs, ranks_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        audit_fields = {"decoded": get_codec().decode(ids)} if decode_again else {}
        return to_struct_array(
            token_ids=ids, n_tokens=from_binary(ids, "<u4").lengths, **audit_fields
        )

    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded binary" if decode_again else ""
    )
    return with_struct_fields(
        docs,
        sliced_arrow_udf(encode_batch, schema)(
            F.make_valid_utf8(as_column(text_column))
        ),
    )


def decode_ids(
    df: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. Null decodes to empty bytes; unknown ids raise an error."""
    get_codec = _broadcast_codec(df, ranks_path)
    return df.withColumn(
        "decoded",
        sliced_arrow_udf(lambda ids: get_codec().decode(ids), "binary")(
            as_column(ids_column)
        ),
    )


def _broadcast_codec(df: DataFrame, ranks_path: str) -> Callable[[], BytePairCodec]:
    ranks = read_ranks(ranks_path)
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{ranks_path} does not rank every single byte")
    return broadcast_resource(df.sparkSession, lambda: BytePairCodec(ranks))


class BytePairCodec:
    """BPE codec that looks up in-vocabulary pre-tokens in a perfect hash table and runs merges on the rest."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._whole_tokens = PerfectHashTable(
            pa.array(ranks.keys()), np.fromiter(ranks.values(), int)
        )
        self._merged = PieceCache()
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into packed token ids."""
        pieces = split_into_pieces(texts)
        matches = self._pre_tokens(pieces.distinct)
        pre_tokens = matches.flatten()
        ranks = self._whole_tokens.get(pre_tokens)
        is_miss = ranks == MISSING
        hit_ids = from_matrix(ranks[~is_miss, None].astype("<u4")).to_binary()
        ids = merge_by_mask(
            is_miss, self._merged.get(pre_tokens.filter(is_miss), self._merge), hit_ids
        )
        return pieces.assemble(
            from_binary(ids).joined(matches.offsets.to_numpy()).to_binary()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids into bytes."""
        ids = from_binary(packed_ids, "<u4")
        if (
            ids.values.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids.values)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        return from_binary(tokens).joined(ids.offsets).to_binary()

    def _pre_tokens(self, pieces: pa.Array) -> pa.Array:
        """Split each piece into pre-tokens. Plain words are always a single pre-token and skip the split regex."""
        is_word = np.asarray(pc.match_substring_regex(pieces, PLAIN_WORD))
        words = pa.LargeListArray.from_arrays(
            np.arange(is_word.sum() + 1), pieces.filter(is_word)
        )
        return merge_by_mask(
            is_word,
            words,
            pa.array(
                map(self._split, to_string_list(pieces.filter(~is_word))), words.type
            ),
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        return from_lists(
            byte_pair_merge(text.encode(), self._ranks)
            for text in to_string_list(pre_tokens)
        ).to_binary()


def byte_pair_merge(data: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the token ids.

    Tokens are kept in a doubly linked list and candidate pairs in a min-heap, so even a
    million-byte word takes O(n log n) time. Pairs invalidated by a merge are skipped when popped.
    """
    size, get_rank = len(data), ranks.get
    # Indexed by token start offset. Removed tokens point to the final sentinel, which matches no pair's end.
    next_start = [*range(1, size + 1), -1]
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(data[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if end < size and (rank := get_rank(data[start : next_start[end]])) is not None:
            heappush(heap, (rank, start, next_start[end]))
        if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[data[start : next_start[start]]])
        start = next_start[start]
    return ids
