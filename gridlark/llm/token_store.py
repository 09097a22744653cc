"""A compressed token id store that supports parallel decoding.

A store is a directory with two Parquet tables. ``frequencies`` is the frequency table shared by all
blocks. ``documents`` has one row per document, sorted by ascending id across its files: the id,
``start`` (the number of preceding tokens), ``n_tokens`` and its ``blocks``. A block holds up to
``BLOCK_TOKENS`` token ids in these fields:

* ``n_tokens``, the token count;
* ``checkpoint``, the state of each rANS lane, as little-endian 64-bit integers;
* ``words``, the lanes' interleaved output, as little-endian 32-bit integers;
* ``checksum``, the CRC-32 of the ids as little-endian 32-bit integers.

Parquet is only the container format: it makes the files splittable, lets readers skip to an id or a
token offset, and uses Spark's commit protocol, so a lost executor leaves no partial file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.functions.columns import as_column
from gridlark.llm.piece_cache import PieceCache
from gridlark.llm.pieces import PIECE_SLICE_BYTES, PieceTokenizer
from gridlark.llm.prefix_sums import PrefixSums
from gridlark.llm.ragged import (
    Ragged,
    from_binary,
    from_matrix,
    lengths_to_offsets,
    consecutive_ranges,
)
from gridlark.llm.rans import LANES, CorruptBlock, RansCoder, normalize_frequencies
from gridlark.llm.tasks import (
    sliced_arrow_udf,
    map_batches,
    broadcast_resource,
    to_struct_array,
    slice_bounds,
)
from gridlark.sources.records import from_records
from gridlark.sources.scratch import materialize, scratch_scope

BLOCK_TOKENS = 2048

_BLOCKS_TYPE = (
    "array<struct<n_tokens int, checkpoint binary, words binary, checksum bigint>>"
)
# Coding more blocks at once lets each NumPy operation vectorize over more data.
_CODING_BYTES = 3 * 2**20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each full text with a ``tokenizers`` tokenizer and write the ids with :func:`store_token_ids`.

    The only token added is ``end_id``, appended to every text. A null or empty text has no other ids.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    suffix_ids = [] if end_id is None else [end_id]
    id_type = (
        "<u2"
        if max([PieceTokenizer(tokenizer_json).highest_id, *suffix_ids]) < 2**16
        else "<u4"
    )
    get_encoder = broadcast_resource(
        docs.sparkSession, partial(_TextEncoder, tokenizer_json, id_type)
    )
    encode_udf = sliced_arrow_udf(
        lambda texts: get_encoder().encode(texts), "binary", PIECE_SLICE_BYTES
    )
    ids = F.concat(
        encode_udf(F.make_valid_utf8(as_column(text_column))),
        F.lit(np.array(suffix_ids, id_type).tobytes()),
    )
    store_token_ids(
        docs.select(as_column(id_column), ids.alias("token_ids")),
        folder,
        id_type,
        id_column,
    )


def store_token_ids(
    tokens: DataFrame,
    folder: str,
    id_type: str = "<u4",
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write documents' token ids, packed as the NumPy dtype ``id_type``, to a new store.

    Blocks are encoded before the sort, so only compressed bytes are shuffled. Other columns are
    dropped, and null token ids are stored as an empty sequence. Documents with a null id sort first.
    Documents with duplicate ids are all kept, ordered deterministically by a hash of their tokens.
    Empty input produces a store that reads back empty.
    """
    ids = F.coalesce(as_column(ids_column), F.lit(b""))
    token_count = F.floor(F.length(ids) / np.dtype(id_type).itemsize)
    with scratch_scope():
        projected_df = tokens.select(
            as_column(id_column), ids, token_count, F.xxhash64(ids)
        )
        staged_df = materialize(projected_df.toDF("id", "ids", "n_tokens", "ids_hash"))
        counts_df = map_batches(
            staged_df.select("ids"),
            partial(_count_token_ids, id_type),
            "token bigint, count bigint",
        )
        frequencies = normalize_frequencies(
            dict(counts_df.groupBy("token").sum("count").collect())
        )
        frequencies_df = from_records(
            tokens.sparkSession, frequencies.items(), "token bigint, frequency int"
        )
        frequencies_df.coalesce(1).write.parquet(f"{folder}/frequencies")

        get_coder = broadcast_resource(
            tokens.sparkSession, partial(RansCoder, frequencies)
        )
        encode_udf = sliced_arrow_udf(
            lambda rows: _encode_blocks(
                from_binary(rows, id_type), get_coder(), block_tokens
            ),
            _BLOCKS_TYPE,
            _CODING_BYTES,
        )
        prefix_sums = PrefixSums.of(
            staged_df, [F.col("id")], {"start": F.col("n_tokens")}
        )
        encoded_df = prefix_sums.add_to(
            staged_df.withColumn("blocks", encode_udf(F.col("ids"))).drop("ids"),
            [F.col("ids_hash")],
        )
        documents_df = encoded_df.select(
            F.col("id").alias(id_column), "start", "n_tokens", "blocks"
        )
        documents_df.write.parquet(f"{folder}/documents", compression="none")


def read_token_store(
    spark: SparkSession, folder: str, where: str = "true"
) -> DataFrame:
    """Read each stored document's id, ``start``, ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers).

    ``where`` is a SQL predicate on the first three columns; only matching documents are decoded. A
    block that fails its checksum raises :class:`~gridlark.llm.rans.CorruptBlock`.
    """
    frequencies = dict(spark.read.parquet(f"{folder}/frequencies").collect())
    get_coder = broadcast_resource(spark, partial(RansCoder, frequencies))
    decode_udf = sliced_arrow_udf(
        lambda blocks: _decode_blocks(blocks, get_coder()), "binary", _CODING_BYTES
    )
    documents_df = spark.read.parquet(f"{folder}/documents").where(where)
    return documents_df.withColumn("token_ids", decode_udf(F.col("blocks"))).drop(
        "blocks"
    )


class _TextEncoder:
    def __init__(self, tokenizer_json: str, id_type: str) -> None:
        self._tokenizer = PieceTokenizer(tokenizer_json)
        self._id_type = id_type
        self._known = PieceCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = self._tokenizer.cut(texts)
        return pieces.assemble(self._known.get(pieces.distinct, self._encode_pieces))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        ids, offsets = self._tokenizer.encode(pieces)
        return Ragged(ids.astype(self._id_type), offsets).to_binary()


def _count_token_ids(
    id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for packed_ids in (batch.column(0) for batch in batches):
        for start, end in slice_bounds(packed_ids, _CODING_BYTES):
            counts = np.bincount(
                from_binary(packed_ids[start:end], id_type).values,
                minlength=len(totals),
            )
            counts[: len(totals)] += totals
            totals = counts
    yield pa.record_batch(
        {"token": np.flatnonzero(totals), "count": totals[totals > 0]}
    )


def _compute_checksums(blocks: Ragged) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, blocks.rows()), np.int64)


def _encode_blocks(documents: Ragged, coder: RansCoder, block_tokens: int) -> pa.Array:
    block_indices = consecutive_ranges(
        np.zeros_like(documents.lengths), -(-documents.lengths // block_tokens)
    )
    block_starts = (
        documents.offsets[block_indices.owners] + block_indices.values * block_tokens
    )
    blocks = Ragged(
        documents.values.astype("<u4"), np.append(block_starts, len(documents.values))
    )
    checkpoints, words = coder.encode(blocks)
    records = to_struct_array(
        n_tokens=blocks.lengths,
        checkpoint=from_matrix(checkpoints).to_binary(),
        words=words.to_binary(),
        checksum=_compute_checksums(blocks),
    )
    return pa.ListArray.from_arrays(
        pa.array(block_indices.offsets, pa.int32()), records
    )


def _decode_blocks(documents: pa.Array, coder: RansCoder) -> pa.Array:
    lengths, checkpoints, words, checksums = documents.flatten().flatten()
    states = from_binary(checkpoints, "<i8").values.reshape(-1, LANES)
    blocks = coder.decode(
        lengths.to_numpy().astype(np.int64), states, from_binary(words, "<u4")
    )
    if (_compute_checksums(blocks) != checksums.to_numpy()).any():
        raise CorruptBlock("a block's ids do not match its checksum")
    return blocks.joined(
        lengths_to_offsets(pc.list_value_length(documents).to_numpy())
    ).to_binary()
