"""Round-trip tests for the rANS coder and the token store."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gridlark.llm import queries
from gridlark.llm.queries import WORD_TOKENIZER
from gridlark.llm.ragged import Ragged, lengths_to_offsets
from gridlark.llm.rans import TOTAL_FREQUENCY, RansCoder, normalize_frequencies
from gridlark.llm.token_store import (
    read_token_store,
    store_token_ids,
    write_token_store,
)
from gridlark.llm.vocabularies import resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.brute_force import encode_with_reference_tokenizer, pack_ids
from tests.llm.samples import LONG_TEXTS, EDGE_CASE_TEXTS, with_conflicting_columns


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 0, 1, 7, 70_000]), max_size=300),
        min_size=1,
        max_size=6,
    )
)
def test_blocks_decode_in_batch_and_independently(blocks):
    symbols = [symbol for block in blocks for symbol in block]
    coder = RansCoder(normalize_frequencies(Counter(symbols)))
    lengths = np.array([len(block) for block in blocks])
    checkpoints, words = coder.encode(
        Ragged(np.array(symbols, "<u4"), lengths_to_offsets(lengths))
    )
    assert [
        row.tolist() for row in coder.decode(lengths, checkpoints, words).rows()
    ] == blocks
    last_block_words = Ragged(words.rows()[-1], lengths_to_offsets(words.lengths[-1:]))
    assert (
        coder.decode(lengths[-1:], checkpoints[-1:], last_block_words).values.tolist()
        == blocks[-1]
    )


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.3, 400_000).clip(max=40_000).astype("<u4")
    counts = Counter(symbols.tolist())
    checkpoints, words = RansCoder(normalize_frequencies(counts)).encode(
        Ragged(symbols, np.arange(201) * 2000)
    )
    entropy_bytes = (
        -sum(count * np.log2(count / len(symbols)) for count in counts.values()) / 8
    )
    assert (
        entropy_bytes < words.values.nbytes + checkpoints.nbytes < 1.02 * entropy_bytes
    )


def test_rare_symbols_keep_nonzero_frequency():
    assert normalize_frequencies({3: 10**15, 9: 1}) == {3: TOTAL_FREQUENCY - 1, 9: 1}


def test_stores_edge_case_and_long_texts_in_doc_id_order(spark, documents, output):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    write_token_store(
        with_conflicting_columns(documents(texts)),
        output,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    ids_per_doc = [
        [*encode_with_reference_tokenizer(WORD_TOKENIZER, text), 1] for text in texts
    ]
    offsets = list(accumulate(map(len, ids_per_doc), initial=0))
    expected = [
        (doc_id, offsets[doc_id], len(ids), pack_ids(ids))
        for doc_id, ids in enumerate(ids_per_doc)
    ]
    assert_rows_equal(read_token_store(spark, output), expected)
    assert read_token_store(spark, output, "doc_id = 7").collect() == [expected[7]]
    files = sorted(Path(output, "documents").glob("*.parquet"))
    assert len(files) > 1
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(len(texts)))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(2, [5, 5]), (None, [5]), (2, [5, 5]), (1, None)],
            [(None, 0, [5]), (1, 1, []), (2, 1, [5, 5]), (2, 3, [5, 5])],
        ),
    ],
)
def test_store_handles_nulls_duplicates_and_empty_input(
    spark, table, output, rows, expected
):
    store_token_ids(
        table(
            [(key, ids and pack_ids(ids)) for key, ids in rows],
            "doc_id int, token_ids binary",
        ),
        output,
    )
    assert_rows_equal(
        read_token_store(spark, output),
        [(key, offset, len(ids), pack_ids(ids)) for key, offset, ids in expected],
    )


def test_detects_corrupt_blocks(spark, table, output):
    store_token_ids(
        table([(1, pack_ids(list(range(500))))], "doc_id int, token_ids binary"),
        output,
        block_tokens=64,
    )
    (file,) = Path(output, "documents").glob("*.parquet")
    file.with_name(f".{file.name}.crc").unlink()
    stored = pq.read_table(file)
    # Deliberately corrupt the store, first in a block's encoded words and then in its checksum.
    for field, corrupt in (
        ("words", lambda words: words[::-1]),
        ("checksum", lambda checksum: checksum ^ 1),
    ):
        (row,) = stored.to_pylist()
        row["blocks"][3][field] = corrupt(row["blocks"][3][field])
        pq.write_table(pa.Table.from_pylist([row], stored.schema), file)
        with pytest.raises(PythonException, match="CorruptBlock"):
            read_token_store(spark, output).collect()


def test_stored_token_digests_match_reference_tokenizer(spark, small_dir, corpus):
    ids_per_doc = [
        [*encode_with_reference_tokenizer(WORD_TOKENIZER, row["text"]), 1]
        for row in corpus
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(pack_ids(ids)))
        for row, offset, ids in zip(corpus, offsets, ids_per_doc)
    ]
    assert_rows_equal(queries.stored_token_digests(spark, small_dir), expected)
