"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

import json
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlark.llm import queries
from gridlark.llm.byte_bpe import (
    BytePairCodec,
    decode_ids,
    encode_texts,
    byte_pair_merge,
)
from gridlark.llm.hashing import hash_strings
from gridlark.llm.perfect_hash import MISSING, PerfectHashTable
from gridlark.llm.piece_cache import PieceCache
from gridlark.llm.pieces import PieceTokenizer
from gridlark.llm.queries import BYTE_RANKS, BYTE_TOKENIZER, WORD_TOKENIZER
from gridlark.llm.token_counts import find_frequent_pre_tokens, with_token_counts
from gridlark.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import encode_with_reference_tokenizer, pack_ids
from tests.llm.samples import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_words,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r.,'|<_1aséΣ你  ́\u0085",
    "  ",
    "\n\n",
    "'ll",
    "'S",
    "The",
    "×",
    "Я",
    "<|endoftext|>",
]
text_batches = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=20,
)
thorough_settings = settings(max_examples=200, deadline=None, derandomize=True)


@pytest.fixture(scope="module", params=[BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def codec(request):
    return request.param, BytePairCodec(
        read_ranks(resolve_tokenizer_path(request.param))
    )


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def piece_tokenizer(request):
    return request.param, PieceTokenizer(
        Path(resolve_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = pa.array(
        ["\0" * (i % 50) + str(i // 50 or "") for i in range(size)], pa.string()
    )
    table = PerfectHashTable(keys, np.arange(size) * 3)
    assert sorted(table.slots(hash_strings(keys))) == list(range(size))
    assert list(table.get(keys)) == list(range(0, 3 * size, 3))
    assert set(table.get(pa.array(generate_words(5000, 1)))) == {MISSING}


def test_equal_ranks_merge_left_to_right():
    assert byte_pair_merge(
        b"aaaaab", {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aaaa": 4}
    ) == [4, 3]


@pytest.mark.parametrize(("entries", "forgets"), [(1024, False), (64, True)])
def test_cache_recomputes_pieces_only_after_eviction(entries, forgets):
    compute_counts = Counter()
    words = generate_words(1000, 2)

    def reverse(pieces):
        compute_counts.update(pieces.to_pylist())
        return pa.array(
            [piece[::-1] for piece in pieces.to_pylist()], pa.large_binary()
        )

    cache = PieceCache(entries)
    for start in [*range(0, 1000, 10), 0]:
        pieces = ["", *words[start : start + 30] * 2]
        assert cache.get(pa.array(pieces), reverse).to_pylist() == [
            piece[::-1].encode() for piece in pieces
        ]
    assert (max(compute_counts.values()) > 1) == forgets


@thorough_settings
@given(text_batches)
def test_codec_matches_reference_and_round_trips(codec, texts):
    name, bpe_codec = codec
    ids = bpe_codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        pack_ids(encode_with_reference_tokenizer(name, text)) for text in texts
    ]
    assert bpe_codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@thorough_settings
@given(text_batches)
def test_piecewise_tokenization_matches_full_text_tokenization(piece_tokenizer, texts):
    name, tokenizer = piece_tokenizer
    pieces = tokenizer.cut(pa.array(texts))
    ids = pieces.assemble(tokenizer.encode(pieces.distinct).to_binary())
    assert tokenizer.cuts_texts and ids.to_pylist() == [
        pack_ids(encode_with_reference_tokenizer(name, text)) for text in texts
    ]


def test_context_dependent_tokenizer_does_not_split_texts():
    definition = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    pieces = PieceTokenizer(json.dumps(definition)).cut(pa.array(["One, two.", None]))
    assert pieces.distinct.to_pylist() == ["One, two.", ""]


def test_decode_rejects_unknown_token_id(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec[1].decode(pa.array([pack_ids([5, 10**6])]))


def test_edge_case_and_long_texts_round_trip(documents):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    path = resolve_tokenizer_path(BYTE_RANKS)
    docs = with_conflicting_columns(documents(texts))
    result = decode_ids(encode_texts(docs, path), path)
    expected = [
        (
            pack_ids(ids := encode_with_reference_tokenizer(BYTE_RANKS, text)),
            len(ids),
            (text or "").encode(),
        )
        for text in texts
    ]
    assert_rows_equal(result.select("token_ids", "n_tokens", "decoded"), expected)
    assert_extra_columns_preserved(result, docs)
    assert encode_texts(documents([]), path).collect() == []


@pytest.mark.parametrize(
    "frequent", [None, pa.array([], pa.string()), pa.array([" the", " the", "unused"])]
)
def test_token_counts_are_independent_of_frequent_pre_tokens(documents, frequent):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS[frequent is not None :]]
    docs = with_conflicting_columns(documents(texts))
    result = with_token_counts(docs, resolve_tokenizer_path(BYTE_TOKENIZER), frequent)
    expected = [
        (doc_id, len(encode_with_reference_tokenizer(BYTE_TOKENIZER, text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result.select("doc_id", "n_tokens"), expected)
    assert_extra_columns_preserved(result, docs)


def test_token_counts_handle_empty_input(documents):
    assert (
        with_token_counts(
            documents([]), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_finds_heavy_hitters_regardless_of_distribution(documents):
    texts = [
        " ".join(generate_words(300, seed)) + " often" * 100 for seed in range(5)
    ] + ["x" + " burst" * 500]
    heavy_hitters = find_frequent_pre_tokens(documents(texts), entries=8).to_pylist()
    assert {" often", " burst"} <= set(heavy_hitters) and len(heavy_hitters) <= 8


def test_encoding_and_counting_evaluate_udf_once_without_shuffle(spark, small_dir):
    docs = queries.read_documents(spark, small_dir)
    for operator, name in (
        (encode_texts, BYTE_RANKS),
        (with_token_counts, BYTE_TOKENIZER),
    ):
        plan = get_physical_plan(
            operator(docs, resolve_tokenizer_path(name)).where("n_tokens > 10")
        )
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_queries_match_reference_tokenizers(spark, small_dir, corpus):
    digests, counts = [], []
    for row in corpus:
        ids = encode_with_reference_tokenizer(BYTE_RANKS, row["text"])
        text_bytes = row["text"].encode()
        digests.append(
            (
                row["doc_id"],
                len(ids),
                sha256(pack_ids(ids)).hexdigest(),
                sha256(text_bytes).hexdigest(),
            )
        )
        count = len(encode_with_reference_tokenizer(BYTE_TOKENIZER, row["text"]))
        counts.append((row["doc_id"], len(text_bytes), count, count > 1024))
    assert_rows_equal(queries.byte_pair_digests(spark, small_dir), digests)
    assert_rows_equal(queries.document_token_counts(spark, small_dir), counts)
