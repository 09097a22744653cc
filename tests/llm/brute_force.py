"""Brute-force reference implementations for testing the corpus operators."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import combinations

import tiktoken
from tokenizers import Tokenizer

from gridlark.llm.byte_bpe import SPLIT_PATTERN
from gridlark.llm.vocabularies import read_ranks, resolve_tokenizer_path


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles, lowercasing ASCII letters only."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def similar_groups(feature_sets: Mapping[int, set]) -> list[tuple[int, int, int, bool]]:
    """Return (ID, set size, component, keep flag) per document, linking all pairs with Jaccard similarity >= 0.8."""
    non_empty = [
        (doc_id, features) for doc_id, features in feature_sets.items() if features
    ]
    pairs = combinations(non_empty, 2)
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in pairs
        if 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
    ]
    components = connected_components(feature_sets, edges)
    return [
        (
            doc_id,
            len(feature_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in feature_sets
    ]


def pack_ids(ids: list[int]) -> bytes:
    """Pack IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _load_reference_tokenizer(name: str):
    path = resolve_tokenizer_path(name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}
    )
    return encoding.encode_ordinary


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    """Encode the full text to token IDs with the tokenizer file's native library."""
    return _load_reference_tokenizer(name)(text or "")
