"""Tests that compare MinHash, SpotSigs and connected components with brute-force references."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from gridlark.llm import queries, sql
from gridlark.llm.linkage import find_similar_groups
from gridlark.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from gridlark.llm.spot_signatures import (
    SpotSigs,
    find_duplicate_groups,
    signatures_to_hex,
    jaccard_similarity,
    with_signatures,
)
from gridlark.llm.stars import star_components
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)


def compute_feature_sets(scheme, texts):
    return [
        set(row.tolist()) for row in scheme.sets(pa.array(texts, pa.string())).rows()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicate_corpus():
    """Generate a large near-threshold group, a long edit chain, a shared passage, borderline pairs and edge cases."""
    rng = random.Random(1)
    original = generate_prose(110, 1)
    chain = [generate_prose(80, 2)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    near_duplicates = [
        apply_random_edits(original, rng.randrange(6), rng) for _ in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_prose(60, 3)} {generate_prose(rng.randrange(4, 30), 100 + i)}"
        for i in range(60)
    ]
    words_a = generate_words(103, 4)
    words_b = generate_words(103, 5)
    borderline = [
        " ".join(words) for words in (words_a, words_a[:83], words_b, words_b[:82])
    ]
    texts = [
        *near_duplicates,
        *chain,
        *shared_prefix_texts,
        *borderline,
        original.upper(),
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        LONG_TEXTS[0][:-900],
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a b a b a b",
        "x" * 40 + " " + "x" * 39 + "y",
        generate_prose(500, 1),
    ]
    assert [*map(len, compute_feature_sets(MinHash(width), texts))] == [
        len(brute_force.shingles(text, width)) for text in texts
    ]


def test_minhash_agreement_estimates_jaccard_similarity():
    word_lists = [generate_words(1000, seed) for seed in range(200)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:904], words[100:])
    ]
    sketches = MinHash().sketches(MinHash().sets(pa.array(texts)))
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == approx(
        800 / 996, abs=0.008
    ) and agreement.std() == approx(0.0314, rel=0.2)


def test_rejects_too_few_bands_for_threshold():
    with pytest.raises(ValueError, match="more bands"):
        MinHash(threshold=0.3)


@pytest.mark.usefixtures("nothing_broadcast")
def test_tiled_buckets_match_brute_force_groups(documents):
    texts = generate_near_duplicate_corpus()
    expected = brute_force.similar_groups(
        {i: brute_force.shingles(text, 4) for i, text in enumerate(texts)}
    )
    assert_rows_equal(
        find_similar_groups(
            documents(texts), MinHash(4), home_documents=7, tile_documents=11
        ),
        expected,
    )


def test_deduplication_keeps_one_unmodified_document_per_group(table):
    text = generate_prose(100, 1)
    rows = [
        (4, text),
        (4, text),
        (9, text + " more"),
        (None, text),
        (7, None),
        (8, None),
        (6, text.upper()),
    ]
    docs = with_conflicting_columns(table(rows, "doc_id int, text string"))
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(4,), (4,), (None,), (7,), (8,)]
    )
    assert_extra_columns_preserved(deduplicated_df, docs)


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_minhash_query_matches_reference_sql(spark, small_dir):
    result = queries.near_duplicate_components(spark, small_dir).toArrow()
    assert_tables_equal(result, run_sql(small_dir, sql.NEAR_DUPLICATE_COMPONENTS))


def test_star_components_handle_chains_hubs_and_loops(table):
    path = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 500) for leaf in range(200, 260)),
        (900, 900),
        (701, 700),
        (700, 701),
    ]
    components = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = star_components(table([*edges, (None, 3)], "a bigint, b bigint"))
    assert_rows_equal(
        result, [(node, root) for node, root in components.items() if node != root]
    )


def spot_signatures(text, scheme):
    words = text.lower().split()
    skipped_words = {*scheme.anchors, *scheme.stop_words}
    anchor_positions = {
        i for i, word in enumerate(words) if word in scheme.anchors
    } or set(range(len(words)))
    following_words = {
        i: [word for word in words[i + 1 :] if word not in skipped_words]
        for i in anchor_positions | {0}
    }
    step = scheme.spot_distance
    return {
        (words[i], *rest[step - 1 :: step][: scheme.chain_length])
        for i, rest in following_words.items()
    }


@pytest.mark.parametrize(
    "scheme", [SpotSigs(), SpotSigs(spot_distance=1, chain_length=2)]
)
def test_signatures_are_chains_of_content_words_after_anchors(scheme):
    texts = [
        generate_prose(300, 1),
        apply_random_edits(generate_prose(300, 1), 20, random.Random(3)),
        "no anchors around here",
        "the the of",
    ]
    actual = compute_feature_sets(scheme, texts)
    expected = [spot_signatures(text, scheme) for text in texts]
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_signatures_ignore_case_punctuation_and_boilerplate():
    article = generate_prose(300, 1)
    page = f"Home | News | Contact {' '.join(generate_words(200, 8, 'qxzj'))}\n{article.upper().replace(' ', ', ')}"
    article_sigs, page_sigs = compute_feature_sets(SpotSigs(), [article, page])
    assert len(article_sigs ^ page_sigs) <= 2 < len(article_sigs)


@pytest.mark.parametrize("count", [20, 120, 2000])
def test_english_notice_does_not_mask_body_in_unsupported_language(count):
    # The notice and the Cyrillic words are synthetic test data.
    notice = "This text is under the garden licence\n"
    body, unrelated = (
        " ".join(generate_words(count, seed, "абвгдежзиклмнопрст")) for seed in (1, 2)
    )
    body_sigs, prefixed_sigs, unrelated_sigs = compute_feature_sets(
        SpotSigs(), [body, notice + body, notice + unrelated]
    )
    assert (
        len(body_sigs & prefixed_sigs) / len(body_sigs | prefixed_sigs)
        >= SpotSigs.threshold
    )
    assert (
        len(prefixed_sigs & unrelated_sigs) / len(prefixed_sigs | unrelated_sigs) < 0.1
    )


def test_long_passage_without_anchors_keeps_signatures_when_appended_to_longer_prose():
    passage = " ".join(generate_words(400, 1, "абвгдежзиклмнопрст"))
    passage_sigs, combined_sigs = compute_feature_sets(
        SpotSigs(), [passage, f"{generate_prose(1000, 1)}\n{passage}"]
    )
    assert passage_sigs <= combined_sigs


def test_every_row_gets_a_fingerprint(documents):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    docs = with_conflicting_columns(documents(texts))
    signatures_df = with_signatures(docs)
    fingerprints = [
        row[0]
        for row in signatures_df.orderBy("doc_id")
        .select(signatures_to_hex(F.col("signatures")))
        .collect()
    ]
    assert fingerprints == [
        "".join(
            f"{value:016x}"
            for value in sorted(compute_feature_sets(SpotSigs(), [text])[0])
        )
        for text in texts
    ]
    assert fingerprints[:4] == [""] * 4 and fingerprints[5] == fingerprints[6] != ""
    assert_extra_columns_preserved(signatures_df, docs)
    assert with_signatures(documents([])).collect() == []


def test_jaccard_similarity_is_null_below_threshold(table):
    set_pairs = [
        ([1, 2, 3], [2, 3, 4]),
        ([1], [1, 2, 3]),
        ([], []),
        ([], [1]),
        ([1, 2], [2, 3]),
    ]
    pairs_df = table(set_pairs, "a array<bigint>, b array<bigint>")
    result = pairs_df.select(
        jaccard_similarity(F.col("a"), F.col("b")),
        jaccard_similarity(F.col("a"), F.col("b"), at_least=0.5),
    )
    assert result.collect() == [
        (0.5, 0.5),
        (1 / 3, None),
        (1.0, 1.0),
        (0.0, None),
        (1 / 3, None),
    ]


def test_pruned_signature_search_matches_brute_force_groups(documents):
    texts = generate_near_duplicate_corpus()
    expected = brute_force.similar_groups(
        dict(enumerate(compute_feature_sets(SpotSigs(), texts)))
    )
    assert_rows_equal(find_duplicate_groups(documents(texts)), expected)


def test_spot_signature_query_matches_brute_force(spark, small_dir, corpus):
    feature_sets = dict(
        zip(
            (row["doc_id"] for row in corpus),
            compute_feature_sets(SpotSigs(), [row["text"] for row in corpus]),
        )
    )
    assert_rows_equal(
        queries.spot_signature_components(spark, small_dir),
        brute_force.similar_groups(feature_sets),
    )
