"""Tests that compare pruned inner-product search with brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from gridlark.llm import inner_product_search, queries, sql
from gridlark.llm.inner_product_search import (
    rotate_block,
    search_block,
    top_inner_products,
)
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.samples import with_conflicting_columns


def generate_anisotropic_vectors(count):
    """Generate integer vectors with widely varying norms and variance concentrated in a few rotated directions."""
    rng = np.random.default_rng(1)
    rotated = (
        rng.normal(size=(count, 12))
        * 0.6 ** np.arange(12)
        @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    )
    return np.rint(200 * rng.lognormal(size=(count, 1)) * rotated).astype(np.int64)


def brute_force_top_k(vectors, query_ids, k):
    """Return (query ID, rank, neighbour ID, score) for each query's top ``k`` neighbours, excluding itself."""
    expected = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return expected


@pytest.mark.parametrize("element", ["bigint", "double"])
def test_blocked_search_matches_brute_force_with_ties(table, element):
    vectors = generate_anisotropic_vectors(1500)
    vectors[::3], vectors[50] = 20 * vectors[1], 0
    df = with_conflicting_columns(
        table(enumerate(vectors.tolist()), f"vec_id int, embedding array<{element}>")
    )
    result = top_inner_products(
        df.where("vec_id % 5 = 0"), df, 7, exclude_own_id=True, block_components=2400
    )
    assert_rows_equal(result, brute_force_top_k(vectors, range(0, len(vectors), 5), 7))


def test_low_norm_vectors_are_pruned_before_shuffle(table, monkeypatch):
    vectors = generate_anisotropic_vectors(6000) / 7
    tile_row_counts = []
    original_deal_into_tiles = inner_product_search.deal_into_tiles

    def tiling_spy(*args):
        sides = original_deal_into_tiles(*args)
        tile_row_counts.extend(
            tile["count"] for side in sides for tile in side.count().collect()
        )
        return sides

    monkeypatch.setattr(inner_product_search, "deal_into_tiles", tiling_spy)
    df = table(enumerate(vectors.tolist()), "vec_id int, embedding array<double>")
    result = top_inner_products(
        df.where("vec_id % 10 = 0"), df, 5, exclude_own_id=True, block_components=1200
    )
    assert_rows_equal(result, brute_force_top_k(vectors, range(0, len(vectors), 10), 5))
    unpruned_row_count = 600 * 60 + 6000 * 6
    assert sum(tile_row_counts) < 0.1 * unpruned_row_count


def test_lowest_norm_vectors_rank_first_when_all_scores_are_negative(table):
    vectors = np.array([[-5, -1], *([magnitude, 1] for magnitude in range(1, 400))])
    df = table(enumerate(vectors.tolist()), "vec_id int, embedding array<int>")
    result = top_inner_products(
        df.where("vec_id IN (0, 399)"), df, 3, exclude_own_id=True, block_components=20
    )
    assert_rows_equal(result, brute_force_top_k(vectors, [0, 399], 3))


def test_duplicates_of_query_id_do_not_displace_neighbours(table):
    vectors = [
        *[(0, [1000])] * 30,
        *((magnitude, [magnitude]) for magnitude in range(1, 200)),
    ]
    df = table(vectors, "vec_id int, embedding array<int>")
    result = top_inner_products(
        df.where("vec_id = 0"), df, 2, exclude_own_id=True, block_components=10
    )
    assert_rows_equal(result, [(0, 1, 199, 199_000), (0, 2, 198, 198_000)])


def test_most_pairs_are_pruned_before_scoring(monkeypatch):
    vectors = generate_anisotropic_vectors(20_000)
    scored_counts = []
    original_score_pairs = inner_product_search.score_pairs

    def scoring_spy(left, right):
        scored_counts.append(len(left))
        return original_score_pairs(left, right)

    monkeypatch.setattr(inner_product_search, "score_pairs", scoring_spy)
    block = pa.table({"id": range(20_000), "vector": vectors.tolist()})
    basis = np.linalg.svd(vectors.T @ vectors)[0]
    ((query_ids, neighbour_ids, _),) = search_block(
        rotate_block(block[:100], basis, 3), rotate_block(block, basis, 3), 1, False
    )
    assert (
        list(neighbour_ids) == list((vectors[query_ids] @ vectors.T).argmax(axis=1))
        and sum(scored_counts) < 0.002 * 100 * 20_000
    )


def test_invalid_vectors_are_ignored(table):
    vectors = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
    ]
    df = table(
        [*vectors, (7, [math.inf, 0.0]), (None, [9.0, 9.0])],
        "vec_id bigint, embedding array<float>",
    )
    result = top_inner_products(
        df.where("vec_id IN (1, 4, 6)"), df, exclude_own_id=True
    )
    assert_rows_equal(result, [(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0)])
    assert (
        top_inner_products(df, df.limit(0)).collect()
        == top_inner_products(df.limit(0), df).collect()
        == []
    )


def test_integer_score_overflow_raises():
    block = rotate_block(pa.table({"id": [1], "vector": [[2**40]]}), np.eye(1), 1)
    with pytest.raises(OverflowError):
        list(search_block(block, block, 1, False))


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.top_inner_product_neighbours(spark, small_dir).toArrow()
    assert_tables_equal(result, run_sql(small_dir, sql.TOP_INNER_PRODUCT_NEIGHBOURS))
