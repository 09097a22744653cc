"""Exact maximum inner product search (based on Li et al., "FEXIPRO", 2017).

Vectors are scanned in descending norm order, and a query terminates early once the product of the
norms falls below its k-th best score. Before that, most pairs are pruned cheaply: after rotation onto
the collection's singular vectors, most of an inner product lies in the leading coordinates, and the
Cauchy-Schwarz inequality bounds the rest. Only pairs that pass both bounds are scored.

Norm-based pruning also applies across the cluster. Vectors are bucketed into bands by norm: the
lower half, the next quarter, and so on. Each query is first scored against one block of the top band
to get a score threshold, and is then shuffled only to the bands whose norms can reach that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridlark.functions.columns import as_column, constant_array
from gridlark.functions.numeric import is_finite
from gridlark.llm.tasks import sliced_arrow_udf, broadcast_resource
from gridlark.operators.matrices import reduce_rows
from gridlark.sources.scratch import materialize

BLOCK_COMPONENTS = 2**20
HEAD_ENERGY = 0.8

_TOP_NORM_FRACTIONS = [2.0**-exponent for exponent in range(1, 13)]
_STEP_COMPONENTS = 2**21
_STEP_VECTORS = 512
# Bounds are relaxed by this fraction of the product of the norms, far more than any rounding error.
_ROUNDING_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_own_id: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` vectors (all, if fewer) as ``query_id``, ``rank``, id and ``score``.

    Both inputs are split into blocks of about ``block_components`` values, and each task searches one
    vector block for one query block, so neither input has to fit in memory. One block is broadcast,
    and vectors whose norm is too small for every query are not shuffled. Ties go to the lower id.
    Integer vectors get exact integer scores; an error is raised if these could overflow 64 bits.

    Rows with a null id, a null vector or a null or non-finite component are ignored.
    Vectors with fewer dimensions are zero-padded. Duplicate vectors are separate candidates. Query ids
    should be unique: rows with the same id are deduplicated if equal, and otherwise share one ranking.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = (queries, vectors)
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "bigint" if is_integral else "double"
    queries, vectors = (
        _filter_valid_vectors(df, id_column, vector_column, element_type)
        for df in inputs
    )
    quantiles = F.percentile_approx(
        _length(), [1 - fraction for fraction in _TOP_NORM_FRACTIONS]
    )
    count, width, norms = vectors.agg(
        F.count("*"), F.max(F.size("vector")), quantiles
    ).first()
    width = max(width or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    block_rows = max(1, block_components // width)
    # Keep halving the top band until it fits in one block.
    cutoffs = sorted(
        {
            cutoff
            for cutoff, fraction in zip(norms or [], _TOP_NORM_FRACTIONS)
            if 2 * fraction * count > block_rows
        }
    )

    padded = F.concat(
        "vector", F.array_repeat(F.lit(0).cast(element_type), width - F.size("vector"))
    )
    queries = queries.withColumn("vector", padded).distinct()
    vectors = vectors.withColumns(
        {
            "vector": padded,
            "band": _count_matching_cutoffs(
                cutoffs, lambda cutoff, norm: cutoff > norm
            ),
        }
    )
    basis, head = _compute_principal_axes(vectors.select("vector"), width)
    rotate = partial(rotate_block, basis=basis, head=head)

    # Deduplicate by id, so that excluding a query's own id removes at most one vector.
    top_band_sample = dict(
        vectors.where("band = 0").select("id", "vector").take(block_rows)
    )
    queries = queries.withColumn(
        "to_beat",
        _score_lower_bound(queries, top_band_sample, k + exclude_own_id, rotate),
    )
    last_band = _count_matching_cutoffs(
        cutoffs, lambda cutoff, norm: cutoff * norm >= F.col("to_beat")
    )
    queries = materialize(queries.withColumn("band", last_band))

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        results = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty(0, np.int64 if is_integral else float),
            )
        ]
        if len(query_table) and len(vector_table):
            results += search_block(
                rotate(query_table), rotate(vector_table), k, exclude_own_id
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "id", "score"],
        )

    grouped_queries, grouped_vectors = deal_into_tiles(
        queries, vectors, len(cutoffs) + 1, block_rows
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        grouped_queries.cogroup(grouped_vectors)
        .applyInArrow(search_tile, f"query_id bigint, id bigint, score {element_type}")
        .select("query_id", rank.alias("rank"), F.col("id").alias(id_column), "score")
        .where(F.col("rank") <= k)
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    rows = rows.select(
        as_column(id_column).cast("bigint"),
        as_column(vector_column).cast(f"array<{element_type}>"),
    )
    all_finite = F.forall("vector", lambda value: value.isNotNull() & is_finite(value))
    return rows.toDF("id", "vector").where(F.col("id").isNotNull() & all_finite)


def _length() -> Column:
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _count_matching_cutoffs(
    cutoffs: Sequence[float], predicate: Callable[[Column, Column], Column]
) -> Column:
    """Count the cutoffs that satisfy ``predicate(cutoff, norm)``, computing the vector's norm only once."""
    cutoff_array = constant_array(cutoffs, "double")
    return F.transform(
        F.array(_length()),
        lambda norm: F.size(
            F.filter(cutoff_array, lambda cutoff: predicate(cutoff, norm))
        ),
    )[0]


def _score_lower_bound(
    queries: DataFrame,
    vectors: dict[int, list],
    rank: int,
    rotate: Callable[[pa.Table], RotatedBlock],
) -> Column:
    """Return a bound just below each query's ``rank``-th best score within one block of vectors."""
    if len(vectors) < rank:
        return F.lit(-math.inf)
    block = rotate(pa.table({"id": list(vectors), "vector": list(vectors.values())}))
    get_block = broadcast_resource(queries.sparkSession, lambda: block)

    def compute_kth_scores(query_vectors: pa.Array) -> pa.Array:
        query_block = rotate(
            pa.table({"id": np.arange(len(query_vectors)), "vector": query_vectors})
        )
        min_scores = np.full(len(query_vectors), np.inf)
        for query_indices, _, scores in search_block(
            query_block, get_block(), rank, exclude_own_id=False
        ):
            np.minimum.at(min_scores, query_indices, scores)
        return pa.array(min_scores)

    return sliced_arrow_udf(compute_kth_scores, "double")(
        F.col("vector")
    ) - _length() * float(_ROUNDING_TOLERANCE * block.lengths[0])


def deal_into_tiles(
    queries: DataFrame, vectors: DataFrame, num_bands: int, block_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Group both inputs by block pair, so each query is cogrouped with the vectors of every ``band`` up to its own."""
    band = F.col("band")

    def compute_block_offsets(df: DataFrame) -> Column:
        band_sizes = dict(df.groupBy("band").count().collect())
        block_counts = (
            math.ceil(band_sizes.get(band_index, 0) / block_rows)
            for band_index in range(num_bands)
        )
        return constant_array(accumulate(block_counts, initial=0), "int")

    def group_by_tile(
        df: DataFrame,
        block_column: str,
        offsets: Column,
        paired_column: str,
        start: Column,
        end: Column,
    ) -> GroupedData:
        block = offsets[band] + F.pmod(
            F.hash("id", "vector"), offsets[band + 1] - offsets[band]
        )
        paired_block = F.explode(F.when(start < end, F.sequence(start, end - 1)))
        return (
            df.withColumn(block_column, block)
            .withColumn(paired_column, paired_block)
            .drop("band")
            .groupBy("query_block", "vector_block")
        )

    query_offsets = compute_block_offsets(queries)
    vector_offsets = compute_block_offsets(vectors)
    return (
        group_by_tile(
            queries,
            "query_block",
            query_offsets,
            "vector_block",
            F.lit(0),
            vector_offsets[band + 1],
        ),
        group_by_tile(
            vectors,
            "vector_block",
            vector_offsets,
            "query_block",
            query_offsets[band],
            query_offsets[num_bands],
        ),
    )


def _compute_principal_axes(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors and how many are needed to capture ``HEAD_ENERGY`` of the squared norm."""

    def compute_gram_matrix(blocks: Iterator[np.ndarray]) -> np.ndarray:
        return sum(block.T.astype(float) @ block.astype(float) for block in blocks)

    gram = reduce_rows(vectors, compute_gram_matrix, np.add)
    basis, energies, _ = np.linalg.svd(np.eye(width) if gram is None else gram)
    return (
        basis,
        int(np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum())) + 1,
    )


class RotatedBlock(NamedTuple):
    """Vectors sorted by descending norm, with their leading rotated coordinates and the norm of the rest.

    For a query, ``to_beat`` is the pruning threshold: a score that enough vectors are known to reach.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    tail_lengths: np.ndarray
    to_beat: np.ndarray

    def part(self, rows: slice | np.ndarray) -> RotatedBlock:
        """Return a block containing only the selected rows."""
        return RotatedBlock(*(column[rows] for column in self))


def rotate_block(rows: pa.Table, basis: np.ndarray, head: int) -> RotatedBlock:
    """Build a block for :func:`search_block` from the ``id``, ``vector`` and optional ``to_beat`` columns."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    rotated = vectors @ basis
    norms = np.linalg.norm(rotated, axis=1)
    tail_norms = np.linalg.norm(rotated[:, head:], axis=1)
    thresholds = (
        rows["to_beat"].to_numpy()
        if "to_beat" in rows.column_names
        else np.full(len(rows), -np.inf)
    )
    block = RotatedBlock(
        rows["id"].to_numpy(), vectors, norms, rotated[:, :head], tail_norms, thresholds
    )
    return block.part(np.argsort(-norms))


def search_block(
    queries: RotatedBlock, vectors: RotatedBlock, k: int, exclude_own_id: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query ids, vector ids and scores of the top ``k`` matches, one batch of queries at a time."""
    if (
        vectors.vectors.dtype.kind == "i"
        and queries.lengths[0] * vectors.lengths[0] * (1 + _ROUNDING_TOLERANCE) >= 2**63
    ):
        raise OverflowError(
            "the inner products of these integer vectors may not fit 64 bits"
        )
    batch_size = max(1, _STEP_COMPONENTS // (_STEP_VECTORS * vectors.vectors.shape[1]))
    for start in range(0, len(queries.ids), batch_size):
        yield _scan_top_k(
            queries.part(slice(start, start + batch_size)), vectors, k, exclude_own_id
        )


def _scan_top_k(
    queries: RotatedBlock, vectors: RotatedBlock, k: int, exclude_own_id: bool
) -> tuple[np.ndarray, ...]:
    query_indices, ids, scores = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, vectors.vectors.dtype),
    )
    thresholds = queries.to_beat.copy()
    start = 0
    while start < len(vectors.ids):
        norm_bounds = queries.lengths * vectors.lengths[start]
        relaxed_thresholds = thresholds - _ROUNDING_TOLERANCE * norm_bounds
        active = np.flatnonzero(norm_bounds >= relaxed_thresholds)
        if not len(active):
            break
        # Start with small chunks to establish thresholds before many pairs are generated.
        chunk = vectors.part(slice(start, start + min(start + k + 1, _STEP_VECTORS)))
        start += len(chunk.ids)
        bounds = queries.heads[active] @ chunk.heads.T + np.outer(
            queries.tail_lengths[active], chunk.tail_lengths
        )
        active_indices, chunk_indices = np.nonzero(
            bounds >= relaxed_thresholds[active, None]
        )
        candidate_queries = active[active_indices]
        exact_scores = score_pairs(
            queries.vectors[candidate_queries], chunk.vectors[chunk_indices]
        )
        keep_mask = exact_scores >= thresholds[candidate_queries]
        if exclude_own_id:
            keep_mask &= chunk.ids[chunk_indices] != queries.ids[candidate_queries]

        query_indices, ids, scores = (
            np.concatenate([old, new[keep_mask]])
            for old, new in (
                (query_indices, candidate_queries),
                (ids, chunk.ids[chunk_indices]),
                (scores, exact_scores),
            )
        )
        order = np.lexsort((ids, -scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        thresholds[query_indices[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
        query_indices, ids, scores = (
            column[order[ranks < k]] for column in (query_indices, ids, scores)
        )
    return queries.ids[query_indices], ids, scores


def score_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise inner products of two matrices."""
    return np.einsum("ij,ij->i", left, right)
