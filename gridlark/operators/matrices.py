"""Per-partition NumPy aggregation over a column of fixed-length arrays."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import chain
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

Block = TypeVar("Block")
Summary = TypeVar("Summary")
Merge = Callable[[Summary, Summary], Summary]

MERGE_FAN_IN = 64


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of fixed-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def reduce_rows(
    vectors_df: DataFrame,
    summarize: Callable[[Iterator[np.ndarray]], Summary],
    merge: Merge,
    fan_in: int = MERGE_FAN_IN,
) -> Summary | None:
    """Summarize each partition of a single-column DataFrame and merge the fixed-size summaries.

    ``summarize`` receives its partition as an iterator of small matrices. Returns ``None`` for an empty DataFrame.
    """
    return _tree_reduce_ordered(
        _map_matrices(vectors_df, lambda matrices: [summarize(matrices)]), merge, fan_in
    )


@contextmanager
def cached_blocks(
    vectors_df: DataFrame,
    rows_per_block: int,
    prepare: Callable[[np.ndarray], Block] = lambda matrix: matrix,
) -> Iterator[RDD[Block]]:
    """Cache a single-column DataFrame as matrices of up to ``rows_per_block`` rows, for :func:`reduce_blocks`.

    This lets an iterative fit avoid repeating query planning, conversion and the per-matrix
    ``prepare`` step on every pass. Blocks on a lost executor are recomputed.
    """

    def rebatch(matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        buffer = None
        for matrix in matrices:
            buffer = matrix if buffer is None else np.vstack([buffer, matrix])
            *full_blocks, buffer = np.split(
                buffer, range(rows_per_block, len(buffer), rows_per_block)
            )
            yield from full_blocks
        yield buffer

    blocks = _map_matrices(
        vectors_df, lambda matrices: map(prepare, rebatch(matrices))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def reduce_blocks(
    blocks: RDD[Block], summarize: Callable[[Block], Summary], merge: Merge
) -> Summary | None:
    """Summarize every block and merge the summaries. Returns ``None`` if there are no blocks."""
    return _tree_reduce_ordered(blocks.map(summarize), merge, MERGE_FAN_IN)


def _map_matrices(
    vectors_df: DataFrame, func: Callable[[Iterator[np.ndarray]], Iterable[Summary]]
) -> RDD[Summary]:
    """Apply ``func`` to the matrices of each non-empty partition."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (as_matrix(batch.column(0)) for batch in batches if batch.num_rows)
        if (first := next(matrices, None)) is not None:
            for result in func(chain([first], matrices)):
                yield pa.record_batch({"result": [pickle.dumps(result)]})

    return (
        vectors_df.toDF("row")
        .mapInArrow(map_partition, "result binary")
        .rdd.map(lambda row: pickle.loads(row.result))
    )


def _tree_reduce_ordered(
    summaries: RDD[Summary], merge: Merge, fan_in: int
) -> Summary | None:
    """Tree-reduce up to ``fan_in`` partitions at a time, in partition order so floating-point sums are reproducible."""

    def merge_partition(
        index: int, partition: Iterator[Summary]
    ) -> Iterator[tuple[int, Summary]]:
        for first in partition:
            yield index, reduce(merge, partition, first)

    def sort_by_index(
        indexed_summaries: Iterable[tuple[int, Summary]],
    ) -> Iterator[Summary]:
        return map(itemgetter(1), sorted(indexed_summaries, key=itemgetter(0)))

    merged = summaries.mapPartitionsWithIndex(merge_partition)
    while merged.getNumPartitions() > fan_in:
        repartitioned = merged.partitionBy(
            math.ceil(merged.getNumPartitions() / fan_in), lambda index: index // fan_in
        )
        merged = repartitioned.mapPartitions(sort_by_index).mapPartitionsWithIndex(
            merge_partition
        )
    partial_results = merged.collect()
    return reduce(merge, sort_by_index(partial_results)) if partial_results else None
