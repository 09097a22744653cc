"""Helpers for sizing partitions and collecting bounded results to the driver."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

MAX_ROWS_PER_TASK = 1_000_000

_SMALL_TASK_COUNT = 1024


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as a vocabulary, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def has_more_rows(df: DataFrame, limit: int) -> bool:
    """Return whether ``df`` has more than ``limit`` rows, scanning only as many partitions as needed."""
    return bool(df.select().offset(limit).take(1))


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition and sort a DataFrame of ``row_count`` rows deterministically by its unique ``keys``.

    Seeded training then samples the same rows on any cluster, regardless of input layout or
    partition recomputation. Partitions grow beyond ``rows_per_task`` once there are many of them.
    """
    num_partitions = max(
        1,
        min(math.ceil(row_count / rows_per_task), _SMALL_TASK_COUNT),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin into one partition per core, or several if they would exceed ``MAX_ROWS_PER_TASK``."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * max(1, math.ceil(df.count() / (num_cores * MAX_ROWS_PER_TASK)))
    )
