"""Global row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlark.functions.columns import ColumnLike, constant_array
from gridlark.sources.scratch import checkpoint, materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    """A numbered DataFrame, its row count and the number of range partitions used by the sort."""

    rows: DataFrame
    size: int
    ranges: int


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    output_column: str,
    start: int = 0,
    keep_sorted: bool = False,
) -> NumberedRows:
    """Add ``output_column`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    End ``order_by`` with a unique column so that range partitioning can split duplicate keys and
    the numbering is deterministic. Each partition is numbered locally and materialized, which
    fixes the sampled range bounds; only the per-partition counts are collected to compute offsets.
    With ``keep_sorted`` the result stays sorted, so writing it needs no second sort.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = (checkpoint if keep_sorted else materialize)(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    num_partitions = max(partition_sizes, default=0) + 1
    offsets = constant_array(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(num_partitions)),
            initial=start,
        ),
        "bigint",
    )
    row_number = offsets[partition_id] + F.col("_slot").bitwiseAND(
        2**_ROW_INDEX_BITS - 1
    )
    return NumberedRows(
        materialized_df.withColumn(output_column, row_number).drop("_slot"),
        sum(partition_sizes.values()),
        num_partitions,
    )


def rank_top_n(df: DataFrame, order_by: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` with a 1-based ``rank_no``. The limit is applied before ranking."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), "*")
