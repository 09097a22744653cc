"""Split a DataFrame into contiguous shards of approximately equal byte size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.columns import (
    ColumnLike,
    as_column,
    constant_array,
    unique_column_name,
)
from gridlark.llm.prefix_sums import PrefixSums

RECORD_OVERHEAD_BYTES = 16


def record_size(
    text: ColumnLike = "text", overhead: int = RECORD_OVERHEAD_BYTES
) -> Column:
    """Return a document's size in UTF-8 bytes (0 if null) plus a fixed overhead for its id and framing."""
    return (
        F.coalesce(F.octet_length(as_column(text)), F.lit(0)).cast("bigint") + overhead
    )


def assign_shards(
    df: DataFrame,
    shards: int,
    size: ColumnLike | None = None,
    order_by: Sequence[ColumnLike] = ("doc_id",),
) -> DataFrame:
    """Sort the rows and add ``byte_offset``, ``shard`` and ``slot`` (the zero-based index within the shard).

    Rows are sorted by ``order_by`` and their cumulative size is split into ``shards`` equal byte
    ranges. Each row is assigned to the shard containing its midpoint, so a shard deviates from the
    target size by at most the size of the largest row. ``size`` defaults to :func:`record_size`.

    Null or negative sizes count as 0, and null keys sort first. Rows with equal sort keys, including
    duplicates, are processed by one task and get distinct slots in ascending order of size; end
    ``order_by`` with an id to avoid skew. A shard can be empty only next to a row larger than the
    target size. Empty input produces empty output. Existing columns with the three output names
    are overwritten, and all others are preserved.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # Project the size into its own column so that finding shard boundaries shuffles only keys and sizes.
    size_name = unique_column_name("size", df)
    size_expr = record_size() if size is None else as_column(size)
    df = df.withColumn(size_name, F.greatest(size_expr.cast("bigint"), F.lit(0)))
    row_size = F.col(size_name)
    prefix_sums = PrefixSums.of(
        df, [*map(as_column, order_by)], {"byte_offset": row_size, "slot": F.lit(1)}
    )
    twice_midpoint = (2 * F.col("byte_offset") + row_size).cast("decimal(20, 0)")
    shard_id = F.call_function(
        "div",
        twice_midpoint * shards,
        F.lit(max(1, 2 * prefix_sums.total("byte_offset"))),
    )
    sharded_df = prefix_sums.add_to(df, [row_size])
    sharded_df = sharded_df.withColumn(
        "shard", F.least(shard_id, F.lit(shards - 1)).cast("int")
    )
    min_slot_by_shard = dict(sharded_df.groupBy("shard").min("slot").collect())
    slot_offsets = constant_array(
        (min_slot_by_shard.get(shard, 0) for shard in range(shards)), "bigint"
    )
    return sharded_df.withColumn(
        "slot", F.col("slot") - slot_offsets[F.col("shard")]
    ).drop(size_name)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    No additional shuffle is needed. Reading the files of a ``shard=N`` directory in filename order
    yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
