"""Lookup joins for large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gridlark.functions.columns import (
    ColumnLike,
    as_column,
    quote_identifier,
    unique_column_name,
)
from gridlark.operators.execution import MAX_ROWS_PER_TASK
from gridlark.sources.records import from_records

BROADCAST_BYTES = 64 * 2**20
MAX_SLICES = 100_000
STREAM_SALT_BUCKETS = 32


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    frequency: ColumnLike | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Perform a null-safe left or inner join of ``rows`` with a lookup table that has few rows per key.

    The lookup is evaluated an extra time to estimate its size, so materialize it first if it is
    expensive. If it fits in ``broadcast_bytes``, it is broadcast and ``rows`` is not shuffled. Otherwise
    both sides are shuffled, and each hot key is salted into buckets of about ``rows_per_task`` rows.

    Detecting hot keys requires a scan of ``rows``, unless the lookup's ``frequency`` column gives
    the row count per key. A stream cannot be counted, so without that hint all its keys are salted.
    """
    row_size_sql = " + ".join(
        _memory_size_sql(quote_identifier(field.name), field.dataType)
        for field in lookup_df.schema
    )
    null_key_sql = " OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys)
    lookup_bytes, has_null_keys = lookup_df.selectExpr(
        f"coalesce(sum({row_size_sql}), 0)", f"any({null_key_sql})"
    ).first()

    def join_on_keys(
        left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        aliases = {
            key: unique_column_name(f"lookup_{index}", left_df, right_df)
            for index, key in enumerate(join_keys)
        }
        equality_op = "<=>" if has_null_keys else "="
        condition = " AND ".join(
            f"{quote_identifier(key)} {equality_op} {quote_identifier(alias)}"
            for key, alias in aliases.items()
        )
        return left_df.join(
            right_df.withColumnsRenamed(aliases), F.expr(condition), how
        ).drop(*aliases.values())

    if lookup_bytes <= broadcast_bytes:
        return join_on_keys(rows, F.broadcast(lookup_df), keys)

    hot_key_col, salt_count_col, salt_col = (
        unique_column_name(prefix, rows, lookup_df)
        for prefix in ("hot_key", "slices", "salt")
    )
    if rows.isStreaming and frequency is None:
        left_df, right_df = (
            df.withColumn(salt_count_col, F.lit(STREAM_SALT_BUCKETS))
            for df in (rows, lookup_df)
        )
    else:
        # Hashes depend on the data type, so cast the keys on both sides to the same type.
        key_hash = F.xxhash64(
            *(as_column(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        key_counts_df = (
            rows.groupBy(key_hash).count()
            if frequency is None
            else lookup_df.select(key_hash, as_column(frequency))
        )
        salt_counts = _hot_key_salt_counts(
            key_counts_df.toDF("key", "rows"), rows_per_task
        )
        if not salt_counts:
            return join_on_keys(rows, lookup_df.hint("merge"), keys)
        hot_keys_df = F.broadcast(
            from_records(
                rows.sparkSession,
                salt_counts.items(),
                f"{hot_key_col} bigint, {salt_count_col} int",
            )
        )
        left_df, right_df = (
            df.join(hot_keys_df, key_hash == F.col(hot_key_col), "left").drop(
                hot_key_col
            )
            for df in (rows, lookup_df)
        )
    salt_count = F.coalesce(salt_count_col, F.lit(1))
    hashable_cols = [
        as_column(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_df = left_df.withColumn(
        salt_col, F.pmod(F.hash(*hashable_cols), salt_count)
    ).drop(salt_count_col)
    replicated_df = right_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    ).drop(salt_count_col)
    return join_on_keys(salted_df, replicated_df.hint("merge"), [*keys, salt_col]).drop(
        salt_col
    )


def _hot_key_salt_counts(
    key_counts_df: DataFrame, rows_per_task: int
) -> dict[int, int]:
    """Return the number of salt buckets for each key with more than ``rows_per_task`` rows.

    If there are more than ``MAX_SLICES`` hot keys, the bucket size grows to the row count of the
    smallest key returned. This bounds the result while ensuring that every omitted key fits in one bucket.
    """
    hot_keys = (
        key_counts_df.where(F.col("rows") > rows_per_task)
        .orderBy(F.desc("rows"))
        .take(MAX_SLICES)
    )
    rows_per_bucket = (
        hot_keys[-1].rows if len(hot_keys) == MAX_SLICES else rows_per_task
    )
    return {key: -(-row_count // rows_per_bucket) for key, row_count in hot_keys}


def _memory_size_sql(value: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size, which unlike file size is independent of compression."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _memory_size_sql(f"{value}.{quote_identifier(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _memory_size_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        item_size_sql = _memory_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 8L, (so_far, item) -> so_far + {item_size_sql}), 8L)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(8L + octet_length({value}), 8L)"
    return "8L"
