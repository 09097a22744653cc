"""Time series operators: recent trends, sliding windows for forecasting and chronological splits.

No operator here sends a whole series to a single task, so one series may span the entire table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlark.functions.numeric import finite_or_null
from gridlark.functions.statistics import slope
from gridlark.operators.ordering import add_row_numbers
from gridlark.sources.scratch import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
GAP = "gap"
FLAT_SLOPE_TOLERANCE = 1e-9

_BLOCKS_PER_RANGE = 8


@dataclass(frozen=True)
class SeriesSpec:
    """The columns that define a series: non-null partition ``keys``, a unique sort ``order`` and the ``value``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    value: str


def get_series_tails(df: DataFrame, series: SeriesSpec, length: int) -> DataFrame:
    """Return each series' row count (``size``) and last ``length`` rows (``tail``) as structs, oldest first.

    Spark applies the rank limit within each input partition before the shuffle, so a long
    series shuffles only ``length`` rows per partition.
    """
    recency_window = Window.partitionBy(*series.keys).orderBy(
        *map(F.desc, series.order)
    )
    entry = F.struct(*series.order, finite_or_null(series.value).alias(series.value))
    tails = (
        df.withColumn("_recency", F.row_number().over(recency_window))
        .where(F.col("_recency") <= length)
        .groupBy(*series.keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("tail"))
    )
    sizes = df.groupBy(*series.keys).agg(F.count("*").alias("size"))
    return sizes.join(tails, list(series.keys))


def merge_series_tails(
    new_tails: DataFrame, stored_tails: DataFrame, series: SeriesSpec, length: int
) -> DataFrame:
    """Merge each of ``new_tails`` with its match in ``stored_tails``, sorting late-arriving rows into order."""
    previous_tails = stored_tails.select(
        *series.keys, F.col("size").alias("_size"), F.col("tail").alias("_tail")
    )
    entries = F.concat("tail", F.coalesce("_tail", F.array()))
    return new_tails.join(previous_tails, list(series.keys), "left").select(
        *series.keys,
        (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
        F.reverse(F.slice(F.sort_array(entries, asc=False), 1, length)).alias("tail"),
    )


def tail_slope(series: SeriesSpec, length: int) -> Column:
    """Return the per-step slope of ``tail``: null if it is too short or has missing values, 0 if nearly flat."""
    raw_slope = slope(F.col("tail")[series.value], length)
    return F.when(F.abs(raw_slope) <= FLAT_SLOPE_TOLERANCE, 0.0).otherwise(raw_slope)


def build_sliding_windows(
    df: DataFrame, series: SeriesSpec, lookback: int, horizon: int
) -> DataFrame:
    """Return every window of ``lookback + horizon`` consecutive finite values as ``inputs`` and ``targets``.

    Each sample has the key and order columns of its first row, plus that row's ``position`` and
    ``block``. Rows are numbered by a range sort and split into equal-sized blocks. The first rows of
    each block are replicated into the previous one, so that every sample fits within a single block.
    """
    window_size = lookback + horizon
    projected = df.select(
        *series.keys, *series.order, finite_or_null(series.value).alias("_value")
    )
    numbered = add_row_numbers(projected, [*series.keys, *series.order], "position")
    block_size = max(
        window_size, math.ceil(numbered.size / (numbered.ranges * _BLOCKS_PER_RANGE))
    )
    block_id = F.expr(f"position div {block_size}")
    is_overlap = (F.col("position") % block_size < window_size - 1) & (block_id > 0)
    block_ids = F.when(is_overlap, F.array(block_id, block_id - 1)).otherwise(
        F.array(block_id)
    )
    block_window = Window.partitionBy("block", *series.keys).orderBy("position")
    running_count = F.count("_value").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    window_values = F.collect_list("_value").over(
        block_window.rowsBetween(0, window_size - 1)
    )
    return (
        numbered.rows.withColumn("block", F.explode(block_ids))
        .withColumn("_so_far", running_count)
        .withColumns(
            {
                "_following": F.lead("_so_far", window_size - 1).over(block_window)
                - F.col("_so_far"),
                "_run": window_values,
            }
        )
        .where(F.col("_value").isNotNull() & (F.col("_following") == window_size - 1))
        .select(
            *series.keys,
            *series.order,
            "position",
            "block",
            F.slice("_run", 1, lookback).alias("inputs"),
            F.slice("_run", lookback + 1, horizon).alias("targets"),
        )
    )


def split_chronologically(
    samples: DataFrame,
    series: SeriesSpec,
    test_fraction: Fraction = Fraction(1, 5),
    validation_fraction: Fraction = Fraction(1, 10),
    gap: int = 0,
    materialize_samples: bool = False,
) -> DataFrame:
    """Add ``sample_no`` (1-based), ``split_name`` and ``opens_test`` to the output of :func:`build_sliding_windows`.

    The last ``test_fraction`` of a series' samples form the test set and the last ``validation_fraction``
    of the rest form the validation set, both rounded up. Adjacent samples overlap; to prevent leakage,
    the last ``gap`` samples before each boundary can be excluded from the sets on both sides.

    Set ``materialize_samples`` if the result is reused. The sliding windows are then computed
    once, instead of once to count the samples and again for every use.
    """
    block_keys = ["block", *series.keys]
    numbered = samples.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy(*block_keys).orderBy("position")),
    )
    if materialize_samples:
        numbered = materialize(numbered)
    # This window stays small: it has one row per block, and there are only a few blocks per shuffle partition.
    series_window = Window.partitionBy(*series.keys)
    block_counts = numbered.groupBy(*block_keys).count()
    offsets = block_counts.select(
        *block_keys,
        (F.sum("count").over(series_window.orderBy("block")) - F.col("count")).alias(
            "_before"
        ),
        F.sum("count").over(series_window).alias("_total"),
    )
    sample_no = F.col("_before") + F.col("_place")
    validation_end = _floor_fraction(F.col("_total"), 1 - test_fraction)
    train_end = _floor_fraction(validation_end, 1 - validation_fraction)
    split_name = (
        F.when(sample_no > validation_end, TEST)
        .when(sample_no.between(train_end + 1, validation_end - gap), VALIDATION)
        .when(sample_no <= train_end - gap, TRAIN)
        .otherwise(GAP)
    )
    with_offsets = numbered.join(materialize(offsets), block_keys)
    return with_offsets.select(
        *samples.columns,
        sample_no.alias("sample_no"),
        split_name.alias("split_name"),
        (sample_no == validation_end + 1).alias("opens_test"),
    )


def _floor_fraction(count: Column, fraction: Fraction) -> Column:
    return F.call_function(
        "div", count * fraction.numerator, F.lit(fraction.denominator)
    )
