"""Exact and approximate quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task, and its
``percentile_approx`` merges one sketch per input partition in one task. Both are used here only
on small inputs of bounded size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlark.functions.columns import constant_array
from gridlark.functions.numeric import is_finite
from gridlark.operators.execution import has_more_rows
from gridlark.operators.joins import join_lookup
from gridlark.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
VALUES_PER_TASK = 250_000

_BINS_PER_OCTAVE = 256
_SUBDIVISIONS = 4096

_SKETCH_ACCURACY = 4_000
_POINTS_PER_PARTITION = 2_000
_NUM_PARTITIONS = 256
_SKETCHES_PER_PARTITION = 64


def exact_quantiles(
    df: DataFrame,
    value_column: str,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return each group's count ``n`` of finite values and one column per quantile. ``keys`` must not be empty.

    Quantile q is linearly interpolated at zero-based position ``q * (n - 1)`` of the sorted values.
    Above ``values_per_task`` values, a logarithmic histogram locates the bins containing those
    positions, and further scans subdivide only those bins. Only counts are shuffled, and three or
    four scans are enough for a trillion rows.
    """
    values_df = _select_finite_values(df, value_column, keys)
    probability_array = constant_array(probabilities.values(), "double")
    if not has_more_rows(values_df, values_per_task):
        quantiles = F.percentile("value", probability_array)
        return values_df.groupBy(*keys).agg(
            F.count("*").alias("n"), *_alias_quantiles(quantiles, probabilities)
        )

    value = F.col("value")
    by_magnitude = values_df.groupBy(
        *keys, F.signum(value), F.floor(F.log2(F.abs(value)) * _BINS_PER_OCTAVE)
    )
    group_stats = {
        "n": F.sum("size").over(Window.partitionBy(*keys)),
        "below": F.lit(0),
    }
    bins_df = _select_target_bins(
        by_magnitude.agg(*_bin_aggregates()).withColumns(group_stats),
        keys,
        probability_array,
    )
    needs_split = (F.col("size") > values_per_task) & (F.col("low") < F.col("high"))
    sub_bin_index = F.floor(
        F.try_divide(value - F.col("low"), F.col("high") - F.col("low")) * _SUBDIVISIONS
    )
    while True:
        parent_bins_df = materialize(bins_df)
        binned_df = join_lookup(values_df, parent_bins_df, keys, "inner").where(
            value.between(F.col("low"), F.col("high"))
        )
        by_sub_bin = binned_df.groupBy(
            *keys, "n", "below", F.when(needs_split, sub_bin_index).otherwise(value)
        )
        bins_df = _select_target_bins(
            by_sub_bin.agg(*_bin_aggregates()), keys, probability_array
        )
        if parent_bins_df.where(needs_split).isEmpty():
            return bins_df.groupBy(*keys, "n").agg(
                *(
                    _interpolate_quantile(q).alias(name)
                    for name, q in probabilities.items()
                )
            )


def _bin_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _select_target_bins(
    bins_df: DataFrame, keys: Sequence[str], probabilities: Column
) -> DataFrame:
    """Keep the bins needed to interpolate each quantile, updating ``below`` from the parent bin's offset to their own."""
    parent_window = Window.partitionBy(*keys, "below").orderBy("low")
    offsets_df = bins_df.withColumn(
        "below", F.col("below") + F.sum("size").over(parent_window) - F.col("size")
    )

    def is_target_bin(probability: Column) -> Column:
        offset = probability * (F.col("n") - 1) - F.col("below")
        return (offset > -1) & (offset < F.col("size"))

    return offsets_df.where(F.exists(probabilities, is_target_bin)).select(
        *keys, "n", "below", "size", "low", "high"
    )


def _interpolate_quantile(probability: float) -> Column:
    """Return an aggregate expression that interpolates a quantile from bins holding one distinct value each."""
    position = float(probability) * (F.col("n") - 1)
    lower, upper = (
        F.max(F.when(F.col("below") <= round_fn(position), F.col("low")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))


def estimate_quantiles(
    df: DataFrame,
    value_column: str,
    keys: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute each group's count ``n`` and quantile ``estimates`` in one scan, with rank error at most ``n / 2000``.

    Input partitions are grouped into buckets, and each bucket is sketched as evenly spaced quantile
    points. The estimates are the quantiles of those points, weighted by bucket size.
    """
    values_df = _select_finite_values(df, value_column, keys).coalesce(
        _NUM_PARTITIONS * _SKETCHES_PER_PARTITION
    )
    probability_grid = constant_array(
        (
            (index + 0.5) / _POINTS_PER_PARTITION
            for index in range(_POINTS_PER_PARTITION)
        ),
        "double",
    )
    sketches_df = values_df.groupBy(
        *keys, (F.spark_partition_id() % _NUM_PARTITIONS).alias("slice")
    ).agg(
        F.count("*").alias("size"),
        F.percentile_approx("value", probability_grid, _SKETCH_ACCURACY).alias(
            "points"
        ),
    )
    points_df = sketches_df.select(
        *keys, "size", F.posexplode("points").alias("place", "point")
    )
    return points_df.groupBy(*keys).agg(
        F.sum(F.when(F.col("place") == 0, F.col("size"))).alias("n"),
        F.percentile(
            "point", constant_array(probabilities, "double"), F.col("size")
        ).alias("estimates"),
    )


def approximate_quantiles(
    df: DataFrame,
    value_column: str,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the result of :func:`estimate_quantiles` with the same schema as :func:`exact_quantiles`."""
    estimates_df = estimate_quantiles(
        df, value_column, keys, list(probabilities.values())
    )
    return estimates_df.select(
        *keys, "n", *_alias_quantiles(F.col("estimates"), probabilities)
    )


def _select_finite_values(
    df: DataFrame, value_column: str, keys: Sequence[str]
) -> DataFrame:
    # Adding 0.0 normalizes -0.0 to 0.0; percentile would otherwise treat them as distinct values.
    return df.where(is_finite(value_column)).select(
        *keys, (F.col(value_column) + 0.0).alias("value")
    )


def _alias_quantiles(
    quantiles: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
