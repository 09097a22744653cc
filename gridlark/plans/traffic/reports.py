"""Congestion maps and summaries of clean observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.categories import argmax_label
from gridlark.functions.statistics import sample_stddev, fraction_where
from gridlark.operators.distributions import heat_map
from gridlark.operators.metrics import confusion_matrix
from gridlark.operators.ordering import rank_top_n
from gridlark.plans.traffic.cleaning import DENSITIES, VEHICLE_NAMES
from gridlark.plans.traffic.features import (
    CELL_KEYS,
    is_high_density,
    with_time_and_cell,
)
from gridlark.sources.outputs import write_table

NUMERIC_COLUMNS = ("x_coord", "y_coord", "speed")
PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
CONGESTION_THRESHOLD = 0.5
HEAT_MAP_BINS = 20


def preview_observations(observations: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` observations ordered by ``obs_id``."""
    return observations.orderBy("obs_id").limit(n)


def compute_congestion_frequency(observations: DataFrame) -> DataFrame:
    """Compute the frequency of high-density observations per grid cell. Supports streaming DataFrames."""
    return (
        with_time_and_cell(observations)
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("observations"),
            F.count_if(is_high_density()).alias("high_count"),
            fraction_where(is_high_density()).alias("congestion_share"),
        )
    )


def is_congested(threshold: float = CONGESTION_THRESHOLD) -> Column:
    """Return a predicate for :func:`compute_congestion_frequency` rows whose congestion share exceeds ``threshold``."""
    return F.col("congestion_share") > threshold


def _density_counts() -> dict[str, Column]:
    return {
        density: F.count_if(F.col("traffic_density") == density)
        for density in DENSITIES
    }


def profile_groups(scored_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the size, centroid, speed, rush-hour share, modal density and severity statistics per group."""
    return (
        with_time_and_cell(scored_df)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("observations"),
            F.avg("x_coord").alias("mean_x"),
            F.avg("y_coord").alias("mean_y"),
            F.avg("hour_of_day").alias("mean_hour"),
            F.avg("density_code").alias("mean_code"),
            F.avg("speed").alias("mean_speed"),
            F.avg("rush_hour").alias("rush_share"),
            argmax_label(_density_counts()).alias("modal_density"),
            F.avg("severity").alias("mean_severity"),
            F.min("severity").alias("min_severity"),
            F.max("severity").alias("max_severity"),
            sample_stddev("severity").alias("std_severity"),
        )
    )


def compute_hourly_severity(scored_df: DataFrame) -> DataFrame:
    """Compute mean severity by hour of day across all dates and locations."""
    grouped_by_hour = with_time_and_cell(scored_df).groupBy("hour_of_day")
    return grouped_by_hour.agg(
        F.count("*").alias("observations"), F.avg("severity").alias("mean_severity")
    )


def get_most_severe(scored_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` observations ranked by severity, breaking ties by lowest ``obs_id``."""
    selected_df = scored_df.select(
        "obs_id", "ts", "x_coord", "y_coord", "traffic_density", "speed", "severity"
    )
    return rank_top_n(selected_df, [F.desc_nulls_last("severity"), "obs_id"], n)


def publish_heat_map(
    scored_df: DataFrame, output_dir: str, bins: int = HEAT_MAP_BINS
) -> DataFrame:
    """Write mean severity per grid cell to ``heat_map`` and its y-by-x pivot to ``heat_map_matrix``; return the former."""
    grid_df = heat_map(scored_df, "x_coord", "y_coord", "severity", bins)
    cells_df = write_table(
        grid_df.withColumnsRenamed({"count": "observations", "mean": "mean_severity"}),
        output_dir,
        "heat_map",
    )
    pivoted_df = (
        cells_df.groupBy("y_bin")
        .pivot("x_bin", list(range(bins)))
        .agg(F.max("mean_severity"))
    )
    matrix_df = pivoted_df.toDF("y_bin", *(f"x_bin_{index}" for index in range(bins)))
    write_table(
        matrix_df.coalesce(1).sortWithinPartitions("y_bin"),
        output_dir,
        "heat_map_matrix",
    )
    return cells_df


def summary(scored_df: DataFrame) -> DataFrame:
    """Build the summary report: row count, vehicle and density shares, mean speed and mean severity."""
    metrics = {
        ("row_count", "all"): F.count("*").cast("double"),
        **{
            ("vehicle_share", name): fraction_where(F.col("vehicle_type") == name)
            for name in VEHICLE_NAMES
        },
        **{
            ("density_share", name): fraction_where(F.col("traffic_density") == name)
            for name in DENSITIES
        },
        ("mean_speed", "all"): F.avg("speed"),
        ("mean_severity", "all"): F.avg("severity"),
    }
    metric_structs = F.array(
        *(F.struct(*map(F.lit, key), value) for key, value in metrics.items())
    )
    report_df = (
        scored_df.agg(metric_structs.alias("lines"))
        .select(F.inline("lines"))
        .toDF("metric", "category", "metric_value")
    )
    return report_df.where("category = 'all' OR metric_value > 0")


def compute_baseline_confusion(observations: DataFrame) -> DataFrame:
    """Compute the confusion matrix for a baseline that predicts the modal density per cell and rush-hour flag."""
    density_counts = _density_counts()
    actual_counts = F.create_map(
        *(
            item
            for density, count in density_counts.items()
            for item in (F.lit(density), count)
        )
    )
    pair_counts_df = (
        with_time_and_cell(observations)
        .groupBy(*CELL_KEYS, "rush_hour")
        .agg(
            argmax_label(density_counts).alias("predicted"),
            actual_counts.alias("actuals"),
        )
        .select("predicted", F.explode("actuals").alias("actual", "count"))
    )
    return confusion_matrix(pair_counts_df, DENSITIES, weight=F.col("count"))
