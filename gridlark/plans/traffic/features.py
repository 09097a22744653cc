"""Feature engineering for clean observations: time, grid cell, vehicle mix and congestion severity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.numeric import grid_index, round_half_even, relative_shortfall
from gridlark.functions.statistics import fraction_where
from gridlark.functions.temporal import rush_hour
from gridlark.operators.joins import join_lookup
from gridlark.plans.traffic.cleaning import density_code
from gridlark.sources.scratch import materialize

CELL_KEYS = ("cell_x", "cell_y")
CELL_HOUR_KEYS = (*CELL_KEYS, "hour_of_day")
CELLS_PER_UNIT = 10
LARGE_VEHICLES = ("Car", "Bus")
# Weights of high density and low speed in the severity score.
DENSITY_WEIGHT, SPEED_WEIGHT = 0.6, 0.4


def with_time_and_cell(observations: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, ``day_of_week`` (Monday is 0), ``rush_hour``, ``cell_x`` and ``cell_y``."""
    return observations.withColumns(
        {
            "hour_of_day": F.hour("ts"),
            "day_of_week": F.weekday("ts"),
            "rush_hour": rush_hour("ts"),
            "cell_x": grid_index("x_coord", CELLS_PER_UNIT),
            "cell_y": grid_index("y_coord", CELLS_PER_UNIT),
        }
    )


def is_large_vehicle() -> Column:
    """Return true for cars and buses."""
    return F.col("vehicle_type").isin(*LARGE_VEHICLES)


def is_high_density() -> Column:
    """Return true for high-density observations."""
    return F.col("traffic_density") == "High"


def compute_large_vehicle_ratios(observations: DataFrame) -> DataFrame:
    """Compute the fraction of large vehicles per grid cell and hour of day, aggregated over all days."""
    return (
        with_time_and_cell(observations)
        .groupBy(*CELL_HOUR_KEYS)
        .agg(
            F.count("*").alias("observations"),
            F.count_if(is_large_vehicle()).alias("large_vehicles"),
            fraction_where(is_large_vehicle()).alias("large_vehicle_ratio"),
        )
    )


def with_features(
    observations: DataFrame, ratios_df: DataFrame | None = None
) -> DataFrame:
    """Add time and cell features and ``large_vehicle_ratio``, computed from ``observations`` by default."""
    if ratios_df is None:
        ratios_df = materialize(compute_large_vehicle_ratios(observations))
    lookup_df = ratios_df.select(*CELL_HOUR_KEYS, "large_vehicle_ratio", "observations")
    return join_lookup(
        with_time_and_cell(observations),
        lookup_df,
        CELL_HOUR_KEYS,
        frequency="observations",
    ).drop("observations")


def severity_score(density: Column, speed: Column, max_speed: float | None) -> Column:
    """Score severity from 0 (low density at max speed) to 100 (high density at zero speed); null if ``max_speed`` is 0."""
    return 100 * (
        DENSITY_WEIGHT * density / 2
        + SPEED_WEIGHT * relative_shortfall(speed, max_speed)
    )


def with_severity(observations: DataFrame) -> DataFrame:
    """Add ``density_code`` and ``severity``, relative to the table's maximum speed and rounded to two decimals."""
    max_speed = observations.agg(F.max("speed")).first()[0]
    severity = severity_score(F.col("density_code"), F.col("speed"), max_speed)
    return observations.withColumn("density_code", density_code()).withColumn(
        "severity", round_half_even(severity, 2)
    )
