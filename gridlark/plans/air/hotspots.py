"""Pollution hotspots: dense clusters of readings with similar coordinates and pm25."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlark.operators.dbscan import NOISE, dbscan
from gridlark.operators.encoding import Standardizer, scaled_column_name
from gridlark.plans.air.indices import filter_valid_readings, risk_aggregates
from gridlark.plans.air.series import LOCATION_KEYS
from gridlark.sources.outputs import save_model

# DBSCAN neighbourhood radius in standard deviations, and the minimum readings within it for a core point.
RADIUS, MIN_POINTS = 0.3, 5
APPROXIMATE_TOLERANCE = 0.1

_INPUT_COLUMNS = [*LOCATION_KEYS, "pm25"]
SCALED_COLUMNS = [scaled_column_name(name) for name in _INPUT_COLUMNS]


def fit_scaler(readings: DataFrame) -> PipelineModel:
    """Fit a scaler that standardizes the coordinates and pm25, giving them equal weight in distances."""
    return Pipeline(stages=[Standardizer(inputs=_INPUT_COLUMNS)]).fit(
        filter_valid_readings(readings)
    )


def publish_scaler(readings: DataFrame, output_dir: str) -> DataFrame:
    """Fit the scaler, save it as ``point_scaling`` for use on new readings, and return the scaled readings."""
    scaler = fit_scaler(readings)
    save_model(readings.sparkSession, scaler, f"{output_dir}/point_scaling")
    return scaler.transform(filter_valid_readings(readings))


def cluster_points(
    points: DataFrame,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    slack: float = 0.0,
) -> DataFrame:
    """Run DBSCAN on scaled readings, adding ``cluster_id`` and ``is_core``."""
    return dbscan(points, "reading_id", SCALED_COLUMNS, radius, min_points, slack)


def find_hotspots(
    readings: DataFrame,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    slack: float = 0.0,
) -> DataFrame:
    """Cluster the readings that have a location and pm25, adding ``cluster_id`` and ``is_core``.

    Readings with low pm25 also form clusters.
    """
    points = fit_scaler(readings).transform(filter_valid_readings(readings))
    return cluster_points(points, radius, min_points, slack).drop(*SCALED_COLUMNS)


def _drop_noise(clustered: DataFrame) -> DataFrame:
    return clustered.where(F.col("cluster_id") != NOISE)


def compute_hotspot_risk(clustered: DataFrame) -> DataFrame:
    """Return the reading count and risk index of each hotspot."""
    return (
        _drop_noise(clustered)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("readings"), *risk_aggregates())
    )


def compute_hotspot_outlook(clustered: DataFrame, trends: DataFrame) -> DataFrame:
    """Return each hotspot's risk, centroid, mean weather index and aggregated location trends.

    ``clustered`` must include ``weather_index``. A location is counted once in each hotspot it belongs to.
    """
    points = _drop_noise(clustered)
    cluster_stats = points.groupBy("cluster_id").agg(
        *risk_aggregates(),
        F.avg("x_coord").alias("centre_x"),
        F.avg("y_coord").alias("centre_y"),
        F.avg("weather_index").alias("mean_weather_index"),
    )
    trend_stats = (
        points.select("cluster_id", *LOCATION_KEYS)
        .distinct()
        .join(trends, list(LOCATION_KEYS), "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("locations"),
            F.avg("trend").alias("mean_trend"),
            F.count_if(F.col("trend") > 0).alias("rising_locations"),
        )
    )
    return cluster_stats.drop("mean_pm25", "exceed_share").join(
        trend_stats, "cluster_id"
    )
