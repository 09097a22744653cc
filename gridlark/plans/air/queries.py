"""Air-quality queries that run directly against a data directory.

Each takes a Spark session and the directory containing the input tables. Any intermediate output
goes to the session's scratch directory; call the underlying job directly to persist it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.plans.air import hotspots, indices, job, scoring, trends
from gridlark.plans.air.revisions import ReadingsStore, TrendsStore
from gridlark.plans.air.series import LOCATION_SERIES, LOCATION_KEYS, GLOBAL_SERIES
from gridlark.sources.outputs import read_output_table
from gridlark.sources.readers import read_table, read_table_stream, table_path
from gridlark.sources.schemas import AIR_CSV_LINES, AIR_READINGS, AIR_REVISIONS
from gridlark.sources.scratch import materialize, scratch_path, scratch_scope
from gridlark.streaming import air as streams


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIR_READINGS)


def _make_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "air")


# Ingestion and revisions


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings table after upserting corrected and backfilled readings."""
    store = ReadingsStore(spark, _make_output_path(spark))
    store.start_from(_load_readings(spark, data_dir))
    store.apply(read_table(spark, data_dir, AIR_REVISIONS))
    return store.read()


def blank_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with all measurements missing."""
    return indices.filter_blank_readings(_load_readings(spark, data_dir))


# Indices and trends


def location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and pollution risk of each location."""
    return indices.compute_location_risk(_load_readings(spark, data_dir))


def weather_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's weather index, a measure of how strongly the weather traps pollution."""
    scored = indices.with_weather_index(_load_readings(spark, data_dir))
    return scored.select("reading_id", *indices.WEATHER_WEIGHTS, "weather_index")


def location_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollution trend of each location over its last 24 readings."""
    return trends.compute_location_trends(_load_readings(spark, data_dir)).drop(
        "last_id"
    )


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's chronological row number, weather index and location trend."""
    readings = indices.with_weather_index(_load_readings(spark, data_dir))
    enriched = trends.publish_enriched_readings(
        readings,
        materialize(trends.compute_location_trends(readings)),
        _make_output_path(spark),
    )
    return enriched.select("reading_id", "row_no", "weather_index", "trend")


def revised_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's trend before and after the revisions are applied."""
    store = TrendsStore(_load_readings(spark, data_dir), _make_output_path(spark))
    store.start()
    store.apply(read_table(spark, data_dir, AIR_REVISIONS))
    return store.read()


# Hotspots


def standardized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of each reading's coordinates and pm25."""
    points = hotspots.publish_scaler(
        _load_readings(spark, data_dir), _make_output_path(spark)
    )
    return points.select("reading_id", *hotspots.SCALED_COLUMNS).toDF(
        "reading_id", "x_z", "y_z", "pm25_z"
    )


def hotspot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's hotspot assignment using exact DBSCAN."""
    return hotspots.find_hotspots(_load_readings(spark, data_dir)).select(
        "reading_id", "cluster_id", "is_core"
    )


def approximate_hotspot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's hotspot assignment, allowing a 10% tolerance on the neighbour distance."""
    clustered = hotspots.find_hotspots(
        _load_readings(spark, data_dir), slack=hotspots.APPROXIMATE_TOLERANCE
    )
    return clustered.select("reading_id", "cluster_id", "is_core")


def hotspot_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollution risk of each hotspot."""
    return hotspots.compute_hotspot_risk(
        hotspots.find_hotspots(_load_readings(spark, data_dir))
    )


def hotspot_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk, mean weather index and mean trend of each hotspot."""
    readings = indices.with_weather_index(_load_readings(spark, data_dir))
    return hotspots.compute_hotspot_outlook(
        hotspots.find_hotspots(readings), trends.compute_location_trends(readings)
    )


# Forecasts


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end air-quality job and return its test-set forecasts with their RMSE."""
    return job.run(spark, table_path(data_dir, AIR_READINGS), _make_output_path(spark))


# Streaming queries, run until all available input is processed


def streamed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's trend, computed incrementally by a streaming query."""
    return streams.stream_location_trends(
        read_table_stream(spark, data_dir, AIR_READINGS), _make_output_path(spark)
    ).catch_up()


def streamed_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk per location and day, computed incrementally by a streaming query."""
    return streams.daily_risk(
        read_table_stream(spark, data_dir, AIR_READINGS), _make_output_path(spark)
    ).catch_up()
