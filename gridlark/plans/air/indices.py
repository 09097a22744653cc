"""The pollution risk index (per group of readings) and the weather index (per reading)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.numeric import finite_or_null, min_max_scale, relative_shortfall
from gridlark.functions.statistics import fraction_where
from gridlark.operators.cleaning import filter_all_missing, drop_incomplete
from gridlark.plans.air.series import LOCATION_KEYS

MEASUREMENT_COLUMNS = ("pm25", "temperature", "humidity", "wind_speed")
# The pm25 limit in µg/m³, and the risk weights for mean pm25 and the fraction of readings above the limit.
PM25_LIMIT = 50
LEVEL_WEIGHT, EXCEEDANCE_WEIGHT = 0.7, 0.3
# The weights of temperature, humidity and low wind speed in the weather index.
WEATHER_WEIGHTS = {"temperature_norm": 0.3, "humidity_norm": 0.4, "wind_norm": 0.3}


def filter_blank_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with all measurements missing, which suggests a station outage."""
    return filter_all_missing(readings, MEASUREMENT_COLUMNS).drop(*MEASUREMENT_COLUMNS)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that have a location and a pm25 value."""
    return drop_incomplete(readings, [*LOCATION_KEYS, "pm25"])


def risk_aggregates() -> list[Column]:
    """Return the ``mean_pm25``, ``exceed_share`` and ``risk`` aggregates for :func:`filter_valid_readings` output."""
    mean_pm25 = F.avg("pm25")
    exceedance_rate = fraction_where(F.col("pm25") > PM25_LIMIT)
    risk = LEVEL_WEIGHT * mean_pm25 + EXCEEDANCE_WEIGHT * exceedance_rate
    return [
        mean_pm25.alias("mean_pm25"),
        exceedance_rate.alias("exceed_share"),
        risk.alias("risk"),
    ]


def compute_location_risk(readings: DataFrame) -> DataFrame:
    """Return the count, time range and risk index of each location's pm25 readings."""
    time_range = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    return (
        filter_valid_readings(readings)
        .groupBy(*LOCATION_KEYS)
        .agg(F.count("*").alias("readings"), *time_range, *risk_aggregates())
    )


def compute_weather_extremes(readings: DataFrame) -> DataFrame:
    """Return a single row with the minimum and maximum temperature and the maximum wind speed."""
    temperature = finite_or_null("temperature")
    wind_speed = finite_or_null("wind_speed")
    return readings.agg(F.min(temperature), F.max(temperature), F.max(wind_speed)).toDF(
        "coldest", "hottest", "windiest"
    )


def with_weather_index(
    readings: DataFrame, extremes: DataFrame | None = None
) -> DataFrame:
    """Add ``weather_index`` and its three normalized terms.

    Temperature and wind speed are scaled by ``extremes``, which defaults to
    :func:`compute_weather_extremes` of ``readings``.
    """
    temperature = finite_or_null("temperature")
    wind_speed = finite_or_null("wind_speed")
    min_temp, max_temp, max_wind_speed = (
        compute_weather_extremes(readings) if extremes is None else extremes
    ).first()
    terms = {
        "temperature_norm": min_max_scale(temperature, min_temp, max_temp),
        "humidity_norm": finite_or_null("humidity") / 100,
        "wind_norm": relative_shortfall(wind_speed, max_wind_speed),
    }
    weather_index = sum(
        weight * F.col(term) for term, weight in WEATHER_WEIGHTS.items()
    )
    return readings.withColumns(terms).withColumn("weather_index", weather_index)
