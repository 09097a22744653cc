"""Time series definitions for readings: one series per location, or a single global series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlark.operators.cleaning import drop_incomplete
from gridlark.operators.series import SeriesSpec

LOCATION_KEYS = ("x_coord", "y_coord")

LOCATION_SERIES = SeriesSpec(
    keys=LOCATION_KEYS, order=("ts", "reading_id"), value="pm25"
)
GLOBAL_SERIES = SeriesSpec(keys=(), order=("ts", "reading_id"), value="pm25")


def filter_series_readings(readings: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return the readings that have a timestamp and all of the series' key columns."""
    return drop_incomplete(readings, [*series.keys, "ts"])
