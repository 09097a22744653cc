"""Per-location pollution trends, computed from each location's latest readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlark.operators.joins import join_lookup
from gridlark.operators.ordering import add_row_numbers
from gridlark.operators.series import tail_slope, get_series_tails
from gridlark.plans.air.series import (
    LOCATION_SERIES,
    LOCATION_KEYS,
    filter_series_readings,
)
from gridlark.sources.outputs import write_table

TREND_WINDOW_SIZE = 24
TREND_COLUMNS = (*LOCATION_KEYS, "readings", "last_id", "last_ts", "trend")


def get_location_tails(
    readings: DataFrame, length: int = TREND_WINDOW_SIZE
) -> DataFrame:
    """Return each location's reading count and its latest ``length`` readings."""
    return get_series_tails(
        filter_series_readings(readings, LOCATION_SERIES), LOCATION_SERIES, length
    )


def with_last_reading(tails: DataFrame) -> DataFrame:
    """Add ``last_id`` and ``last_ts`` to location tails."""
    last_reading = F.element_at("tail", -1)
    return tails.withColumns(
        {"last_id": last_reading["reading_id"], "last_ts": last_reading["ts"]}
    )


def with_trend(tails: DataFrame) -> DataFrame:
    """Add the ``TREND_COLUMNS`` to location tails. ``trend`` is the slope of pm25 per reading."""
    metrics = {
        "readings": F.col("size"),
        "trend": tail_slope(LOCATION_SERIES, TREND_WINDOW_SIZE),
    }
    return with_last_reading(tails).withColumns(metrics)


def compute_location_trends(readings: DataFrame) -> DataFrame:
    """Return each location's trend, ignoring time gaps. It is null unless the last 24 readings all have pm25."""
    return with_trend(get_location_tails(readings)).select(*TREND_COLUMNS)


def publish_enriched_readings(
    readings: DataFrame, trends: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``enriched_readings``: all readings in chronological order, with ``row_no`` and ``trend``.

    Each location's latest trend is also joined to its earlier readings, so it must not be used as
    a forecasting feature: it would leak future data.
    """
    enriched = join_lookup(
        readings, trends.select(*LOCATION_KEYS, "trend"), LOCATION_KEYS
    )
    numbered = add_row_numbers(
        enriched,
        [F.asc_nulls_last("ts"), "reading_id"],
        "row_no",
        start=1,
        keep_sorted=True,
    )
    return write_table(numbered.rows, output_dir, "enriched_readings")
