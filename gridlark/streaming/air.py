"""Air-quality streaming jobs. No watermark is set because late readings must still be included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlark.operators.series import merge_series_tails
from gridlark.plans.air.indices import filter_valid_readings, risk_aggregates
from gridlark.plans.air.series import LOCATION_SERIES, LOCATION_KEYS
from gridlark.plans.air.trends import (
    TREND_COLUMNS,
    TREND_WINDOW_SIZE,
    get_location_tails,
    with_trend,
)
from gridlark.sources.tables import VersionedTable
from gridlark.streaming.jobs import StreamJob, upsert_to_table


def daily_risk(readings: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts the risk index per location and calendar day into ``daily_risk``."""
    dated_df = (
        filter_valid_readings(readings)
        .dropna(subset="ts")
        .withColumn("reading_date", F.col("ts").cast("date"))
    )
    keys = [*LOCATION_KEYS, "reading_date"]
    daily_risk_df = dated_df.groupBy(*keys).agg(
        F.count("*").alias("readings"), *risk_aggregates()
    )
    return upsert_to_table(daily_risk_df, output, "daily_risk", keys)


def stream_location_trends(readings: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts each location's trend into ``location_trends``, handling out-of-order readings.

    The table also stores the latest 24 readings per location, which is the job's only state. Each
    micro-batch is reduced to these tails before the shuffle to avoid skew: a stateful function
    would receive all new readings for a hot location in a single task.
    """

    def compute_updated_trends(batch_df: DataFrame, table: VersionedTable) -> DataFrame:
        tails_df = get_location_tails(batch_df)
        if table.exists():
            tails_df = merge_series_tails(
                tails_df, table.read(), LOCATION_SERIES, TREND_WINDOW_SIZE
            )
        return with_trend(tails_df)

    job = upsert_to_table(
        readings, output, "location_trends", LOCATION_KEYS, compute_updated_trends
    )
    return job.viewed_as(lambda df: df.select(*TREND_COLUMNS))
