"""The end-to-end air-quality job: computes hotspots, indices, trends and a forecast from readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.operators.forecasting import POOLED
from gridlark.operators.joins import join_lookup
from gridlark.operators.series import TEST
from gridlark.plans.air.forecast import publish_backtest
from gridlark.plans.air.hotspots import (
    find_hotspots,
    compute_hotspot_outlook,
    compute_hotspot_risk,
)
from gridlark.plans.air.indices import with_weather_index
from gridlark.plans.air.series import LOCATION_SERIES, LOCATION_KEYS, GLOBAL_SERIES
from gridlark.plans.air.trends import compute_location_trends, publish_enriched_readings
from gridlark.session import run_concurrently
from gridlark.sources.outputs import read_output_table, write_table, write_tables
from gridlark.sources.readers import read_input
from gridlark.sources.schemas import AIR_READINGS
from gridlark.sources.scratch import scratch_scope


@scratch_scope()
def run(
    spark: SparkSession,
    source: str,
    output: str,
    model: str = "linear",
    per_location: bool = False,
) -> DataFrame:
    """Analyse the readings at ``source`` and write each result as a table in ``output``.

    ``model`` is ``linear`` or ``lstm``. Forecasting treats all readings as a single time series
    unless ``per_location`` is set. Returns the test-set forecasts with their pooled ``rmse``.
    """
    series = LOCATION_SERIES if per_location else GLOBAL_SERIES
    readings = with_weather_index(read_input(spark, source, AIR_READINGS))
    trends = write_table(compute_location_trends(readings), output, "location_trends")
    forecasts, *_ = run_concurrently(
        spark,
        [
            lambda: publish_backtest(readings, series, output, model),
            lambda: publish_enriched_readings(readings, trends, output),
            lambda: _publish_hotspots(readings, trends, output),
        ],
    )
    errors = read_output_table(spark, output, "forecast_errors")
    pooled_metrics = errors.where(
        (F.col("split_name") == TEST) & (F.col("horizon") == POOLED)
    ).first()
    return forecasts.withColumn(
        "rmse", F.lit(pooled_metrics.rmse if pooled_metrics else None).cast("double")
    )


def load_reading_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the per-reading results of :func:`run`: hotspot, risk, chronological row number, weather index and trend."""
    readings = read_output_table(spark, output_dir, "enriched_readings")
    clusters = read_output_table(spark, output_dir, "hotspots").select(
        "reading_id", "cluster_id"
    )
    risks = read_output_table(spark, output_dir, "hotspot_risk").select(
        "cluster_id", "risk"
    )
    return join_lookup(
        readings.join(clusters, "reading_id", "left"), risks, ["cluster_id"]
    ).select(
        "reading_id",
        "ts",
        *LOCATION_KEYS,
        "pm25",
        "cluster_id",
        "risk",
        "row_no",
        "weather_index",
        "trend",
    )


def _publish_hotspots(readings: DataFrame, trends: DataFrame, output_dir: str) -> None:
    points = readings.select("reading_id", *LOCATION_KEYS, "pm25", "weather_index")
    clustered = write_table(find_hotspots(points), output_dir, "hotspots")
    tables = {
        "hotspot_risk": compute_hotspot_risk(clustered),
        "hotspot_outlook": compute_hotspot_outlook(clustered, trends),
    }
    write_tables(readings.sparkSession, tables, output_dir)
