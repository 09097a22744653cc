"""Traffic streaming jobs. No watermark is set because rows can arrive days late and must still be included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlark.functions.statistics import fraction_where
from gridlark.functions.temporal import truncate_to_hour
from gridlark.plans.traffic.cleaning import (
    VALUE_COLUMNS,
    clean_observations,
    rejection_reason,
)
from gridlark.plans.traffic.density_model import score_observations
from gridlark.plans.traffic.features import (
    CELL_KEYS,
    is_high_density,
    is_large_vehicle,
    with_time_and_cell,
)
from gridlark.plans.traffic.reports import compute_congestion_frequency, is_congested
from gridlark.sources.csv_lines import parse_by_position
from gridlark.sources.schemas import TRAFFIC_OBSERVATIONS
from gridlark.streaming.jobs import StreamJob, append_to_table, upsert_to_table


def ingest_lines(lines: DataFrame, output: str) -> StreamJob:
    """Build a job that parses, validates and enriches incoming CSV lines into the table ``ingested``.

    Valid rows go to the ``outcome=clean`` partition. Malformed and invalid lines go to
    ``outcome=quarantined`` with their raw text and a ``reason``. Both are committed atomically.
    """
    parsed_df = parse_by_position(lines, TRAFFIC_OBSERVATIONS)
    validated_df = with_time_and_cell(parsed_df).withColumn(
        "reason", F.coalesce("reason", rejection_reason(parsed_df))
    )
    is_rejected = F.col("reason").isNotNull()
    outcome = F.when(is_rejected, "quarantined").otherwise("clean")
    routed_df = validated_df.withColumns(
        {"line_text": F.when(is_rejected, F.col("line_text")), "outcome": outcome}
    )

    def select_clean_rows(df: DataFrame) -> DataFrame:
        return df.where("outcome = 'clean'").select(
            "line_id", *VALUE_COLUMNS, "day_of_week", "rush_hour", *CELL_KEYS
        )

    return append_to_table(
        routed_df, output, "ingested", partition_by=["outcome"]
    ).viewed_as(select_clean_rows)


def stream_congestion_map(observations: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts each cell's congestion frequency and ``congested`` flag into ``congestion_map``."""
    congestion_df = compute_congestion_frequency(
        clean_observations(observations)
    ).withColumn("congested", is_congested())
    return upsert_to_table(congestion_df, output, "congestion_map", CELL_KEYS)


def stream_hourly_report(observations: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts hourly volume, mean speed, and vehicle and density ratios into ``hourly_report``."""
    hourly_df = (
        clean_observations(observations)
        .groupBy(truncate_to_hour("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("observations"),
            F.avg("speed").alias("mean_speed"),
            fraction_where(is_large_vehicle()).alias("large_vehicle_ratio"),
            fraction_where(is_high_density()).alias("high_share"),
        )
    )
    return upsert_to_table(hourly_df, output, "hourly_report", ["hour_start"])


def score_lines(lines: DataFrame, model_dir: str, output: str) -> StreamJob:
    """Build a job that appends the saved model's prediction for each valid CSV line to ``density_scores``."""
    scored_df = score_observations(
        clean_observations(parse_by_position(lines, TRAFFIC_OBSERVATIONS)), model_dir
    )
    output_df = scored_df.select(
        "line_id",
        "large_vehicle_ratio",
        F.col("traffic_density").alias("actual"),
        "predicted",
    )
    return append_to_table(output_df, output, "density_scores")
