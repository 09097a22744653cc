"""Assign new readings to existing hotspots without reclustering the historical data."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlark.operators.dbscan import assign_to_clusters, build_core_cell_index
from gridlark.operators.encoding import scaled_column_name
from gridlark.operators.joins import join_lookup
from gridlark.plans.air.hotspots import (
    SCALED_COLUMNS,
    RADIUS,
    cluster_points,
    fit_scaler,
    compute_hotspot_risk,
)
from gridlark.plans.air.indices import (
    WEATHER_WEIGHTS,
    filter_valid_readings,
    compute_weather_extremes,
    with_weather_index,
)
from gridlark.sources.outputs import (
    load_model,
    read_output_table,
    save_model,
    write_table,
    write_tables,
)
from gridlark.sources.scratch import materialize, scratch_scope


def publish_scoring_artifacts(readings: DataFrame, output_dir: str) -> None:
    """Cluster historical readings and save the artifacts that :func:`score_readings` needs.

    Writes ``point_scaling``, ``core_points``, ``core_cells``, ``hotspot_risk`` and ``weather_extremes``.
    """
    spark = readings.sparkSession
    scaler = fit_scaler(readings)
    with scratch_scope():
        clustered = cluster_points(scaler.transform(filter_valid_readings(readings)))
        clustered = materialize(
            clustered.select(
                "reading_id", "pm25", *SCALED_COLUMNS, "cluster_id", "is_core"
            )
        )
        core_points = (
            clustered.where("is_core")
            .groupBy(*SCALED_COLUMNS, "cluster_id")
            .agg(F.min("reading_id").alias("reading_id"))
        )
        tables = {
            "core_cells": build_core_cell_index(
                write_table(core_points, output_dir, "core_points"),
                "reading_id",
                SCALED_COLUMNS,
                RADIUS,
            ),
            "hotspot_risk": compute_hotspot_risk(clustered),
            "weather_extremes": compute_weather_extremes(readings),
        }
        write_tables(spark, tables, output_dir)
    save_model(spark, scaler, f"{output_dir}/point_scaling")


def score_readings(
    readings: DataFrame, model_dir: str, output_dir: str, id_column: str = "reading_id"
) -> DataFrame:
    """Write and return ``scored_readings``, with ``cluster_id``, ``risk`` and ``weather_index``.

    A reading is assigned to the lowest-numbered hotspot with a core point within ``RADIUS``, or to
    noise (-1, null risk) if there is none. Readings without a location or pm25 get a null ``cluster_id``.
    Scoring uses only the saved artifacts, so new readings do not affect each other.
    """
    spark = readings.sparkSession
    core_points, core_cells, risks, extremes = (
        read_output_table(spark, model_dir, name)
        for name in ("core_points", "core_cells", "hotspot_risk", "weather_extremes")
    )
    points = _apply_saved_scaler(
        filter_valid_readings(readings), load_model(spark, f"{model_dir}/point_scaling")
    )
    with scratch_scope():
        assignments = assign_to_clusters(
            points, id_column, SCALED_COLUMNS, RADIUS, core_points, core_cells
        )
        clustered = join_lookup(readings, assignments, [id_column], frequency=F.lit(1))
        scored = with_weather_index(
            join_lookup(clustered, risks.select("cluster_id", "risk"), ["cluster_id"]),
            extremes,
        )
        return write_table(scored.drop(*WEATHER_WEIGHTS), output_dir, "scored_readings")


def _apply_saved_scaler(readings: DataFrame, scaler: PipelineModel) -> DataFrame:
    """Add ``SCALED_COLUMNS``. Columns with zero variance in training are set to 0 so they do not affect distances."""
    constant_columns = [
        name
        for name, stddev in scaler.stages[0].get("deviations").items()
        if not stddev
    ]
    return scaler.transform(readings).withColumns(
        {scaled_column_name(name): F.lit(0.0) for name in constant_columns}
    )
