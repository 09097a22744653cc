"""Traffic queries that run directly against a data directory.

Each query takes a SparkSession and the directory containing the input tables. Intermediate outputs
are written to the session's scratch directory; call the job directly to persist them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gridlark.operators.profiling import profile_columns, describe, sketch_quantiles
from gridlark.plans.traffic import (
    cleaning,
    clusters,
    density_model,
    features,
    job,
    reports,
)
from gridlark.plans.traffic.refresh import CellStatsStore
from gridlark.sources.outputs import read_output_table
from gridlark.sources.readers import read_table, read_table_stream, table_path
from gridlark.sources.schemas import (
    TRAFFIC_CSV_LINES,
    TRAFFIC_NEW_POINTS,
    TRAFFIC_OBSERVATIONS,
)
from gridlark.sources.scratch import scratch_path
from gridlark.streaming import traffic as streams


def _load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAFFIC_OBSERVATIONS)


def _load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_observations(_load_raw(spark, data_dir))


def _load_with_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_severity(_load_clean(spark, data_dir))


def _make_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "traffic")


# Loading and profiling


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw observations."""
    return reports.preview_observations(_load_raw(spark, data_dir))


def raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-missing and missing counts of each raw column."""
    return profile_columns(_load_raw(spark, data_dir))


def raw_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quantiles of the raw numeric columns."""
    return describe(
        _load_raw(spark, data_dir), reports.NUMERIC_COLUMNS, reports.PERCENTILES
    )


def sketched_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the raw numeric columns in a single scan."""
    return sketch_quantiles(
        _load_raw(spark, data_dir),
        reports.NUMERIC_COLUMNS,
        list(reports.PERCENTILES.values()),
    )


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and invalid values that cleaning drops, per column and as value and row totals."""
    return cleaning.audit(_load_raw(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete observations with columns renamed and categories recoded."""
    return cleaning.publish_clean_table(
        _load_raw(spark, data_dir), _make_output_path(spark)
    )


# Features, severity scores and heat maps


def observation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time, rush-hour, grid and large-vehicle features for each clean observation."""
    return features.with_features(_load_clean(spark, data_dir)).select(
        "obs_id",
        "hour_of_day",
        "day_of_week",
        "rush_hour",
        *features.CELL_KEYS,
        "large_vehicle_ratio",
    )


def large_vehicle_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of cars and buses per grid cell and hour of day."""
    return features.compute_large_vehicle_ratios(_load_clean(spark, data_dir))


def severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion severity score for each clean observation."""
    return _load_with_severity(spark, data_dir).select(
        "obs_id", "density_code", "severity"
    )


def top_severe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five observations by severity."""
    return reports.get_most_severe(_load_with_severity(spark, data_dir))


def hourly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean severity by hour of day."""
    return reports.compute_hourly_severity(_load_with_severity(spark, data_dir))


def severity_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean severity on a 20x20 grid, with one row per grid cell."""
    return reports.publish_heat_map(
        _load_with_severity(spark, data_dir), _make_output_path(spark)
    )


def severity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat map pivoted for plotting, with one row per y bin and one column per x bin."""
    output_dir = _make_output_path(spark)
    reports.publish_heat_map(_load_with_severity(spark, data_dir), output_dir)
    return read_output_table(spark, output_dir, "heat_map_matrix")


def congestion_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of high-density observations per grid cell."""
    return reports.compute_congestion_frequency(_load_clean(spark, data_dir))


def congested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells where more than half of the observations have high density."""
    return congestion_frequency(spark, data_dir).where(reports.is_congested())


def cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, speed, rush-hour share, modal density and severity statistics per grid cell."""
    severity_columns = [
        f"{statistic}_severity" for statistic in ("mean", "min", "max", "std")
    ]
    return reports.profile_groups(
        _load_with_severity(spark, data_dir), features.CELL_KEYS
    ).select(
        *features.CELL_KEYS,
        "observations",
        "mean_speed",
        "mean_hour",
        "rush_share",
        "modal_density",
        *severity_columns,
    )


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, vehicle and density shares, mean speed and mean severity."""
    return reports.summary(_load_with_severity(spark, data_dir))


def cell_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cell statistics after incrementally merging the CSV files into the historical aggregates."""
    store = CellStatsStore(spark, _make_output_path(spark))
    store.start_from(_load_raw(spark, data_dir))
    store.merge(read_table(spark, data_dir, TRAFFIC_CSV_LINES))
    return store.read()


# Clustering


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean observation to one of five congestion clusters."""
    observations = _load_clean(spark, data_dir)
    return (
        clusters.fit_clusters(observations)
        .assign(observations)
        .select("obs_id", "cluster_id")
    )


def cluster_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for k = 1 to 10."""
    return clusters.fit_clusters(
        _load_clean(spark, data_dir), clusters.ELBOW_COUNTS
    ).elbow(spark)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid, size, speed, rush-hour share, modal density and severity of each cluster."""
    return reports.profile_groups(
        clusters.publish_clusters(
            _load_with_severity(spark, data_dir), _make_output_path(spark)
        ),
        ["cluster_id"],
    )


# Density prediction


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the clean observations that belong to the random 20% test set."""
    return density_model.with_holdout(_load_clean(spark, data_dir)).select(
        "obs_id", "is_test"
    )


def baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for a baseline that predicts the modal density per cell and rush-hour flag."""
    return reports.compute_baseline_confusion(_load_clean(spark, data_dir))


def density_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict density for every clean observation in both the training and test sets."""
    predictions = density_model.predict(
        *density_model.train(_load_clean(spark, data_dir), _make_output_path(spark))
    )
    return predictions.select(
        "obs_id", F.col("traffic_density").alias("actual"), "is_test", "predicted"
    )


def what_if_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict density for three scenarios: central at rush hour, distant on Sunday afternoon, nearby late at night."""
    return density_model.predict_scenarios(
        *density_model.train(_load_clean(spark, data_dir), _make_output_path(spark))
    )


def new_point_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the density model, then use it to score the new points supplied by planners."""
    output_dir = _make_output_path(spark)
    density_model.train(_load_clean(spark, data_dir), output_dir)
    return density_model.score_new_points(
        read_table(spark, data_dir, TRAFFIC_NEW_POINTS), output_dir, output_dir
    )


def congestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic job end to end and return its results for each clean observation."""
    observations = job.run(
        spark, table_path(data_dir, TRAFFIC_OBSERVATIONS), _make_output_path(spark)
    )
    result_columns = [
        "rush_hour",
        "large_vehicle_ratio",
        "severity",
        "cluster_id",
        "is_test",
        "predicted",
    ]
    return observations.select("obs_id", "traffic_density", *result_columns)


# Streaming queries, run until all available input has been processed


def streamed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV lines as a stream and return the clean, enriched observations."""
    return streams.ingest_lines(
        read_table_stream(spark, data_dir, TRAFFIC_CSV_LINES), _make_output_path(spark)
    ).catch_up()


def streamed_congestion_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-cell congestion map as a streaming aggregation."""
    return streams.stream_congestion_map(
        read_table_stream(spark, data_dir, TRAFFIC_OBSERVATIONS),
        _make_output_path(spark),
    ).catch_up()


def streamed_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, speed and traffic mix as a streaming aggregation."""
    return streams.stream_hourly_report(
        read_table_stream(spark, data_dir, TRAFFIC_OBSERVATIONS),
        _make_output_path(spark),
    ).catch_up()


def streamed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV lines as a stream and return the predicted and reported density for each."""
    output_dir = _make_output_path(spark)
    density_model.train(_load_clean(spark, data_dir), output_dir)
    return streams.score_lines(
        read_table_stream(spark, data_dir, TRAFFIC_CSV_LINES), output_dir, output_dir
    ).catch_up()
