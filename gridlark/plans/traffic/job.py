"""End-to-end traffic job that builds maps, a density model and a report from raw observations."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.operators.distributions import density_curves
from gridlark.operators.profiling import profile_columns, describe
from gridlark.operators.splits import DEFAULT_SEED
from gridlark.plans.traffic import density_model, reports
from gridlark.plans.traffic.cleaning import audit, clean_observations
from gridlark.plans.traffic.clusters import ELBOW_COUNTS, fit_clusters
from gridlark.plans.traffic.features import with_severity
from gridlark.session import run_concurrently
from gridlark.sources.outputs import write_table, write_tables
from gridlark.sources.readers import read_input
from gridlark.sources.schemas import TRAFFIC_OBSERVATIONS
from gridlark.sources.scratch import scratch_scope


@scratch_scope()
def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    num_trees: int = density_model.NUM_TREES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Analyse the observations at ``input_path`` and write every result as a table in ``output_dir``.

    Returns the ``observations`` table: each clean row with its features, severity, cluster and,
    for test rows, predicted density. All summaries except the raw profile are derived from it.
    """
    raw_df = read_input(spark, input_path, TRAFFIC_OBSERVATIONS)
    severity_df = with_severity(clean_observations(raw_df))
    (model, features_df), clusters, _ = run_concurrently(
        spark,
        [
            lambda: density_model.train(severity_df, output_dir, num_trees, seed),
            lambda: fit_clusters(severity_df, ELBOW_COUNTS, seed),
            lambda: _publish_raw_profile(raw_df, output_dir),
        ],
    )
    clustered_df = clusters.assign(features_df)
    test_predictions_df = density_model.predict(model, clustered_df.where("is_test"))
    enriched_df = test_predictions_df.unionByName(
        clustered_df.where(~F.col("is_test")), allowMissingColumns=True
    )
    observations = write_table(enriched_df, output_dir, "observations")
    write_table(clusters.elbow(spark), output_dir, "cluster_elbow")
    _publish_summaries(observations, model, output_dir)
    return observations


def _publish_raw_profile(raw_df: DataFrame, output_dir: str) -> None:
    tables = {
        "raw_preview": reports.preview_observations(raw_df),
        "raw_columns": profile_columns(raw_df),
        "raw_statistics": describe(
            raw_df, reports.NUMERIC_COLUMNS, reports.PERCENTILES
        ),
        "missing_audit": audit(raw_df),
    }
    write_tables(raw_df.sparkSession, tables, output_dir)


def _publish_summaries(
    observations: DataFrame, model: PipelineModel, output_dir: str
) -> None:
    spark = observations.sparkSession
    frequency_df = write_table(
        reports.compute_congestion_frequency(observations),
        output_dir,
        "congestion_frequency",
    )
    tables = {
        "congested_cells": frequency_df.where(reports.is_congested()),
        "cluster_profiles": reports.profile_groups(observations, ["cluster_id"]),
        "hourly_severity": reports.compute_hourly_severity(observations),
        "summary": reports.summary(observations),
        "most_severe": reports.get_most_severe(observations),
    }
    run_concurrently(
        spark,
        [
            lambda: write_tables(spark, tables, output_dir),
            lambda: write_table(
                density_curves(observations, "severity", ["cluster_id"]),
                output_dir,
                "severity_curves",
            ),
            lambda: write_table(
                density_model.predict_scenarios(model, observations),
                output_dir,
                "what_if",
            ),
            lambda: density_model.publish_evaluation(
                observations.where("is_test"), output_dir
            ),
            lambda: reports.publish_heat_map(observations, output_dir),
        ],
    )
