"""Gradient-boosted tree model that predicts traffic density from location, time and vehicle mix."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.functions.columns import all_of
from gridlark.functions.numeric import is_finite, ratio_or_zero
from gridlark.operators.boosting import BoostedClassifier, MaxMarginPredictor
from gridlark.operators.encoding import (
    FeatureAssembler,
    FeatureEncoder,
    fit_quantile_bucketizer,
    scaled_column_name,
)
from gridlark.operators.metrics import classification_report, confusion_matrix
from gridlark.operators.profiling import describe
from gridlark.operators.splits import DEFAULT_SEED, random_sample_flag
from gridlark.plans.traffic.cleaning import DENSITIES
from gridlark.plans.traffic.features import compute_large_vehicle_ratios, with_features
from gridlark.sources.outputs import (
    load_model,
    read_output_table,
    save_model,
    write_table,
)
from gridlark.sources.records import from_records
from gridlark.sources.scratch import materialize, scratch_scope

NUMERIC_INPUTS = [
    "x_coord",
    "y_coord",
    "hour_of_day",
    "day_of_week",
    "rush_hour",
    "large_vehicle_ratio",
]
TEST_FRACTION = Fraction(1, 5)
NUM_TREES = 100
NUM_BINS = 32

# What-if scenarios: the summary statistic used for the x and y coordinates, then hour, weekday,
# rush-hour flag, large-vehicle ratio and vehicle type.
SCENARIOS = (
    ("mean_value", 8, 1, 1, 0.4, "Car"),
    ("p90", 15, 6, 0, 0.3, "Motorcycle"),
    ("p10", 23, 2, 0, 0.2, "Car"),
)

_CONTINUOUS_INPUTS = ["x_coord", "y_coord", "large_vehicle_ratio"]


def with_holdout(observations: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``is_test``, true for a random 20% of the rows, rounded up."""
    is_test = random_sample_flag(
        observations,
        "obs_id",
        lambda row_count: math.ceil(row_count * TEST_FRACTION),
        seed,
    )
    return observations.withColumn("is_test", is_test)


def fit_model(
    training_df: DataFrame,
    trees: int = NUM_TREES,
    seed: int = DEFAULT_SEED,
    bins: int = NUM_BINS,
) -> PipelineModel:
    """Fit a scaling, encoding and boosting pipeline that adds ``predicted`` to rows with features.

    MLlib's trees only split continuous features at a few quantiles anyway. Bucketizing them into
    ``bins`` first lets duplicate rows be aggregated, so the cost of boosting plateaus as the data
    grows. The bin edges are exact quantiles, so they do not depend on partitioning or row order.
    """
    with scratch_scope():
        training_df = materialize(
            training_df.select(*NUMERIC_INPUTS, "vehicle_type", "traffic_density")
        )
        if training_df.isEmpty():
            return PipelineModel([MaxMarginPredictor(classes=[])])
        scaler, unbinned_assembler = (
            FeatureEncoder(numeric=NUMERIC_INPUTS, categorical=["vehicle_type"])
            .fit(training_df)
            .stages
        )
        bin_columns = {
            scaled_column_name(name): f"{name}_bin" for name in _CONTINUOUS_INPUTS
        }
        numeric_columns = [
            bin_columns.get(name, name) for name in unbinned_assembler.get("numeric")
        ]
        encoding_stages = [
            scaler,
            fit_quantile_bucketizer(scaler.transform(training_df), bin_columns, bins),
            FeatureAssembler(
                numeric=numeric_columns, levels=unbinned_assembler.get("levels")
            ),
        ]
        classifier = BoostedClassifier(
            label="traffic_density",
            classes=DENSITIES,
            trees=trees,
            max_depth=3,
            learning_rate=0.1,
            bins=max(bins, NUM_BINS),
            seed=seed,
        )
        return PipelineModel(
            [
                *encoding_stages,
                classifier.fit(PipelineModel(encoding_stages).transform(training_df)),
            ]
        )


def train(
    observations: DataFrame,
    output_dir: str,
    trees: int = NUM_TREES,
    seed: int = DEFAULT_SEED,
    bins: int = NUM_BINS,
) -> tuple[PipelineModel, DataFrame]:
    """Fit the model on an 80% training split of the clean observations and save it in ``output_dir``.

    The large-vehicle ratios are saved alongside it, since scoring new observations needs them.
    Returns the model and the observations with their features and ``is_test``.
    """
    ratios_df = write_table(
        compute_large_vehicle_ratios(observations), output_dir, "large_vehicle_ratios"
    )
    features_df = with_features(with_holdout(observations, seed), ratios_df)
    model = fit_model(features_df.where(~F.col("is_test")), trees, seed, bins)
    save_model(observations.sparkSession, model, f"{output_dir}/density_model")
    return model, features_df


def load_density_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the model saved by :func:`train`."""
    return load_model(spark, f"{model_dir}/density_model")


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``predicted`` to a DataFrame containing the model's input features."""
    return model.transform(features_df).select(*features_df.columns, "predicted")


def score_observations(observations: DataFrame, model_dir: str) -> DataFrame:
    """Add features and ``predicted`` to a batch or streaming DataFrame of new clean observations.

    The large-vehicle ratio is looked up in the saved table by cell and hour, falling back to the overall ratio.
    """
    spark = observations.sparkSession
    ratios_df = read_output_table(spark, model_dir, "large_vehicle_ratios")
    overall_ratio = ratios_df.agg(
        F.try_divide(F.sum("large_vehicles"), F.sum("observations"))
    ).first()[0]
    ratio = F.coalesce("large_vehicle_ratio", F.lit(overall_ratio))
    features_df = with_features(observations, ratios_df).withColumn(
        "large_vehicle_ratio", ratio
    )
    return predict(load_density_model(spark, model_dir), features_df)


def score_new_points(points: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Write and return ``point_predictions`` for planners' scenarios; null if a numeric input is missing or non-finite."""
    scenarios_df = points.distinct().withColumnsRenamed(
        {"assumed_rush": "rush_hour", "assumed_large_ratio": "large_vehicle_ratio"}
    )
    scored_df = predict(
        load_density_model(points.sparkSession, model_dir), scenarios_df
    )
    predicted = F.when(all_of(map(is_finite, NUMERIC_INPUTS)), F.col("predicted"))
    return write_table(
        scored_df.select("point_id", predicted.alias("predicted")),
        output_dir,
        "point_predictions",
    )


def predict_scenarios(model: PipelineModel, observations: DataFrame) -> DataFrame:
    """Predict the density for each of the ``SCENARIOS``, taking coordinates from the observations' summary statistics."""
    stats_df = describe(observations, ["x_coord", "y_coord"], {"p10": 0.1, "p90": 0.9})
    x_stats, y_stats = sorted(stats_df.collect(), key=lambda row: row.column_name)
    scenarios_df = from_records(
        observations.sparkSession,
        [
            (scenario_id, x_stats[statistic], y_stats[statistic], *inputs)
            for scenario_id, (statistic, *inputs) in enumerate(SCENARIOS, 1)
        ],
        "scenario int, x_coord double, y_coord double, hour_of_day int, day_of_week int, rush_hour int,"
        " large_vehicle_ratio double, vehicle_type string",
    )
    return predict(model, scenarios_df).dropna(subset="predicted")


def publish_evaluation(test_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``confusion_matrix`` and ``classification_report`` for the test set predictions.

    Returns the two tables joined, with one row per actual density.
    """
    predictions_df = test_df.withColumnRenamed("traffic_density", "actual")
    confusion_df = write_table(
        confusion_matrix(predictions_df, DENSITIES), output_dir, "confusion_matrix"
    )
    report_df = write_table(
        classification_report(confusion_df), output_dir, "classification_report"
    )
    correct_count = F.sum(
        F.when(F.col("actual") == F.col("predicted"), F.col("observations"))
    )
    accuracy = confusion_df.agg(
        ratio_or_zero(correct_count, F.sum("observations"))
    ).first()[0]
    pivoted_df = (
        confusion_df.groupBy("actual").pivot("predicted", DENSITIES).sum("observations")
    )
    return (
        pivoted_df.toDF("actual", *(f"as_{density.lower()}" for density in DENSITIES))
        .join(report_df.withColumnRenamed("label", "actual"), "actual", "left")
        .fillna(0)
        .withColumn("accuracy", F.lit(accuracy))
    )
