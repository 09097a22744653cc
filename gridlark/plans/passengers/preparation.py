"""Passenger preprocessing: feature engineering, imputation, scaling and one-hot encoding."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.functions.columns import as_column
from gridlark.operators.cleaning import align_columns, has_valid_value
from gridlark.operators.encoding import (
    FEATURES_COLUMN,
    FeatureEncoder,
    collect_distinct_levels,
    dummy_names,
    level_names,
    scaled_column_name,
    with_dummies,
)
from gridlark.operators.imputation import (
    GroupMedianImputer,
    ModeImputer,
    RegressionImputer,
)
from gridlark.plans.passengers.features import (
    FamilyFeatures,
    build_feature_stages,
    with_features,
)
from gridlark.session import run_concurrently
from gridlark.sources.outputs import load_model, save_model, write_table
from gridlark.sources.records import from_records

NUMERIC_INPUTS = ["age", "sibsp", "parch", "fare", "family_size", "fare_per_person"]
CATEGORICAL_INPUTS = ["pclass", "sex", "embarked", "title", "deck", "is_alone"]
SCALED_INPUTS = [scaled_column_name(name) for name in NUMERIC_INPUTS]
MODEL_TABLE_COLUMNS = (
    "labelled",
    "passenger_id",
    "survived",
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
    "title",
    "deck",
    "family_size",
    "is_alone",
    "fare_per_person",
)
PORT_PREFIX = "Emb"


def build_age_imputer() -> RegressionImputer:
    """Build an imputer that regresses age on class, relative counts, sex and title."""
    return RegressionImputer(
        target="age", numeric=["pclass", "sibsp", "parch"], categorical=["sex", "title"]
    )


def build_fare_imputer() -> GroupMedianImputer:
    """Build an imputer that fills missing fares with the median for the passenger's class."""
    return GroupMedianImputer(target="fare", group="pclass")


def build_port_imputer() -> ModeImputer:
    """Build an imputer that fills missing ports of embarkation with the mode."""
    return ModeImputer(target="embarked")


def fit_preprocessor(passengers: DataFrame) -> PipelineModel:
    """Fit the imputers on raw passengers and return a pipeline that derives features and imputes missing values."""
    features_df = with_features(passengers)
    imputers = (build_age_imputer(), build_fare_imputer(), build_port_imputer())
    imputer_models = run_concurrently(
        passengers.sparkSession,
        [partial(imputer.fit, features_df) for imputer in imputers],
    )
    # Recompute family features last so that fare per person uses the imputed fare.
    return PipelineModel([*build_feature_stages(), *imputer_models, FamilyFeatures()])


def publish_preprocessor(passengers: DataFrame, output_dir: str) -> None:
    """Fit the preprocessing pipeline and save it as the ``preparation`` model."""
    save_model(
        passengers.sparkSession,
        fit_preprocessor(passengers),
        f"{output_dir}/preparation",
    )


def load_preprocessor(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the preprocessing pipeline saved by :func:`publish_preprocessor`."""
    return load_model(spark, f"{model_dir}/preparation")


def publish_model_tables(
    passengers: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Preprocess the combined passengers, then write and return ``training_table`` and ``scoring_table``.

    The imputers are fitted on labelled and unlabelled rows together. They never use the label.
    """
    preprocessed_df = (
        fit_preprocessor(passengers).transform(passengers).select(*MODEL_TABLE_COLUMNS)
    )
    training_df, scoring_df = run_concurrently(
        passengers.sparkSession,
        [
            lambda: write_table(
                preprocessed_df.where(F.col("survived").isNotNull()),
                output_dir,
                "training_table",
            ),
            lambda: write_table(
                preprocessed_df.where(F.col("survived").isNull()),
                output_dir,
                "scoring_table",
            ),
        ],
    )
    return training_df, scoring_df


def build_encoder() -> FeatureEncoder:
    """Build an encoder that assembles standardized numeric and one-hot categorical inputs into one vector."""
    return FeatureEncoder(numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS)


def slot_names(encoder_model: PipelineModel) -> list[str]:
    """Return the feature name of each vector slot for a fitted :func:`build_encoder` encoder."""
    return [*NUMERIC_INPUTS, *level_names(encoder_model.stages[-1].get("levels"))]


def publish_feature_matrix(
    training_df: DataFrame, scoring_df: DataFrame, output_dir: str
) -> DataFrame:
    """Fit the encoder on ``training_df``, encode both tables, and write ``feature_slots`` and ``feature_vectors``.

    Returns the vectors together with their scaled values and the indices of their active one-hot slots.
    A missing numeric value stays null in its column, and is NaN in the vector, which cannot hold nulls.
    """
    encoder_model = build_encoder().fit(training_df)
    scaler, assembler = encoder_model.stages
    slots = [
        (slot, name, scaler.get("means").get(name), scaler.get("deviations").get(name))
        for slot, name in enumerate(slot_names(encoder_model))
    ]
    slots_df = from_records(
        training_df.sparkSession,
        slots,
        "slot int, name string, mean double, deviation double",
    )
    write_table(slots_df, output_dir, "feature_slots")
    vectors_df = scaler.transform(training_df.unionByName(scoring_df)).select(
        "labelled",
        "passenger_id",
        *SCALED_INPUTS,
        assembler.hot_slots().alias("hot_slots"),
        F.lit(len(slots)).alias("width"),
        assembler.vector(missing=math.nan).alias(FEATURES_COLUMN),
    )
    return write_table(vectors_df, output_dir, "feature_vectors")


def publish_age_inputs(passengers: DataFrame, output_dir: str) -> DataFrame:
    """Write ``age_inputs``: passengers with a missing age, aligned to the age model's input columns.

    The rows are one-hot encoded using their own levels and then aligned: a fitted level absent from
    them becomes a column of zeros, and a level that the model has no column for is dropped. Returns
    the table in long format, with each ``term``'s ``column_no`` and ``input_value``. If every age is
    missing, no model can be fitted and there are no terms.
    """
    features_df = with_features(passengers)
    key_columns = ["labelled", "passenger_id"]
    model = build_age_imputer().fit(features_df)
    missing_age_df = features_df.where(~has_valid_value(features_df, "age")).select(
        *key_columns, *model.get("numeric"), *model.get("levels")
    )
    observed_levels, input_columns = collect_distinct_levels(
        missing_age_df, list(model.get("levels"))
    ), list(model.get("numeric"))
    for name, fitted_levels in model.get("levels").items():
        dummy_columns = dummy_names(
            name, list(dict.fromkeys([*fitted_levels, *observed_levels[name]]))
        )
        missing_age_df = with_dummies(
            missing_age_df,
            name,
            {level: dummy_columns[level] for level in observed_levels[name]},
        )
        input_columns += [dummy_columns[level] for level in fitted_levels]
    term_by_column = {
        column: term for column, (term, _) in zip(input_columns, model.terms()[1:])
    }
    wide_df = write_table(
        align_columns(missing_age_df, [*key_columns, *term_by_column]),
        output_dir,
        "age_inputs",
    )
    term_structs = (
        F.struct(
            F.lit(column_no),
            F.lit(term),
            as_column(column).cast("bigint").alias("input_value"),
        )
        for column_no, (column, term) in enumerate(term_by_column.items(), 1)
    )
    term_array = F.array(*term_structs).cast(
        "array<struct<column_no: int, term: string, input_value: bigint>>"
    )
    return wide_df.select(*key_columns, F.inline(term_array))


def publish_port_dummies(passengers: DataFrame, output_dir: str) -> DataFrame:
    """Write ``port_dummies``, replacing ``embarked`` with one 0/1 column per port.

    Returns the table in long format: one row per passenger and ``dummy``, with its ``flag``.
    """
    dummy_columns = dummy_names(
        PORT_PREFIX, collect_distinct_levels(passengers, ["embarked"])["embarked"]
    )
    wide_df = write_table(
        with_dummies(passengers, "embarked", dummy_columns), output_dir, "port_dummies"
    )
    flag_structs = (
        F.struct(F.lit(f"{PORT_PREFIX}_{port}"), as_column(name).alias("flag"))
        for port, name in dummy_columns.items()
    )
    flag_array = F.array(*flag_structs).cast("array<struct<dummy: string, flag: int>>")
    return wide_df.select("labelled", "passenger_id", F.inline(flag_array))
