"""Passenger queries that run directly against a data directory.

Each query takes a SparkSession and the directory containing the input tables. Job outputs are
written to the session's scratch directory; call the job directly to keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.plans.passengers import features, preparation
from gridlark.sources.readers import read_table, read_table_stream, table_path
from gridlark.sources.records import from_records
from gridlark.sources.schemas import (
    PASSENGER_CSV_LINES,
    PASSENGERS_LABELLED,
    PASSENGERS_UNLABELLED,
)
from gridlark.sources.scratch import scratch_path
from gridlark.streaming import passengers as streams

_KEY_COLUMNS = ("labelled", "passenger_id")


def _load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PASSENGERS_LABELLED)


def _load_all_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.union_passengers(
        _load_labelled(spark, data_dir),
        read_table(spark, data_dir, PASSENGERS_UNLABELLED),
    )


def _make_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "passengers")


def _build_model_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return preparation.publish_model_tables(
        _load_all_passengers(spark, data_dir), _make_output_path(spark)
    )


# Loading and exporting


# Profiling


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, deck and family features of every passenger."""
    features_df = features.with_features(_load_all_passengers(spark, data_dir))
    return features_df.select(
        *_KEY_COLUMNS, "title", "deck", "family_size", "is_alone", "fare_per_person"
    )


# Imputation and encoding


def age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the linear model used to impute age."""
    imputer_model = preparation.build_age_imputer().fit(
        features.with_features(_load_all_passengers(spark, data_dir))
    )
    return from_records(spark, imputer_model.terms(), "term string, coefficient double")


def aligned_age_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs of passengers with a missing age, aligned to the age model's columns."""
    return preparation.publish_age_inputs(
        _load_all_passengers(spark, data_dir), _make_output_path(spark)
    )


def filled_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every passenger's age, imputing missing values by regression."""
    features_df = features.with_features(_load_all_passengers(spark, data_dir))
    imputed_df = preparation.build_age_imputer().fit(features_df).transform(features_df)
    return imputed_df.select(
        *_KEY_COLUMNS, "age", F.col("age_imputed").alias("imputed")
    )


def filled_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every passenger's port, imputing missing values with the mode."""
    passengers = _load_all_passengers(spark, data_dir)
    imputed_df = preparation.build_port_imputer().fit(passengers).transform(passengers)
    return imputed_df.select(
        *_KEY_COLUMNS, "embarked", F.col("embarked_imputed").alias("imputed")
    )


def filled_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every passenger's fare, imputing missing values with the class median."""
    passengers = _load_all_passengers(spark, data_dir)
    imputer_model = preparation.build_fare_imputer().fit(passengers)
    return imputer_model.transform(passengers).select(
        *_KEY_COLUMNS,
        "pclass",
        imputer_model.estimate().alias("class_median"),
        "fare",
        F.col("fare_imputed").alias("imputed"),
    )


def port_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 flag for each combination of passenger and port found in the data."""
    return preparation.publish_port_dummies(
        _load_all_passengers(spark, data_dir), _make_output_path(spark)
    )


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve model inputs of every passenger, after feature engineering and imputation."""
    training_df, scoring_df = _build_model_tables(spark, data_dir)
    return training_df.unionByName(scoring_df)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs, scaled and one-hot encoded by an encoder fitted on labelled passengers."""
    return preparation.publish_feature_matrix(
        *_build_model_tables(spark, data_dir), _make_output_path(spark)
    ).drop("features")


# Survival prediction


def streamed_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess a stream of unlabelled passengers with imputers fitted on the labelled ones."""
    output_dir = _make_output_path(spark)
    preparation.publish_preprocessor(_load_labelled(spark, data_dir), output_dir)
    stream_df = read_table_stream(spark, data_dir, PASSENGERS_UNLABELLED)
    preprocessed_df = streams.prepare_passengers(
        stream_df, output_dir, output_dir
    ).catch_up()
    return preprocessed_df.select(
        "passenger_id",
        "title",
        "deck",
        "family_size",
        "age",
        "fare",
        "embarked",
        "fare_per_person",
    )
