"""Title, deck and family features, implemented as three pipeline stages that only add columns."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.categories import (
    extract_first_match,
    first_character,
    replace_values,
)
from gridlark.functions.numeric import finite_or_null
from gridlark.operators.stages import ColumnStage

# A title is a word between a space and a full stop. Rare titles share one category, and variants are normalized.
TITLE_PATTERN = r" ([A-Za-z]+)\."
RARE_TITLES = (
    "Lady",
    "Countess",
    "Capt",
    "Col",
    "Don",
    "Dr",
    "Major",
    "Rev",
    "Sir",
    "Jonkheer",
    "Dona",
)
TITLE_VARIANTS = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}
UNKNOWN_DECK = "U"


class TitleFeature(ColumnStage):
    """Adds ``title``, extracted from ``full_name``; null if the name has no title."""

    def columns(self) -> dict[str, Column]:
        title_mapping = dict.fromkeys(RARE_TITLES, "Rare") | TITLE_VARIANTS
        return {
            "title": replace_values(
                extract_first_match("full_name", TITLE_PATTERN), title_mapping
            )
        }


class DeckFeature(ColumnStage):
    """Adds ``deck``, the first character of ``cabin``."""

    def columns(self) -> dict[str, Column]:
        return {"deck": first_character("cabin", UNKNOWN_DECK)}


class FamilyFeatures(ColumnStage):
    """Adds ``family_size``, ``is_alone`` and ``fare_per_person``."""

    def columns(self) -> dict[str, Column]:
        family_size = F.col("sibsp") + F.col("parch") + 1
        return {
            "family_size": family_size,
            "is_alone": (family_size == 1).cast("int"),
            "fare_per_person": finite_or_null(F.try_divide("fare", family_size)),
        }


def build_feature_stages() -> list[ColumnStage]:
    """Return the three feature stages, for use in a ``Pipeline``."""
    return [TitleFeature(), DeckFeature(), FamilyFeatures()]


def with_features(passengers: DataFrame) -> DataFrame:
    """Add all features. Missing values are not imputed, so a null ``fare`` gives a null ``fare_per_person``."""
    return PipelineModel(build_feature_stages()).transform(passengers)


def union_passengers(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Union both DataFrames by column name, adding a ``labelled`` flag that identifies each row's source."""
    flagged_labelled = labelled.select(F.lit(True).alias("labelled"), "*")
    flagged_unlabelled = unlabelled.select(F.lit(False).alias("labelled"), "*")
    return flagged_labelled.unionByName(flagged_unlabelled, allowMissingColumns=True)
