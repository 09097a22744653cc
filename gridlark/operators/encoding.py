"""Numeric scaling and categorical encoding, fitted once and applied to new data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import count
from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridlark.functions.categories import indicator, recode
from gridlark.functions.numeric import finite_or_null
from gridlark.operators.execution import collect_bounded
from gridlark.operators.quantiles import exact_quantiles
from gridlark.operators.stages import ColumnStage, Stage, param

FEATURES_COLUMN = "features"
MAX_LEVELS = 10_000

_MOMENT_DIGITS = 10


def collect_distinct_levels(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_LEVELS
) -> dict[str, list[Any]]:
    """Collect each column's distinct non-null values in one pass, sorted ascending (strings by code point).

    Every level becomes a column or vector slot, so more than ``limit`` levels raises an error.
    """
    if not columns:
        return {}
    levels_df = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(F.count("*"))
        .select(*columns)
    )
    return _extract_levels(
        collect_bounded(
            levels_df.dropna("all"), limit, f"levels of {', '.join(columns)}"
        ),
        columns,
    )


def _extract_levels(
    rows: Sequence[Row], columns: Sequence[str]
) -> dict[str, list[Any]]:
    return {
        name: sorted(row[name] for row in rows if row[name] is not None)
        for name in columns
    }


def level_indicators(levels: Mapping[str, Sequence[Any]]) -> list[Column]:
    """Return a 0/1 indicator per column and level. Null and unseen values encode as all zeros."""
    return [
        indicator(name, level) for name, values in levels.items() for level in values
    ]


def level_names(levels: Mapping[str, Sequence[Any]]) -> list[str]:
    """Return the ``column_level`` names in the same order as :func:`level_indicators`."""
    return [f"{name}_{level}" for name, values in levels.items() for level in values]


def dummy_names(prefix: str, levels: Sequence[Any]) -> dict[Any, str]:
    """Map each level to a unique ``prefix_level`` column name.

    Spark column names are case-insensitive, so when levels such as ``S`` and ``s`` collide,
    the later one gets a numeric suffix.
    """
    names: dict[Any, str] = {}
    used_names: set[str] = set()
    for level in levels:
        candidates = (
            f"{prefix}_{level}" + (f"_{suffix}" if suffix > 1 else "")
            for suffix in count(1)
        )
        names[level] = next(
            name for name in candidates if name.casefold() not in used_names
        )
        used_names.add(names[level].casefold())
    return names


def with_dummies(df: DataFrame, column: str, names: Mapping[Any, str]) -> DataFrame:
    """One-hot encode ``column``, replacing it with one 0/1 column per level in ``names``."""
    return df.select(
        "*", *(indicator(column, level).alias(name) for level, name in names.items())
    ).drop(column)


def scaled_column_name(column: str) -> str:
    """Return the name of the :class:`StandardizerModel` output column for ``column``."""
    return f"{column}_z"


class Standardizer(Stage, Estimator):
    """Fits each column's mean and population standard deviation. MLlib's scaler uses the sample standard deviation."""

    inputs = param("inputs", "numeric columns to standardize")

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        return _build_standardizer_model(
            dataset.agg(_moments(self.get("inputs"))).first()[0].asDict()
        )


def _moments(columns: Sequence[str]) -> Column:
    """Aggregate each column's finite values into a struct of means and population standard deviations."""

    def mean_and_stddev(name: str) -> Column:
        value = finite_or_null(F.col(name).cast("double"))
        has_variance = (F.min(value) < F.max(value)) & (F.stddev_pop(value) > 0)
        mean = F.when(has_variance, F.avg(value)).otherwise(F.min(value))
        return F.array(
            mean, F.when(has_variance, F.stddev_pop(value)).otherwise(0.0)
        ).alias(name)

    return F.struct(*map(mean_and_stddev, columns))


def _build_standardizer_model(
    moments: Mapping[str, Sequence[float | None]],
) -> StandardizerModel:
    return StandardizerModel(
        means={name: mean for name, (mean, _) in moments.items()},
        deviations={name: stddev for name, (_, stddev) in moments.items()},
    )


class StandardizerModel(ColumnStage):
    """Adds z-scores as ``<column>_z``. Zero-variance columns are only centred, and missing values become null."""

    means = param("means", "mean by column")
    deviations = param("deviations", "population standard deviation by column")

    def columns(self) -> dict[str, Column]:
        stddevs = self.get("deviations")
        return {
            scaled_column_name(name): (
                finite_or_null(F.col(name).cast("double")) - F.lit(mean)
            )
            / (stddevs[name] or 1.0)
            for name, mean in self.get("means").items()
        }


class FeatureEncoder(Stage, Estimator):
    """Fits scaling statistics and category levels in one pass, producing a standardizer and an assembler.

    Means and standard deviations are rounded to ``_MOMENT_DIGITS`` significant digits. Further digits
    depend on summation order and could move a row across a decision tree's split threshold.
    """

    numeric = param("numeric", "columns that enter the vector standardized")
    categorical = param("categorical", "columns that get one 0/1 slot per level")

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        numeric = self.get("numeric")
        categorical = self.get("categorical")
        grouped = dataset.groupingSets(
            [[], *([name] for name in categorical)], *categorical
        )
        is_total = F.grouping_id() == 2 ** len(categorical) - 1
        summary_df = grouped.agg(
            is_total.alias("_is_total"), _moments(numeric).alias("_moments")
        )
        summary_rows = collect_bounded(
            summary_df, MAX_LEVELS, f"levels of {', '.join(categorical)}"
        )
        moments = next(
            (row._moments for row in summary_rows if row._is_total),
            dict.fromkeys(numeric, (None, 0.0)),
        )
        rounded_moments = {
            name: [*map(_round_moment, moments[name])] for name in numeric
        }
        assembler = FeatureAssembler(
            numeric=[*map(scaled_column_name, numeric)],
            levels=_extract_levels(summary_rows, categorical),
        )
        return PipelineModel([_build_standardizer_model(rounded_moments), assembler])


def _round_moment(moment: float | None) -> float | None:
    return None if moment is None else float(f"{moment:.{_MOMENT_DIGITS}g}")


class FeatureAssembler(ColumnStage):
    """Adds the ``features`` vector: the numeric columns, followed by a one-hot slot for every known level.

    Models do not accept nulls, so missing numeric values are imputed with 0, the mean of a standardized column.
    """

    numeric = param("numeric", "columns that enter the vector as they are")
    levels = param("levels", "ascending levels by categorical column")

    def slot_names(self) -> list[str]:
        """Return the feature names in vector order."""
        return [*self.get("numeric"), *level_names(self.get("levels"))]

    def hot_slots(self) -> Column:
        """Return the indices of each row's active one-hot slots, in ascending order."""
        slot_indices = count(len(self.get("numeric")))
        active_indices = [
            recode(name, dict(zip(values, slot_indices)))
            for name, values in self.get("levels").items()
        ]
        return F.array_compact(F.array(*active_indices).cast("array<int>"))

    def vector(self, missing: float = 0.0) -> Column:
        """Build the feature vector, filling null numeric values with ``missing``."""
        numeric_features = [
            F.coalesce(name, F.lit(missing)) for name in self.get("numeric")
        ]
        return array_to_vector(
            F.array(*numeric_features, *level_indicators(self.get("levels"))).cast(
                "array<double>"
            )
        )

    def columns(self) -> dict[str, Column]:
        return {FEATURES_COLUMN: self.vector()}


def fit_quantile_bucketizer(
    df: DataFrame, columns: Mapping[str, str], bins: int
) -> Bucketizer:
    """Fit a bucketizer that splits at exact quantiles. ``columns`` maps input columns to output columns."""
    unpivoted_df = df.unpivot([], list(columns), "column", "value")
    quantiles_df = exact_quantiles(
        unpivoted_df,
        "value",
        ["column"],
        {f"edge_{edge}": edge / bins for edge in range(1, bins)},
    )
    edges = {name: inner_edges for name, _, *inner_edges in quantiles_df.collect()}
    splits = [
        sorted({-math.inf, *edges.get(name, [0.0]), math.inf}) for name in columns
    ]
    return Bucketizer(
        splitsArray=splits, inputCols=list(columns), outputCols=list(columns.values())
    )
