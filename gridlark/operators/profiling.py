"""Data profiling: column completeness, summary statistics and value counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlark.functions.numeric import finite_or_null
from gridlark.functions.statistics import sample_stddev
from gridlark.operators.cleaning import has_valid_value
from gridlark.operators.execution import MAX_ROWS_PER_TASK
from gridlark.operators.joins import join_lookup
from gridlark.operators.ordering import add_row_numbers
from gridlark.operators.quantiles import exact_quantiles, estimate_quantiles
from gridlark.sources.records import from_records
from gridlark.sources.scratch import materialize


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Aggregate all columns in one pass and return one row per column, even for an empty DataFrame."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(value.alias(key) for key, value in build_aggregates(name).items()),
        )
        for name in columns
    ]
    return df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of present and missing values."""

    def build_aggregates(name: str) -> dict[str, Column]:
        row_count = F.count("*")
        valid_count = F.count_if(has_valid_value(df, name))
        return {
            "data_type": F.lit(df.schema[name].dataType.simpleString()),
            "row_count": row_count,
            "present": valid_count,
            "missing": row_count - valid_count,
            "any_missing": row_count > valid_count,
        }

    return _aggregate_per_column(df, df.columns, build_aggregates)


def describe(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quantiles of each column's finite values."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = finite_or_null(F.col(name).cast("double"))
        return {
            "n": F.count(value),
            "mean_value": F.avg(value),
            "std_value": sample_stddev(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    quantiles_df = exact_quantiles(
        unpivoted_df, "value", ["column_name"], probabilities
    ).drop("n")
    return (
        _aggregate_per_column(df, columns, build_aggregates)
        .join(quantiles_df, "column_name", "left")
        .select(
            "column_name",
            "n",
            "mean_value",
            "std_value",
            "min_value",
            *probabilities,
            "max_value",
        )
    )


def sketch_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return a single-pass ``estimate`` of each quantile ``q`` of each column, with the exact count ``n``."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    requested_quantiles = [
        (name, index, probability)
        for name in columns
        for index, probability in enumerate(probabilities)
    ]
    return (
        from_records(
            df.sparkSession,
            requested_quantiles,
            "column_name string, index int, q double",
        )
        .join(
            estimate_quantiles(unpivoted_df, "value", ["column_name"], probabilities),
            "column_name",
            "left",
        )
        .select(
            "column_name",
            "q",
            F.coalesce("n", F.lit(0)).alias("n"),
            F.get("estimates", "index").alias("estimate"),
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], values_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the ``count``, ``share`` and ``rank_no`` of each non-null ``category`` of each ``feature``.

    Categories are ranked by descending count, with ties broken by ascending category. Above
    ``values_per_task`` distinct values, ranking uses a distributed sort instead of a window function.
    """
    strings_df = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot([], list(columns), "feature", "category").dropna()
    counts_df = materialize(unpivoted_df.groupBy("feature", "category").count())
    order_by = [F.desc("count"), "category"]
    if counts_df.count() <= values_per_task:
        feature_window = Window.partitionBy("feature")
        ranked_df = counts_df.withColumns(
            {
                "total": F.sum("count").over(feature_window),
                "rank_no": F.row_number().over(feature_window.orderBy(*order_by)),
            }
        )
    else:
        numbered_df = add_row_numbers(counts_df, ["feature", *order_by], "place").rows
        feature_stats_df = numbered_df.groupBy("feature").agg(
            F.sum("count").alias("total"), F.min("place").alias("first")
        )
        ranked_df = join_lookup(
            numbered_df, materialize(feature_stats_df), ["feature"]
        ).withColumn("rank_no", (F.col("place") - F.col("first") + 1).cast("int"))
    return ranked_df.select(
        "feature",
        "category",
        "count",
        (F.col("count") / F.col("total")).alias("share"),
        "rank_no",
    )


def most_frequent_value(df: DataFrame, column: str) -> Any:
    """Return a column's mode (the smallest on a tie), or ``None`` if it has no valid values."""
    counts_df = (
        df.where(has_valid_value(df, column))
        .groupBy(F.col(column).alias("value"))
        .count()
    )
    top_row = counts_df.orderBy(F.desc("count"), "value").first()
    return top_row["value"] if top_row else None
