"""Detect, count and drop missing values. Null, NaN and infinities all count as missing."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.columns import all_of, any_of, as_column
from gridlark.functions.numeric import is_present


def has_valid_value(df: DataFrame, name: str) -> Column:
    """Return a condition that is true where the named column is not missing."""
    return is_present(name, df.schema[name].dataType)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace every NaN and infinity with null."""
    return df.select(
        *(
            F.when(has_valid_value(df, name), as_column(name)).alias(name)
            for name in df.columns
        )
    )


def drop_incomplete(
    df: DataFrame,
    columns: Sequence[str],
    allowed: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Keep rows that have a value in all of ``columns`` and match the ``allowed`` values, where specified."""
    presence_checks = [has_valid_value(df, name) for name in columns]
    allowlist_checks = [
        F.col(name).isin(*values) for name, values in (allowed or {}).items()
    ]
    return df.where(all_of(presence_checks + allowlist_checks))


def filter_all_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which all of ``columns`` are missing."""
    return df.where(~any_of(has_valid_value(df, name) for name in columns))


def _violation_conditions(
    df: DataFrame, columns: Sequence[str], allowed: Mapping[str, Collection[str]]
) -> dict[str, tuple[Column, Column]]:
    """Map each column to two conditions: its value is missing, and its value is not in ``allowed``."""
    unlisted = {
        name: F.col(name).isNotNull() & ~F.col(name).isin(*values)
        for name, values in allowed.items()
    }
    return {
        name: (~has_valid_value(df, name), unlisted.get(name, F.lit(False)))
        for name in columns
    }


def incomplete_reason(
    df: DataFrame, columns: Sequence[str], allowed: Mapping[str, Collection[str]]
) -> Column:
    """Return the reason :func:`drop_incomplete` would drop each row, or null for valid rows."""
    reasons = [
        F.when(missing, f"missing {name}").when(unlisted, f"unlisted {name}")
        for name, (missing, unlisted) in _violation_conditions(
            df, columns, allowed
        ).items()
    ]
    return F.nullif(F.concat_ws(", ", *reasons), F.lit(""))


def audit_missing_values(
    df: DataFrame, columns: Sequence[str], allowed: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count the violations that :func:`drop_incomplete` would drop, in a single pass.

    The result has one ``scope`` per column, then ``all_cells`` for their sum and ``all_rows`` for the
    affected rows. Each has a ``missing``, ``unlisted`` and ``unusable`` count.
    """
    violations = _violation_conditions(df, columns, allowed)

    def count_violations(missing: Column, unlisted: Column) -> list[Column]:
        return [
            F.count_if(missing),
            F.count_if(unlisted),
            F.count_if(missing | unlisted),
        ]

    counts_by_scope = {
        name: count_violations(*conditions) for name, conditions in violations.items()
    }
    counts_by_scope["all_cells"] = [
        sum(per_column) for per_column in zip(*counts_by_scope.values())
    ]
    counts_by_scope["all_rows"] = count_violations(
        *(any_of(per_column) for per_column in zip(*violations.values()))
    )
    audit_rows = [
        F.struct(F.lit(scope), *counts) for scope, counts in counts_by_scope.items()
    ]
    audit_df = df.agg(F.array(*audit_rows).alias("lines")).select(F.inline("lines"))
    return audit_df.toDF("scope", "missing", "unlisted", "unusable")


def align_columns(df: DataFrame, columns: Sequence[str], fill: float = 0) -> DataFrame:
    """Select exactly ``columns``, in order, using ``fill`` for any that ``df`` lacks."""
    return df.select(
        *(
            as_column(name) if name in df.columns else F.lit(fill).alias(name)
            for name in columns
        )
    )
