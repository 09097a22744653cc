"""Recode and extract categorical values. All comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlark.functions.columns import ColumnLike, as_column


def recode(
    column: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up each value in ``mapping``, returning ``default`` for nulls and unmapped values."""
    if not mapping:
        return F.lit(default)
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup, as_column(column)), F.lit(default))


def replace_values(column: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Replace the values listed in ``mapping`` and leave all others unchanged."""
    return recode(column, mapping, default=as_column(column))


def indicator(column: ColumnLike, level: Any) -> Column:
    """Return 1 if the value equals ``level`` and 0 otherwise, using null-safe equality."""
    return as_column(column).eqNullSafe(level).cast("int")


def extract_first_match(column: ColumnLike, pattern: str) -> Column:
    """Return the first capture group of the first regex match, or null if there is none."""
    return F.nullif(F.regexp_extract(column, pattern, 1), F.lit(""))


def first_character(column: ColumnLike, default: str) -> Column:
    """Return the first code point of a string, or ``default`` if the string is null or empty."""
    return F.coalesce(F.nullif(F.substring(column, 1, 1), F.lit("")), F.lit(default))


def argmax_label(scores: Mapping[Any, Column]) -> Column:
    """Return the label with the highest score, breaking ties by lowest label."""
    max_score = F.greatest(*scores.values(), F.lit(None))
    return F.coalesce(
        *(F.when(scores[label] == max_score, label) for label in sorted(scores))
    )
