"""Aggregates and statistical functions that Spark lacks or computes slightly differently."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlark.functions.columns import ColumnLike, as_column

_QUADRATURE_STEP = 1 / 16
_QUADRATURE_LIMIT = 800


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows in a group that satisfy the condition."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def sample_variance(column: ColumnLike) -> Column:
    """Aggregate function: return the sample variance, or null for fewer than two values.

    A constant column returns exactly 0. Merging partial aggregates can otherwise leave it with a
    variance near 1e-30, which would be mistaken for a valid divisor.
    """
    variance = F.when(F.min(column) < F.max(column), F.var_samp(column)).otherwise(0.0)
    return F.when(F.count(column) > 1, variance)


def sample_stddev(column: ColumnLike) -> Column:
    """Aggregate function: return the square root of :func:`sample_variance`."""
    return F.sqrt(sample_variance(column))


def slope(values: ColumnLike, length: int) -> Column:
    """Return the least-squares slope of an array against its indices, or null if its size is not ``length``."""
    series = as_column(values)
    mean_index = (length - 1) / 2
    cross_products = F.transform(
        series, lambda value, index: (index - mean_index) * (value - series[0])
    )
    total = F.aggregate(cross_products, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(series) == length, total / (length * (length**2 - 1) / 12))


def student_t_p_value(statistic: ColumnLike, degrees_of_freedom: ColumnLike) -> Column:
    """Return the two-sided p-value under Student's t distribution.

    Craig's polar form of the normal tail, averaged over the chi-square variance, gives

        p = 1/pi * integral of (1 + t^2 (1 + e^(2u)) / dof)^(-dof/2) / cosh(u) du

    over the real line. The integrand is positive and smooth, so the trapezoid rule keeps full
    relative precision for tiny p and for the trillions of degrees of freedom of a large table,
    where differences of log-gamma values lose precision.
    """
    t = as_column(statistic)
    dof = as_column(degrees_of_freedom)

    def add_quadrature_term(acc: Column, node: Column) -> Column:
        u = node * _QUADRATURE_STEP
        return acc + F.exp(
            -dof / 2 * F.log1p(t * t * (1 + F.exp(2 * u)) / dof)
        ) / F.cosh(u)

    nodes = F.sequence(F.lit(-_QUADRATURE_LIMIT), F.lit(_QUADRATURE_LIMIT))
    return F.aggregate(
        nodes,
        F.lit(0.0),
        add_quadrature_term,
        lambda total: F.when(
            total.isNotNull(), F.least(total * (_QUADRATURE_STEP / math.pi), F.lit(1.0))
        ),
    )
