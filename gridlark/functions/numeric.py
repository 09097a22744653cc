"""Missing-value checks, rounding, scaling and binning for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from gridlark.functions.columns import ColumnLike, as_column


def is_finite(column: ColumnLike) -> Column:
    """Return true unless the value is null, NaN or infinite. Supports Parquet predicate pushdown."""
    value = as_column(column)
    # Spark orders NaN above infinity, so the upper bound excludes it too.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(column: ColumnLike) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    value = as_column(column)
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def is_present(column: ColumnLike, data_type: DataType) -> Column:
    """Return true for finite floating-point values and for non-null values of any other type."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return is_finite(column)
    return as_column(column).isNotNull()


def round_half_even(column: ColumnLike, decimals: int) -> Column:
    """Round half to even by scaling, rounding to an integer and scaling back, all in double precision."""
    scale = 10.0**decimals
    return F.rint(as_column(column) * scale) / scale


def grid_index(column: ColumnLike, cells_per_unit: float) -> Column:
    """Return the index of the nearest grid line, ties to even. Indices saturate at the bigint limits."""
    return F.floor(F.rint(as_column(column) * float(cells_per_unit)))


def min_max_scale(column: ColumnLike, low: float | None, high: float | None) -> Column:
    """Return ``(value - low) / (high - low)``, or null if the range is zero or unknown."""
    lower_bound = F.lit(low).cast("double")
    upper_bound = F.lit(high).cast("double")
    return F.try_divide(as_column(column) - lower_bound, upper_bound - lower_bound)


def relative_shortfall(column: ColumnLike, high: float | None) -> Column:
    """Return ``1 - value / high``, the relative gap to the maximum, or null if ``high`` is 0 or unknown."""
    return 1 - F.try_divide(as_column(column), F.lit(high).cast("double"))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def equal_width_edges(low: float, high: float, num_bins: int) -> list[float]:
    """Return the ``num_bins + 1`` edges of equal-width, right-closed bins covering ``low`` to ``high``.

    The first edge is lowered by 0.1% of the range so that ``low`` is included. If ``low`` equals
    ``high``, the range is instead widened by 0.1% of its magnitude on each side.
    """
    lower_padding = (high - low) * 0.001
    if low == high:
        margin = abs(low) * 0.001 if low else 0.001
        low, high = low - margin, high + margin
    bin_width = (high - low) / num_bins
    return [
        low - lower_padding,
        *(low + index * bin_width for index in range(1, num_bins)),
        high,
    ]


def bin_index(column: ColumnLike, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the value's right-closed bin, as defined by ``edges``."""
    value = as_column(column)
    return sum(
        ((value > edge).cast("int") for edge in edges[1:-1]),
        F.when(value.isNotNull(), 0),
    )
