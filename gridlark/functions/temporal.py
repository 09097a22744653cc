"""Expressions for ``timestamp_ntz`` columns, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlark.functions.columns import ColumnLike, as_column

# Morning and evening rush hours, as hours of the day.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)


def rush_hour(timestamp: ColumnLike, hours: Sequence[int] = RUSH_HOURS) -> Column:
    """Return 1 if the timestamp falls in a rush hour on any day of the week, otherwise 0."""
    return F.hour(timestamp).isin(*hours).cast("int")


def truncate_to_hour(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts times in a daylight-saving gap."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))
