"""Global prefix sums in key order, computed from per-partition totals and a single shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlark.functions.columns import constant_array, unique_column_name

_KEYS_PER_RANGE = 32


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioning of the sort keys into ``count`` ranges; ``number`` is a row's range index.

    Spark's range partitioner resamples its bounds on every run. These bounds are literals, so a
    row is assigned to the same range on every pass over the table and on every task retry.
    """

    keys: Sequence[Column]
    number: Column
    count: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[Column]) -> KeyRanges:
        """Build one range per shuffle partition, with roughly equal row counts. Nulls sort first."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sort_key = F.struct(
            *(column.alias(f"part_{index}") for index, column in enumerate(keys))
        )
        stride = max(1, df.count() // (num_partitions * _KEYS_PER_RANGE))
        sampled = df.where(F.pmod(F.xxhash64(sort_key), stride) == 0).agg(
            F.sort_array(F.collect_set(sort_key)).alias("keys")
        )
        step = F.ceil(F.size("keys") / num_partitions)
        boundary_keys = F.filter(
            "keys", lambda _, index: (index > 0) & (index % step == 0)
        )
        bounds_json, num_bounds = sampled.select(
            F.to_json(boundary_keys), F.size(boundary_keys)
        ).first()
        bounds = F.from_json(F.lit(bounds_json), sampled.schema["keys"].dataType)
        search_steps = F.array(
            *(F.lit(2**power) for power in range(num_bounds.bit_length(), -1, -1))
        )

        def bisect(position: Column, step_size: Column) -> Column:
            return F.when(
                sort_key >= F.get(bounds, position + step_size - 1),
                position + step_size,
            ).otherwise(position)

        return cls(keys, F.aggregate(search_steps, F.lit(0), bisect), num_bounds + 1)


@dataclass(frozen=True)
class PrefixSums:
    """The cumulative sum of each named integer weight at the start of every key range."""

    ranges: KeyRanges
    weights: Mapping[str, Column]
    before: Mapping[str, Sequence[int]]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[Column], weights: Mapping[str, Column]
    ) -> PrefixSums:
        """Sum the weights, which must be non-null, per range. Only these totals are shuffled and collected."""
        ranges = KeyRanges.of(df, keys)
        totals = {
            row[0]: row[1:]
            for row in df.groupBy(ranges.number)
            .agg(*map(F.sum, weights.values()))
            .collect()
        }
        ordered_totals = [
            totals.get(range_index, [0] * len(weights))
            for range_index in range(ranges.count)
        ]
        range_offsets = {
            name: list(accumulate(sums, initial=0))
            for name, sums in zip(weights, zip(*ordered_totals))
        }
        return cls(ranges, weights, range_offsets)

    def total(self, name: str) -> int:
        """Return the sum of a weight over the whole table."""
        return self.before[name][-1]

    def add_to(self, df: DataFrame, tie_breakers: Sequence[Column] = ()) -> DataFrame:
        """Sort the rows and add each weight's exclusive prefix sum as a column with the weight's name.

        ``df`` must have the same keys and weights as the DataFrame passed to :meth:`of`, but its
        other columns may differ. Rows with equal keys are ordered by ``tie_breakers``.
        """
        range_column = unique_column_name("range", df)
        window = Window.partitionBy(range_column).orderBy(
            *self.ranges.keys, *tie_breakers
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prefix_sums = {
            name: constant_array(self.before[name], "bigint")[F.col(range_column)]
            + F.sum(weight).over(running_window)
            - weight
            for name, weight in self.weights.items()
        }
        partitioned = df.withColumn(range_column, self.ranges.number).repartitionById(
            self.ranges.count, range_column
        )
        return partitioned.withColumns(prefix_sums).drop(range_column)
