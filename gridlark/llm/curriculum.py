"""Curriculum data mixing with source weights that change during training.

A schedule gives a source's weight at evenly spaced knots from the start to the end of training,
with linear interpolation between them. Its integral is the source's cumulative token demand. Each
document is scheduled at the training progress where that demand reaches its token offset. Sorting
all documents by progress yields a stream whose local mix follows the schedules.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.columns import ColumnLike, as_column, unique_column_name
from gridlark.llm.prefix_sums import PrefixSums
from gridlark.llm.tasks import join_small_lookup
from gridlark.llm.words import word_count
from gridlark.operators.execution import collect_bounded
from gridlark.sources.records import from_records
from gridlark.sources.scratch import materialize, scratch_scope

Source = str | None
Schedules = Mapping[Source, Sequence[float]]

MAX_SOURCES = 100_000


@dataclass(frozen=True)
class MixPlan:
    """The document selection and schedule for a training run.

    ``plan`` has one row per distinct document, with its ``id``, ``source`` and ``size``, its input
    row count (``rows``), its source's ``source_size`` and ``target``, and ``due``, an array of the
    training progress (0 to 1) at each use of the document.
    """

    docs: DataFrame
    plan: DataFrame
    id_column: str
    row_hash: Column

    def in_training_order(self) -> DataFrame:
        """Return one row per document use in training order, adding ``size``, ``epoch``, ``progress`` and ``position``.

        ``position`` is the document's token offset in the stream. Ties in ``progress`` are broken
        by ascending id. Existing columns with these four names are overwritten and all others are
        preserved.
        """
        hash_col, size_col, due_col = (
            unique_column_name(name, self.docs) for name in ("row_hash", "size", "due")
        )
        selected_df = self.plan.where(F.size("due") > 0).select(
            "id", "row_hash", "size", "due"
        )
        planned_df = join_small_lookup(
            self.docs.withColumn(hash_col, self.row_hash),
            selected_df.toDF(self.id_column, hash_col, size_col, due_col),
            [self.id_column, hash_col],
            "inner",
            F.lit(1),
        )
        exploded_df = _explode_epochs(
            planned_df.withColumn("size", F.col(size_col)), due_col
        )
        return self._positioned(exploded_df, [self.id_column, hash_col, "epoch"]).drop(
            hash_col, size_col
        )

    def takes(self) -> DataFrame:
        """Return token usage for every input row, including duplicate and unused rows, without reading the text.

        The result has the plan's ``id``, ``source``, ``size``, ``source_size`` and ``target``, plus
        ``taken`` (tokens used across all epochs) and ``positions`` (the row's offsets in the stream).
        """
        plan_cols = ["id", "source", "size", "source_size", "target"]
        rows_df = self._each_row()
        ordered_df = self._positioned(
            _explode_epochs(rows_df, "due"), ["id", "row_hash", "epoch", "repeat"]
        )
        used_df = ordered_df.groupBy(*plan_cols, "row_hash", "repeat").agg(
            F.sum("size").alias("taken"),
            F.sort_array(F.collect_list("position")).alias("positions"),
        )
        unused_df = rows_df.where(F.size("due") == 0).select(
            *plan_cols, F.lit(0), F.array()
        )
        return used_df.drop("row_hash", "repeat").union(unused_df)

    def _each_row(self) -> DataFrame:
        return self.plan.withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows")))

    def _positioned(self, df: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
        """Range-partition and sort by ``progress``, then add ``position``. Range bounds use only the plan."""
        prefix_sums = PrefixSums.of(
            _explode_epochs(self._each_row(), "due"),
            [F.col("progress")],
            {"position": F.col("size")},
        )
        return prefix_sums.add_to(df, [*map(as_column, tie_breakers)])


def _explode_epochs(df: DataFrame, due_col: str) -> DataFrame:
    other_cols = map(as_column, df.drop(due_col, "epoch", "progress").columns)
    return df.select(*other_cols, F.posexplode(due_col).alias("epoch", "progress"))


def plan_mix(
    docs: DataFrame,
    schedules: Schedules | Callable[[Sequence[Source]], Schedules],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
    size: ColumnLike | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> MixPlan:
    """Plan a data mix with a budget of ``budget_share`` times the corpus token count.

    ``size`` is the token count per document and defaults to the word count. ``schedules`` is a
    mapping from source to schedule, or a callable that builds one from the distinct sources, sorted
    by code point with null last. The budget is allocated in proportion to mean weight. Each source
    is capped at ``max_epochs`` times its size, any excess is redistributed to the other sources,
    and each schedule is scaled to its source's target. A source's documents repeat in the same
    seeded order every epoch, and its target is met to within half a document.

    Null is a valid source. Sources without a schedule and documents without tokens (such as null
    texts) are never selected. Ids may be null or duplicated; duplicate rows all count and are
    selected together. Documents are never truncated, and empty input produces an empty mix.
    Raises an error if there are more than ``MAX_SOURCES`` sources.
    """
    source = as_column(source_column).cast("string")
    text = as_column(text_column)
    num_tokens = (
        word_count(text)
        if size is None
        else F.greatest(as_column(size).cast("bigint"), F.lit(0))
    )
    row_hash = F.xxhash64(
        F.lit(seed),
        as_column(id_column),
        source.isNull(),
        source,
        text if size is None else num_tokens,
    )
    with scratch_scope() as scope:
        sizes_df = docs.select(as_column(id_column), source, row_hash, num_tokens).toDF(
            "id", "source", "row_hash", "size"
        )
        distinct_df = materialize(
            sizes_df.groupBy(*sizes_df.columns).agg(F.count("*").alias("rows"))
        )
        total_tokens = F.col("size") * F.col("rows")
        sizes = dict(
            collect_bounded(
                distinct_df.groupBy("source").agg(F.sum(total_tokens)),
                MAX_SOURCES,
                "sources",
            )
        )
        sizes = {
            name: sizes[name]
            for name in sorted(sizes, key=lambda name: (name is None, name))
        }
        resolved_schedules = (
            schedules(list(sizes)) if callable(schedules) else schedules
        )
        curves_df = from_records(
            docs.sparkSession,
            _build_demand_curves(
                sizes,
                resolved_schedules,
                budget_share * sum(sizes.values()),
                max_epochs,
            ),
            "source string, source_start bigint, source_size bigint, target double,"
            " rates array<double>, demand array<double>",
        )
        sort_keys = [F.col("source").isNull(), F.col("source"), F.col("row_hash")]
        offsets_df = PrefixSums.of(
            distinct_df, sort_keys, {"start": total_tokens}
        ).add_to(distinct_df, [F.col("id")])
        midpoint = F.col("start") - F.col("source_start") + total_tokens / 2
        epoch_offsets = F.array(
            *(midpoint + epoch * F.col("source_size") for epoch in range(max_epochs))
        )
        used_offsets = F.filter(
            epoch_offsets,
            lambda offset: (offset < F.col("target")) & (F.col("size") > 0),
        )
        scheduled_df = join_small_lookup(offsets_df, curves_df, ["source"]).withColumn(
            "due", F.transform(used_offsets, _invert_cumulative_demand)
        )
        plan_df = scope.keep(
            scheduled_df.select(*distinct_df.columns, "source_size", "target", "due")
        )
    return MixPlan(docs, plan_df, id_column, row_hash)


def allocate_capped_budget(
    weights: Mapping[Source, float], caps: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate a budget in proportion to weight, redistributing any excess over a source's cap to the others."""
    active_sources = sorted(
        (name for name in weights if weights[name] > 0),
        key=lambda name: caps[name] / weights[name],
    )
    remaining_weights = list(
        accumulate(weights[name] for name in reversed(active_sources))
    )
    targets = dict.fromkeys(weights, 0.0)
    for name, remaining_weight in zip(active_sources, reversed(remaining_weights)):
        targets[name] = min(
            float(caps[name]), budget * weights[name] / remaining_weight
        )
        budget -= targets[name]
    return targets


def _build_demand_curves(
    sizes: Mapping[Source, int], schedules: Schedules, budget: float, max_epochs: int
) -> list[tuple]:
    """Return each source's name, start offset, size, target, rate per knot and cumulative demand per segment start."""
    knots = {name: [*map(float, schedules.get(name, [0]))] for name in sizes}
    if not all(
        weights and all(0 <= weight < math.inf for weight in weights)
        for weights in knots.values()
    ):
        raise ValueError("a schedule needs weights that are finite and not negative")
    knots = {
        name: weights * 2 if len(weights) == 1 else weights
        for name, weights in knots.items()
    }
    integrals = {
        name: [
            *accumulate(
                (
                    (left + right) / 2 / (len(weights) - 1)
                    for left, right in pairwise(weights)
                ),
                initial=0.0,
            )
        ]
        for name, weights in knots.items()
    }
    mean_weights = {name: integral[-1] for name, integral in integrals.items()}
    targets = allocate_capped_budget(
        mean_weights, {name: max_epochs * size for name, size in sizes.items()}, budget
    )
    curves = []
    for (name, size), start in zip(
        sizes.items(), accumulate(sizes.values(), initial=0)
    ):
        scale = targets[name] / mean_weights[name] if mean_weights[name] else 0.0
        rates, demand = (
            [scale * value for value in values]
            for values in (knots[name], integrals[name][:-1])
        )
        curves.append((name, start, size, targets[name], rates, demand))
    return curves


def _invert_cumulative_demand(offset: Column) -> Column:
    """Return the training progress at which a source's piecewise-quadratic cumulative demand reaches ``offset``."""
    num_segments = F.size("demand")
    segment = F.size(F.filter("demand", lambda demand: demand < offset)) - 1
    rate = F.get("rates", segment)
    next_rate = F.get("rates", segment + 1)
    remaining = (offset - F.get("demand", segment)) * num_segments
    rate_at_offset = F.sqrt(
        F.greatest(rate * rate + 2 * (next_rate - rate) * remaining, F.lit(0.0))
    )
    return (
        segment
        + F.least(F.try_divide(2 * remaining, rate + rate_at_offset), F.lit(1.0))
    ) / num_segments
