"""Seeded random samples and folds of exact size.

Each row gets a pseudo-random draw: a 64-bit hash of the seed and its id. The hash is collision-free
for ``bigint`` ids, so the k lowest draws select exactly k rows regardless of row order or
partitioning. The k-th draw is found from histograms of hash prefixes; the split itself is then a
comparison with a constant and needs no shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.operators.execution import collect_bounded

DEFAULT_SEED = 42

_PREFIX_BITS = 12
_MAX_DRAWS_TO_COLLECT = 2**14
_MAX_PREFIX_COUNTS = 2**21


def random_sample_flag(
    df: DataFrame,
    id_column: str,
    size_fn: Callable[[int], int],
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a boolean column that is true for a random sample of exactly ``size_fn(n)`` of the n rows."""
    draw = F.xxhash64(F.lit(f"sample {seed}"), id_column)
    draws = df.select(F.lit(0).alias("stratum"), draw.alias("draw"))
    thresholds = find_draws_at_ranks(
        draws, lambda count: [size_fn(count) - 1] if size_fn(count) else []
    ).get(0)
    return draw <= thresholds[0] if thresholds else F.lit(False)


def assign_stratified_folds(
    df: DataFrame,
    id_column: str,
    label_column: str,
    num_folds: int,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a random zero-based fold number. Within each label, fold sizes differ by at most one."""
    draw = F.xxhash64(F.lit(f"folds {seed}"), id_column)
    draws = df.select(F.col(label_column).alias("stratum"), draw.alias("draw"))
    thresholds = find_draws_at_ranks(
        draws,
        lambda count: [
            math.ceil(Fraction(count * fold, num_folds)) - 1
            for fold in range(1, num_folds)
        ],
    )
    fold = F.lit(None).cast("int")
    for offset, stratum in enumerate(sorted(thresholds, key=str)):
        # Rotate the starting fold per label so that remainder rows do not all land in the first fold.
        fold_index = sum(
            ((draw > threshold).cast("int") for threshold in thresholds[stratum]),
            F.lit(offset),
        )
        fold = F.when(
            F.col(label_column).eqNullSafe(stratum), fold_index % num_folds
        ).otherwise(fold)
    return fold


class _RankSearch(NamedTuple):
    """Search state: the target draw is at ``rank`` among the ``size`` draws that start with ``prefix``."""

    stratum: Any
    prefix: int
    rank: int
    size: int


def find_draws_at_ranks(
    draws: DataFrame,
    ranks_fn: Callable[[int], Sequence[int]],
    draws_to_list: int = _MAX_DRAWS_TO_COLLECT,
) -> dict[Any, list[int]]:
    """For each ``stratum`` of n rows, return the ``draw`` at each zero-based rank in ``ranks_fn(n)``.

    This is a radix select: each scan resolves twelve more leading bits, until few enough draws remain to collect.
    """
    shift = 64 - _PREFIX_BITS
    histograms = _count_prefixes(draws.withColumn("parent", F.lit(0)), shift)
    searches = [
        _narrow_search(stratum, counts, rank)
        for (stratum, _), counts in histograms.items()
        for rank in ranks_fn(sum(counts.values()))
    ]
    while searches and shift:
        matches_prefix = F.col("parent").isin([search.prefix for search in searches])
        candidates = draws.withColumn("parent", F.shiftright("draw", shift)).where(
            matches_prefix
        )
        can_collect = max(search.size for search in searches) <= draws_to_list
        shift = 0 if can_collect else max(shift - _PREFIX_BITS, 0)
        histograms = _count_prefixes(candidates, shift)
        searches = [
            _narrow_search(stratum, histograms[stratum, prefix], rank)
            for stratum, prefix, rank, _ in searches
        ]
    draws_by_stratum = defaultdict(list)
    for search in searches:
        draws_by_stratum[search.stratum].append(search.prefix)
    return dict(draws_by_stratum)


def _count_prefixes(
    draws: DataFrame, shift: int
) -> dict[tuple[Any, int], dict[int, int]]:
    counts = draws.groupBy("stratum", "parent", F.shiftright("draw", shift)).count()
    histograms = defaultdict(dict)
    for stratum, parent, prefix, count in collect_bounded(
        counts, _MAX_PREFIX_COUNTS, "hash bins over all strata"
    ):
        histograms[stratum, parent][prefix] = count
    return histograms


def _narrow_search(stratum: Any, counts: dict[int, int], rank: int) -> _RankSearch:
    prefixes = sorted(counts)
    offsets = list(accumulate((counts[prefix] for prefix in prefixes), initial=0))
    index = bisect_right(offsets, rank) - 1
    return _RankSearch(
        stratum, prefixes[index], rank - offsets[index], counts[prefixes[index]]
    )
