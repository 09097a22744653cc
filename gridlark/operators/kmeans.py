"""K-means that fits multiple initializations and values of k in shared passes over the data.

MLlib fits one initialization for one k at a time, so an elbow curve with ten initializations would
scan the table thousands of times. Here every run is initialized with greedy k-means++ and refined
with Lloyd's algorithm, both on the full dataset, but each scan is shared by all unconverged runs.

Rows are sorted for spatial locality and grouped into small bounding boxes. A box that lies entirely in
one cluster contributes its precomputed totals, and only boxes on a cluster boundary are evaluated row by
row (Kanungo et al., 2002). The result is the same, and the fraction of boundary rows shrinks as the data grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.categories import argmax_label
from gridlark.functions.columns import constant_array
from gridlark.operators.matrices import cached_blocks, reduce_blocks
from gridlark.operators.splits import DEFAULT_SEED

TOLERANCE = 1e-4
MAX_PASSES = 300

_CANDIDATES = 4
_BLOCK_ROWS = 131_072
_BOX_ROWS = 64
_CHUNK_ROWS = 4096
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 4_000_000
_ROUNDING_TOLERANCE = 1e-9

# Blocks are cached on executors, so the type must be deserializable without this package installed.
Block = SimpleNamespace


class Clustering(NamedTuple):
    """A k-means result: centres sorted by cluster mean, the point count and the inertia (sum of squared distances).

    ``start_inertias`` holds the inertia of each initialization, computed over all rows.
    """

    centres: np.ndarray
    points: int
    inertia: float
    start_inertias: tuple[float, ...] = ()


def fit_kmeans(
    rows: DataFrame,
    id_column: str,
    feature_columns: Sequence[str],
    cluster_counts: Sequence[int],
    n_init: int = 10,
    seed: int = DEFAULT_SEED,
    tolerance: float = TOLERANCE,
) -> dict[int, Clustering]:
    """Return the best of ``n_init`` runs for each k in ``cluster_counts``, fitted on standardized ``feature_columns``.

    A run stops when the sum of its squared centre shifts is at most ``tolerance``, or after
    ``MAX_PASSES``. The best run is then refined to a tenth of that tolerance. Initial centres are
    sampled by a hash of the id, so they do not depend on the storage layout. Each k is capped at
    the number of distinct points. Inertia never increases with k.
    """
    row_count = rows.count()
    if not row_count:
        return {}
    # Each row's random key is stored as the first element of a double array, so it is limited to 53 bits.
    random_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"clusters {seed}"), id_column), 11
    )
    vectors_df = _sort_by_z_order(
        rows.select(random_key, *feature_columns), row_count
    ).select(F.array("*").cast("array<double>"))
    rng = np.random.default_rng(seed)
    with cached_blocks(vectors_df, _BLOCK_ROWS, _build_bounding_boxes) as blocks:
        initial_centres = _add_centres(
            blocks,
            np.empty((n_init, 0, len(feature_columns))),
            max(cluster_counts),
            rng,
        )
        k_values = sorted({min(k, initial_centres.shape[1]) for k in cluster_counts})
        all_runs = _run_lloyd(
            blocks,
            [centres[:k] for k in k_values for centres in initial_centres],
            tolerance,
        )
        runs_by_k = [
            all_runs[offset : offset + n_init]
            for offset in range(0, len(all_runs), n_init)
        ]
        best_centres = [
            min(runs, key=lambda fit: fit.inertia).centres for runs in runs_by_k
        ]
        fits = {
            k: fit._replace(start_inertias=tuple(run.inertia for run in runs))
            for k, fit, runs in zip(
                k_values, _run_lloyd(blocks, best_centres, tolerance / 10), runs_by_k
            )
        }
        for previous_k, k in pairwise(k_values):
            if fits[k].inertia > fits[previous_k].inertia:
                extended_centres = _add_centres(
                    blocks, fits[previous_k].centres[None], k, rng
                )
                (refit,) = _run_lloyd(blocks, extended_centres, tolerance / 10)
                fits[k] = refit._replace(start_inertias=fits[k].start_inertias)
    return fits


def nearest_centre(feature_columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each row."""

    def negative_squared_distance(centre: Sequence[float]) -> Column:
        offsets = [
            F.col(name) - coordinate
            for name, coordinate in zip(feature_columns, centre, strict=True)
        ]
        return -sum(offset * offset for offset in offsets)

    return argmax_label(
        dict(enumerate(map(negative_squared_distance, centres.tolist())))
    )


def _sort_by_z_order(points_df: DataFrame, size: int) -> DataFrame:
    """Sort (random key, coordinates) rows along a Z-order curve. The key spreads duplicate points across partitions."""
    axes = [f"axis_{index}" for index in range(len(points_df.columns) - 1)]
    # Interleave each cell index in two halves via a lookup table; an expression per bit would be too large to compile.
    half_bits = min(8, 31 // len(axes))
    spread_bits = [
        sum((value >> bit & 1) << bit * len(axes) for bit in range(half_bits))
        for value in range(2**half_bits)
    ]
    lookup_table = constant_array(spread_bits, "bigint")
    z_value = F.lit(0)
    cells = {
        f"cell_{axis}": F.expr(
            f"int(({axis} / (1 + abs({axis})) + 1) / 2 * {4**half_bits - 1})"
        )
        for axis in axes
    }
    for axis_index, cell in enumerate(map(F.col, cells)):
        upper_bits = F.get(lookup_table, F.shiftright(cell, half_bits))
        lower_bits = F.get(lookup_table, cell % 2**half_bits)
        z_value += F.shiftleft(
            upper_bits, half_bits * len(axes) + axis_index
        ) + F.shiftleft(lower_bits, axis_index)
    num_cores = points_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(
            size // _MIN_ROWS_PER_TASK,
            num_cores * math.ceil(size / num_cores / _MAX_ROWS_PER_TASK),
        ),
    )
    indexed_df = (
        points_df.toDF("draw", *axes)
        .withColumns(cells)
        .select("draw", *axes, z_value.alias("curve"))
    )
    return (
        indexed_df.repartitionByRange(num_partitions, "curve", "draw")
        .sortWithinPartitions("curve", "draw")
        .drop("curve")
    )


def _build_bounding_boxes(rows: np.ndarray) -> Block:
    """Group consecutive ``rows`` into boxes with ``totals`` and ``low``/``high`` corners, indexed by axis and box."""
    points = rows[:, 1:]
    box_starts = np.arange(0, len(rows), _BOX_ROWS)
    low, high = (
        ufunc.reduceat(points, box_starts).T.copy()
        for ufunc in (np.minimum, np.maximum)
    )
    return Block(
        rows=rows,
        low=low,
        high=high,
        totals=np.add.reduceat(_point_statistics(points), box_starts),
    )


def _iter_selected_rows(box_mask: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the rows of the selected boxes in chunks that fit the CPU cache."""
    row_indices = (
        np.flatnonzero(box_mask)[:, None] * _BOX_ROWS + np.arange(_BOX_ROWS)
    ).ravel()
    row_indices = row_indices[: row_indices.searchsorted(len(rows))]
    for offset in range(0, len(row_indices), _CHUNK_ROWS):
        yield rows.take(row_indices[offset : offset + _CHUNK_ROWS], axis=0)


def _add_centres(
    blocks: RDD[Block], centres: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ for all runs at once: sample candidates by squared distance and add the lowest-cost one.

    ``centres`` is indexed by run, centre and axis. Stops at k centres, or when every point is a centre.
    """
    while centres.shape[1] < k:
        multipliers = (
            rng.integers(2**64, size=(len(centres), _CANDIDATES, 1), dtype=np.uint64)
            | 1
        )
        samples = reduce_blocks(
            blocks, partial(_sample_candidates, centres, multipliers), _pick_earliest
        )
        if np.isinf(samples[..., 0]).any():
            break
        candidates = samples[..., 1:]
        best_index = 0
        if centres.shape[1]:
            best_index = reduce_blocks(
                blocks, partial(_compute_candidate_costs, centres, candidates), np.add
            ).argmin(axis=1)
        centres = np.concatenate(
            [centres, candidates[np.arange(len(centres)), best_index][:, None]], axis=1
        )
    return centres


def _pick_earliest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(left[..., :1] <= right[..., :1], left, right)


def _squared_distances(centres: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return squared distances indexed by run, centre and row; exactly 0 where a row equals the centre."""
    return sum(
        (centres[..., [axis]] - values) ** 2
        for axis, values in enumerate(rows[:, 1:].T.copy())
    )


def _sample_candidates(
    centres: np.ndarray, multipliers: np.ndarray, block: Block
) -> np.ndarray:
    """Draw one weighted sample per hash multiplier and return its arrival time and coordinates.

    Each row gets an exponential arrival time divided by its cost, so taking the earliest samples rows in proportion
    to cost. A box's smallest hash and farthest corner give a lower bound on its times, which prunes most boxes.
    """

    def arrival_times(hashes: np.ndarray, distances: np.ndarray) -> np.ndarray:
        costs = distances.min(axis=1, keepdims=True) if centres.shape[1] else 1.0
        with np.errstate(divide="ignore"):
            return -np.log1p(-((hashes >> 12) + 0.5) / 2**52) / costs

    def sample_chunk(rows: np.ndarray) -> np.ndarray:
        times = arrival_times(
            rows[:, 0].astype(np.uint64) * multipliers,
            _squared_distances(centres, rows),
        )
        return np.concatenate(
            [times.min(axis=2, keepdims=True), rows[times.argmin(axis=2), 1:]], axis=2
        )

    def sample_boxes(time_limits: np.ndarray) -> np.ndarray:
        box_mask = (lower_bounds <= time_limits * (1 + _ROUNDING_TOLERANCE)).any(
            axis=(0, 1)
        )
        return reduce(
            _pick_earliest, map(sample_chunk, _iter_selected_rows(box_mask, block.rows))
        )

    random_keys = block.rows[:, 0].astype(np.uint64)
    box_starts = np.arange(0, len(block.rows), _BOX_ROWS)
    min_hashes = np.array(
        [
            [
                np.minimum.reduceat(random_keys * factor, box_starts)
                for factor in factors
            ]
            for factors in multipliers
        ]
    )
    max_offsets = np.maximum(
        centres[..., None] - block.low, block.high - centres[..., None]
    )
    lower_bounds = arrival_times(min_hashes, (max_offsets**2).sum(axis=2))
    return sample_boxes(sample_boxes(lower_bounds.min(axis=2, keepdims=True))[..., :1])


def _compute_candidate_costs(
    centres: np.ndarray, candidates: np.ndarray, block: Block
) -> np.ndarray:
    runs = [
        np.vstack([run_centres, candidate])
        for run_centres, run_candidates in zip(centres, candidates)
        for candidate in run_candidates
    ]
    return np.reshape(
        list(
            map(
                _inertia,
                runs,
                np.split(_compute_cluster_statistics(runs, block), len(runs)),
            )
        ),
        candidates.shape[:2],
    )


def _run_lloyd(
    blocks: RDD[Block], runs: Sequence[np.ndarray], tolerance: float
) -> list[Clustering]:
    """Run Lloyd's algorithm from each run's initial centres."""
    active_runs, fits = dict(enumerate(runs)), {}
    for _ in range(MAX_PASSES):
        all_stats = reduce_blocks(
            blocks,
            partial(_compute_cluster_statistics, list(active_runs.values())),
            np.add,
        )
        stats_by_run = np.split(
            all_stats, np.cumsum([len(centres) for centres in active_runs.values()])
        )
        for (run_id, centres), cluster_stats in zip(
            list(active_runs.items()), stats_by_run
        ):
            sums, counts, _ = np.split(cluster_stats, [-2, -1], axis=1)
            means = np.divide(sums, counts, out=centres.copy(), where=counts > 0)
            inertia = max(_inertia(centres, cluster_stats), 0.0)
            sort_order = np.lexsort(means.round(9).T[::-1])
            fits[run_id], active_runs[run_id] = (
                Clustering(centres[sort_order], int(counts.sum()), inertia),
                means,
            )
            if ((means - centres) ** 2).sum() <= tolerance:
                del active_runs[run_id]
        if not active_runs:
            break
    return list(fits.values())


def _inertia(centres: np.ndarray, cluster_stats: np.ndarray) -> float:
    sums = cluster_stats[:, :-2]
    counts = cluster_stats[:, -2:-1]
    squared_norms = cluster_stats[:, -1]
    return float(squared_norms.sum() + (centres * (counts * centres - 2 * sums)).sum())


def _point_statistics(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.ones(len(points)), np.einsum("ij,ij->i", points, points)]
    )


def _compute_cluster_statistics(runs: Sequence[np.ndarray], block: Block) -> np.ndarray:
    """Return the coordinate sums, row count and sum of squared norms for every cluster of every run."""
    point_stats = _point_statistics(block.rows[:, 1:])
    stats_by_run = []
    block_bounds = _box_midpoints_and_widths(
        block.low.min(axis=1, keepdims=True), block.high.max(axis=1, keepdims=True)
    )
    box_bounds = _box_midpoints_and_widths(block.low, block.high)
    for centres in runs:
        is_first_occurrence = (centres[:, None] == centres).all(axis=2).argmax(
            axis=0
        ) == np.arange(len(centres))
        is_candidate = (
            is_first_occurrence & _may_be_nearest(centres, *block_bounds)[:, 0]
        )
        box_candidates = _may_be_nearest(centres[is_candidate], *box_bounds)
        is_boundary_box = box_candidates.sum(axis=0) > 1
        cluster_stats = np.zeros((len(centres), point_stats.shape[1]))
        cluster_stats[is_candidate] = (box_candidates & ~is_boundary_box) @ block.totals
        for chunk in _iter_selected_rows(is_boundary_box, point_stats):
            cluster_stats[is_candidate] += _tally_rows(centres[is_candidate], chunk)
        stats_by_run.append(cluster_stats)
    return np.vstack(stats_by_run)


def _box_midpoints_and_widths(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (low + high) / 2, high - low


def _may_be_nearest(
    centres: np.ndarray, midpoints: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return a mask indexed by centre and box, false where the centre can be pruned.

    A centre is pruned if the one nearest the box's midpoint is closer at every corner, beyond rounding error.
    """
    if len(centres) == 1:
        return np.ones((1, midpoints.shape[1]), bool)
    scores = 2 * centres @ midpoints - (centres**2).sum(axis=1, keepdims=True)
    nearest_centres = centres.T.take(scores.argmax(axis=0), axis=1)
    max_score_gain = np.einsum(
        "cab,ab->cb", np.abs(centres[..., None] - nearest_centres), widths
    )
    return scores + max_score_gain >= scores.max(axis=0) - _ROUNDING_TOLERANCE * (
        1 + np.abs(scores).max()
    )


def _tally_rows(centres: np.ndarray, point_stats: np.ndarray) -> np.ndarray:
    # The score is linear in the point and ranks centres by distance, with the nearest scoring highest.
    scores = (
        np.column_stack([2 * centres, -(centres**2).sum(axis=1)])
        @ point_stats[:, :-1].T
    )
    is_nearest = scores == scores.max(axis=0)
    unassigned = np.ones(len(point_stats), bool)
    for cluster_mask in is_nearest:
        cluster_mask &= unassigned
        unassigned ^= cluster_mask
    return is_nearest.astype(float) @ point_stats
