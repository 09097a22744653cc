"""Ordinary least squares for multiple targets in one pass.

MLlib's linear regression fits one target at a time and picks an arbitrary solution when
predictors are collinear, as dummy variables and stuck sensors often are. This module uses a
tall-skinny QR factorization (Demmel et al., 2012): each partition is reduced to a small
triangular R factor, and these are merged into the R factor of the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.operators.matrices import reduce_rows

_RANK_TOLERANCE = 1e-12


class LinearFit(NamedTuple):
    """One intercept and one row of coefficients per target."""

    intercepts: np.ndarray
    coefficients: np.ndarray


def fit_least_squares(
    df: DataFrame,
    predictors: Column,
    targets: Column,
    target_count: int,
    weight: Column | None = None,
) -> LinearFit | None:
    """Regress each element of the ``targets`` array on the ``predictors`` array, with an intercept.

    If the solution is not unique, the minimum-norm coefficients are used. ``weight`` is an
    optional frequency weight for each row. Returns ``None`` for an empty DataFrame.
    """
    row_weight = F.lit(1.0) if weight is None else weight
    vectors_df = df.select(
        F.concat(F.array(row_weight), predictors, targets).cast("array<double>")
    )
    r_factor = reduce_rows(vectors_df, _factor_blocks, _merge_factors)
    return None if r_factor is None else _solve(r_factor, target_count)


def _factor_blocks(blocks: Iterator[np.ndarray]) -> np.ndarray:
    def compute_r_factor(block: np.ndarray) -> np.ndarray:
        sqrt_weights = np.sqrt(block[:, :1])
        return np.linalg.qr(
            np.hstack([sqrt_weights, sqrt_weights * block[:, 1:]]), mode="r"
        )

    return reduce(_merge_factors, map(compute_r_factor, blocks))


def _merge_factors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([left, right]), mode="r")


def _solve(r_factor: np.ndarray, target_count: int) -> LinearFit:
    # The intercept is the first column, so the first row of R encodes the means and the rest the centred data.
    predictors = r_factor[:, 1:-target_count]
    targets = r_factor[:, -target_count:]
    u, singular_values, vt = np.linalg.svd(predictors[1:], full_matrices=False)
    rank_mask = singular_values > _RANK_TOLERANCE * np.abs(predictors).max(initial=0.0)
    coefficients = vt[rank_mask].T @ (
        u[:, rank_mask].T @ targets[1:] / singular_values[rank_mask, None]
    )
    return LinearFit(
        (targets[0] - predictors[0] @ coefficients) / r_factor[0, 0], coefficients.T
    )
