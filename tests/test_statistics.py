"""Tests for quantiles, distributions and classification metrics against hand-computed and NumPy results."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from gridlark.operators.profiling import describe
from gridlark.operators.quantiles import QUARTILES, exact_quantiles, estimate_quantiles
from tests.compare import assert_rows_equal


def create_grouped_df(table, groups):
    return table(
        [(key, float(value)) for key, values in groups.items() for value in values],
        "g int, v double",
    )


@pytest.mark.parametrize("values_per_task", [10**6, 1000, 10, 0])
def test_quantiles_are_exact_regardless_of_scan_count(table, values_per_task):
    rng = np.random.default_rng(1)
    groups = {
        0: rng.standard_cauchy(30_000),
        1: np.concatenate([np.full(8000, 0.5), rng.random(16_001)]),
        2: rng.integers(0, 3, 5000),
        3: [0.0] * 2000 + [1.0] * 2000,
        4: [-0.0, 0.0, 3.0],
        5: [1 + step * 2.0**-52 for step in range(50)] + [1.001, 5e-324, -1e300, 1e300],
        None: [7.0],
    }
    levels = {
        f"level_{index}": level
        for index, level in enumerate([0.9, 0.0, 0.0001, 0.25, 0.5, 0.5001, 1.0])
    }
    df = (
        create_grouped_df(table, groups)
        .union(create_grouped_df(table, {0: [math.nan, math.inf], 9: [math.nan]}))
        .repartition(5)
    )
    expected = [
        (key, len(values), *np.quantile(values, list(levels.values())))
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(df, "v", ["g"], levels, values_per_task), expected
    )


@pytest.mark.parametrize("value", ["id", "id * 7919 % 200001"])
def test_quantile_estimates_are_within_tolerance_on_skewed_partitions(spark, value):
    ids_df = spark.range(0, 150_000, numPartitions=2).union(
        spark.range(150_000, 200_001, numPartitions=20)
    )
    levels = np.linspace(0, 1, 41).tolist()
    result = estimate_quantiles(
        ids_df.selectExpr(f"{value} AS v"), "v", [], levels
    ).first()
    assert result.n == 200_001 and result.estimates == approx(
        [200_000 * level for level in levels], abs=100
    )


def test_describe_includes_columns_with_one_or_no_valid_values(table):
    df = table(
        [(1, 5.0, None), (2, None, math.nan), (3, None, None), (4, None, None)],
        "a int, b double, c double",
    )
    assert_rows_equal(
        describe(df, df.columns, QUARTILES),
        [
            ("a", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
            ("b", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("c", 0, *[None] * 7),
        ],
    )
