"""Tests for least squares, scaling, encoding and imputation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from gridlark.operators.encoding import (
    FeatureEncoder,
    Standardizer,
    collect_distinct_levels,
    dummy_names,
    fit_quantile_bucketizer,
    with_dummies,
)
from gridlark.operators.least_squares import fit_least_squares
from gridlark.operators.matrices import reduce_rows
from tests import brute_force
from tests.compare import assert_rows_equal

_NOISE = np.random.default_rng(9).normal(size=(200, 5))
DESIGN_MATRICES = {
    "ordinary": _NOISE[:, :3],
    "far from zero": _NOISE[:, :3] + 1e4,
    "collinear": np.column_stack([_NOISE[:, 0], 2 * _NOISE[:, 0], np.full(200, 3.3)]),
    "all constant": np.full((200, 3), 0.1),
    "fewer rows than predictors": _NOISE[:2, :3],
    "one row": _NOISE[:1, :3],
}


@pytest.mark.parametrize("design", DESIGN_MATRICES)
def test_least_squares_returns_minimum_norm_solution(table, design):
    predictors = DESIGN_MATRICES[design]
    targets = _NOISE[: len(predictors), 3:] + predictors[:, :2]
    df = table(
        zip(predictors.tolist(), targets.tolist()), "x array<double>, y array<double>"
    ).repartition(5)
    fit = fit_least_squares(df, F.col("x"), F.col("y"), 2)
    intercepts, coefficients = brute_force.least_squares(
        predictors * (np.ptp(predictors, axis=0) > 0), targets
    )
    assert fit.coefficients == approx(
        coefficients.T, abs=1e-9
    ) and fit.intercepts == approx(intercepts)


def test_tree_reduce_preserves_partition_order(spark):
    vectors_df = spark.range(0, 10, numPartitions=16).select(F.array("id"))
    assert reduce_rows(
        vectors_df, lambda blocks: [block.item() for block in blocks], list.__add__, 2
    ) == list(range(10))


def test_standardizer_uses_population_stddev(table):
    train_df = table(
        [(0, 0.1), (1, 0.1), (2, 0.1), (None, math.nan)] * 3, "a int, b double"
    ).repartition(4)
    scaler = Standardizer(inputs=["a", "b"]).fit(train_df)
    test_df = table([(2, 0.1), (None, 2.1), (1, math.inf)], train_df.schema)
    assert_rows_equal(
        scaler.transform(test_df).select("a_z", "b_z"),
        [(math.sqrt(1.5), 0), (None, 2), (0, None)],
    )


def test_unseen_and_null_levels_encode_as_all_zeros(table):
    schema = "x double, kind string, size int"
    encoder = FeatureEncoder(numeric=["x"], categorical=["kind", "size"])
    model = encoder.fit(table([(1.0, "b", 10), (None, "B", 9), (5.0, None, 9)], schema))
    encoded_df = model.transform(table([(13.0, "b", 9), (None, "z", None)], schema))
    assembler = model.stages[-1]
    seen_row, unseen_row = encoded_df.select(
        "features", assembler.hot_slots(), assembler.vector(math.nan)
    ).collect()
    assert assembler.slot_names() == ["x_z", "kind_B", "kind_b", "size_9", "size_10"]
    assert [
        (list(vector), hot_slots) for vector, hot_slots, _ in (seen_row, unseen_row)
    ] == [([5, 0, 1, 1, 0], [2, 3]), ([0] * 5, [])]
    assert math.isnan(unseen_row[2][0])


def test_bucketizer_splits_at_exact_quantiles(spark):
    df = spark.range(101, numPartitions=7).selectExpr(
        "double(id * id) AS square", "1d AS flat"
    )
    splits = fit_quantile_bucketizer(
        df, {"square": "square_bin", "flat": "flat_bin"}, bins=4
    ).getSplitsArray()
    assert splits == [[-math.inf, 625, 2500, 5625, math.inf], [-math.inf, 1, math.inf]]


def test_dummy_column_names_are_unique_ignoring_case(table):
    df = table([(1, "s"), (2, "S"), (3, "s_2"), (4, None)], "id int, port string")
    column_names = dummy_names("at", collect_distinct_levels(df, ["port"])["port"])
    dummies_df = with_dummies(df, "port", column_names)
    assert dummies_df.columns == ["id", "at_S", "at_s_2", "at_s_2_2"]
    assert dummies_df.collect() == [
        (1, 0, 1, 0),
        (2, 1, 0, 0),
        (3, 0, 0, 1),
        (4, 0, 0, 0),
    ]
