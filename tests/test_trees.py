"""Tests for random forests, forest grid search and gradient boosting."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pytest import approx

from gridlark.operators import boosting
from gridlark.operators.boosting import BoostedClassifier
from gridlark.operators.encoding import FeatureEncoder

ENCODER = FeatureEncoder(numeric=["a", "b"], categorical=[])


@pytest.fixture(scope="module")
def rows(table):
    """Return points with a 2x2 checkerboard (XOR) ``label`` and a random binary ``coin`` column."""
    points = np.random.default_rng(10).uniform(-1, 1, (600, 3)).tolist()
    return table(
        [
            (row_id, row_id % 3, a, b, int(a * b > 0), int(c > 0))
            for row_id, (a, b, c) in enumerate(points)
        ],
        "id bigint, fold int, a double, b double, label int, coin int",
    )


@pytest.fixture(scope="module")
def encoded(rows):
    return ENCODER.fit(rows).transform(rows)


def test_boosting_separates_three_classes_and_weights_duplicate_rows(table):
    labels_by_value = {0.0: "xxxxy", 1.0: "yyyyyyxz", 2.0: "zzzxy"}
    points = [
        (a, 0.0, label) for a, labels in labels_by_value.items() for label in labels
    ]
    df = table(points, "a double, b double, c string")
    encoded_df = ENCODER.fit(df).transform(df)
    booster = BoostedClassifier(
        label="c",
        classes=[*"xyz"],
        trees=3,
        max_depth=2,
        learning_rate=0.1,
        bins=32,
        seed=1,
    )
    assert dict(
        booster.fit(encoded_df).transform(encoded_df).select("a", "predicted").collect()
    ) == {0: "x", 1: "y", 2: "z"}


def test_boosting_matches_mllib_margins_with_one_pass_per_level_for_all_classes(
    rows, monkeypatch
):
    discretized_df = rows.selectExpr(
        "round(a * 4) AS a",
        "round(b * 4) AS b",
        "label * coin AS y",
        "string(label * coin) AS c",
    )
    encoded_df = ENCODER.fit(discretized_df).transform(discretized_df)
    reduce_calls = []
    original_reduce_blocks = boosting.reduce_blocks
    monkeypatch.setattr(
        boosting,
        "reduce_blocks",
        lambda *args: reduce_calls.append(args) or original_reduce_blocks(*args),
    )
    monkeypatch.setattr(boosting, "_ROUNDS_PER_UPDATE", 2)
    booster = BoostedClassifier(
        label="c",
        classes=[*"01"],
        trees=5,
        max_depth=3,
        learning_rate=0.1,
        bins=32,
        seed=1,
    )
    trees = booster.fit(encoded_df).stages[-1].get("trees")[1]
    expected = (
        GBTClassifier(labelCol="y", maxIter=5, maxDepth=3)
        .fit(encoded_df)
        .transform(encoded_df)
        .collect()
    )
    feature_columns = np.array([row.features.toArray() for row in expected]).T
    assert sum(
        boosting._predict_tree(tree, feature_columns) for tree in trees
    ) == approx([row.rawPrediction[1] for row in expected])
    assert len(reduce_calls) == 15
