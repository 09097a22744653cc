"""One-vs-rest gradient-boosted trees for multiclass classification (Friedman, 2001).

The model matches MLlib's ``GBTClassifier``: a regression tree on labels of -1 and 1, then trees on
the gradient of the logistic loss. MLlib scans and shuffles separately for each class. Here one pass
over cached blocks of binned features builds a tree level for all classes, and tasks return only histograms.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.operators.bins import bin_numbers, quantile_cuts
from gridlark.operators.encoding import FEATURES_COLUMN
from gridlark.operators.execution import repartition_deterministically
from gridlark.operators.matrices import as_matrix, cached_blocks, reduce_blocks
from gridlark.operators.stages import ColumnStage, Stage, param
from gridlark.sources.scratch import materialize

_ROWS_PER_TASK = 131_072
_BLOCK_ROWS = 32_768
# Margins are persisted at this interval. In between, each pass reapplies the trees added since then.
_ROUNDS_PER_UPDATE = 10

# A tree is a leaf value or [feature index, threshold, left subtree, right subtree]. Values <= threshold go left.
Tree = float | list
# Bin indices (feature x row), label counts (class x row, with totals last) and margins (class x row).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class BoostedClassifier(Stage, Estimator):
    """Trains one-vs-rest boosted trees and predicts the class with the largest margin.

    Boosting scans its input once per tree level, so rows with identical features are first aggregated
    into weighted rows. With binned features, that table's size is bounded regardless of input size.
    The fitted model scores rows independently, so it also supports streaming.
    """

    label = param("label", "text column to learn")
    classes = param("classes", "the values the label can take")
    trees = param("trees", "number of boosting steps")
    max_depth = param("max_depth", "depth of each tree")
    learning_rate = param("learning_rate", "weight of each new tree")
    bins = param("bins", "most values of a feature that trees tell apart")
    seed = param(
        "seed",
        "random seed; it has no effect, as every tree learns from all rows and features",
    )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        classes = self.get("classes")
        class_counts = F.array(
            *(F.count_if(F.col(self.get("label")) == name) for name in classes),
            F.count("*"),
        )
        weighted_df = materialize(
            dataset.groupBy(FEATURES_COLUMN).agg(class_counts.alias("counts"))
        )
        num_rows = weighted_df.count()
        if not num_rows:
            return PipelineModel([MaxMarginPredictor(classes=[])])
        thresholds = quantile_cuts(weighted_df, self.get("bins"))
        partitioned_df = repartition_deterministically(
            weighted_df, [FEATURES_COLUMN], num_rows, _ROWS_PER_TASK
        )

        def build_block(rows: np.ndarray) -> Block:
            bins, counts = np.split(rows.T, [len(thresholds)])
            downcast = (
                array.astype(np.min_scalar_type(array.max()), order="C")
                for array in (bins, counts)
            )
            return *downcast, np.zeros((len(classes), len(rows)))

        with cached_blocks(
            partitioned_df.select(F.concat(bin_numbers(thresholds), "counts")),
            _BLOCK_ROWS,
            build_block,
        ) as blocks:
            rounds = self._boost(blocks, max(map(len, thresholds)) + 1)
        trees = [
            [_bins_to_thresholds(tree, thresholds) for tree in class_trees]
            for class_trees in zip(*rounds)
        ]
        return PipelineModel([MaxMarginPredictor(classes=classes, trees=trees)])

    def _boost(self, blocks: RDD[Block], bins: int) -> list[list[Tree]]:
        """Run all boosting rounds and return the trees, indexed by round and then by class."""
        rounds = []
        pending_rounds = []
        cached_rdds = [blocks]
        try:
            for round_index in range(self.get("trees")):
                if len(pending_rounds) == _ROUNDS_PER_UPDATE:
                    cached_rdds.append(
                        cached_rdds[-1]
                        .map(partial(_update_margins, pending_rounds))
                        .persist(StorageLevel.MEMORY_AND_DISK)
                    )
                    pending_rounds = []
                # At zero margin the negative gradient is twice the label, so a rate of 0.5 fits the first tree to the label.
                trees = self._round(
                    cached_rdds[-1],
                    pending_rounds,
                    bins,
                    self.get("learning_rate") if round_index else 0.5,
                )
                rounds, pending_rounds = [*rounds, trees], [*pending_rounds, trees]
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            cached_rdds[-1].unpersist()
        return rounds

    def _round(
        self,
        blocks: RDD[Block],
        pending_rounds: Sequence[Sequence[Tree]],
        bins: int,
        rate: float,
    ) -> list[Tree]:
        splits, values = ([{} for _ in self.get("classes")] for _ in range(2))
        for depth in range(max(1, self.get("max_depth"))):
            routing_trees = [
                _build_tree(class_splits, partial(_index_in_level, depth))
                for class_splits in splits
            ]
            histograms = reduce_blocks(
                blocks,
                partial(
                    _compute_gradient_histograms,
                    pending_rounds,
                    routing_trees,
                    2**depth,
                    bins,
                ),
                np.add,
            )
            for class_splits, class_values, class_histograms in zip(
                splits, values, histograms
            ):
                for node, (row_counts, gradients) in enumerate(
                    class_histograms, 2**depth
                ):
                    if not row_counts.any():
                        continue
                    class_values[node] = float(
                        rate * gradients[0].sum() / row_counts[0].sum()
                    )
                    if self.get("max_depth") and (
                        best_split := _find_best_split(row_counts, gradients)
                    ):
                        class_splits[node], means = best_split
                        class_values[2 * node], class_values[2 * node + 1] = (
                            rate * means
                        ).tolist()
        return [
            _build_tree(class_splits, class_values.get)
            for class_splits, class_values in zip(splits, values)
        ]


def _index_in_level(depth: int, node: int) -> int:
    """Return the node's index within level ``depth``. Shallower leaves share the index just past the end."""
    return node - 2**depth if node >= 2**depth else 2**depth


def _build_tree(
    splits: dict[int, tuple[int, int]],
    leaf_value: Callable[[int], float],
    node: int = 1,
) -> Tree:
    """Build a tree from splits keyed by node id, where node n has children 2n and 2n + 1."""
    if node not in splits:
        return leaf_value(node)
    return [
        *splits[node],
        _build_tree(splits, leaf_value, 2 * node),
        _build_tree(splits, leaf_value, 2 * node + 1),
    ]


def _bins_to_thresholds(tree: Tree, thresholds: Sequence[Sequence[float]]) -> Tree:
    if not isinstance(tree, list):
        return tree
    feature, split_bin, *children = tree
    return [
        feature,
        thresholds[feature][split_bin],
        *(_bins_to_thresholds(child, thresholds) for child in children),
    ]


def _predict_tree(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    leaf_values = []

    def find_leaf_indices(node: Tree) -> np.ndarray:
        if not isinstance(node, list):
            leaf_values.append(node)
            return np.full(
                columns.shape[1],
                len(leaf_values) - 1,
                np.min_scalar_type(len(leaf_values)),
            )
        feature, threshold, left, right = *node[:2], *map(find_leaf_indices, node[2:])
        return left + (right - left) * (columns[feature] > threshold).view(np.uint8)

    leaf_indices = find_leaf_indices(tree)
    return np.take(leaf_values, leaf_indices)


def _update_margins(rounds: Sequence[Sequence[Tree]], block: Block) -> Block:
    columns, counts, margins = *block[:2], block[2].copy()
    for trees in rounds:
        for margin, tree in zip(margins, trees):
            margin += _predict_tree(tree, columns)
    return columns, counts, margins


def _compute_gradient_histograms(
    pending_rounds: Sequence[Sequence[Tree]],
    routing_trees: Sequence[Tree],
    num_nodes: int,
    bins: int,
    block: Block,
) -> np.ndarray:
    """Compute row counts and negative gradient sums by feature and bin, for each class and node of a level."""
    columns, counts, margins = _update_margins(pending_rounds, block)
    row_counts = counts[-1].astype(float)
    histograms = []
    for routing_tree, positives, margin in zip(routing_trees, counts, margins):
        gradients, node_offsets = (
            4.0 * positives - 2 * row_counts * (1 + np.tanh(margin)),
            _predict_tree(routing_tree, columns) * bins,
        )
        for indices in (node_offsets + column for column in columns):
            histograms += [
                np.bincount(indices, weights, (num_nodes + 1) * bins)[:-bins]
                for weights in (row_counts, gradients)
            ]
    return np.reshape(
        histograms, (len(routing_trees), len(columns), 2, num_nodes, bins)
    ).swapaxes(1, 3)


def _find_best_split(
    row_counts: np.ndarray, gradients: np.ndarray
) -> tuple[tuple[int, int], np.ndarray] | None:
    """Return the first (feature, bin) with the highest variance gain and both child means, or None if there is no gain."""
    cumulative = np.cumsum([row_counts, gradients], axis=2)
    child_counts, child_sums = np.stack(
        [cumulative, cumulative[..., -1:] - cumulative], axis=1
    )
    means = child_sums / np.maximum(child_counts, 1)
    # Round to float32 so that gains differing only by summation order tie.
    gains = (child_counts[0] * child_counts[1] * (means[0] - means[1]) ** 2).astype(
        np.float32
    )
    feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
    return (
        ((feature, split_bin), means[:, feature, split_bin])
        if gains[feature, split_bin] > 0
        else None
    )


class MaxMarginPredictor(ColumnStage):
    """Adds ``predicted``, which is null only if the training set was empty. Ties go to the class name that sorts first."""

    classes = param("classes", "class names in the order of their trees")
    trees = param(
        "trees", "for each class, the trees whose outputs add up to its margin"
    )

    def columns(self) -> dict[str, Column]:
        if not self.get("classes"):
            return {"predicted": F.lit(None).cast("string")}
        classes, trees = zip(*sorted(zip(self.get("classes"), self.get("trees"))))

        @F.arrow_udf("string")
        def predict(vectors: pa.Array) -> pa.Array:
            columns = as_matrix(vectors).T.copy()
            margins = [
                sum(_predict_tree(tree, columns) for tree in class_trees)
                for class_trees in trees
            ]
            return pa.array(classes).take(np.argmax(margins, axis=0))

        return {"predicted": predict(vector_to_array(FEATURES_COLUMN))}
