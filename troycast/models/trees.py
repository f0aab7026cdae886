"""Regression trees as arrays: their layout, split search and batch scoring."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from troycast.domain import FOREST
from troycast.models.batches import Columns

# Trees are rows of an array of nodes. The root is slot 0, and slot i has children 2i+1 and 2i+2.
NODE_DTYPE = np.dtype(
    [("predictor_no", "i4"), ("threshold", "f8"), ("leaf_value", "f8"), ("gain", "f8")]
)
LEAF = -1
UNUSED = -2
# A slot is allocated for every possible node, so a tree of this depth takes nearly a megabyte.
MAX_DEPTH = 14

# Cells (rows x trees) scored per chunk; small enough for the work arrays to fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 16


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A forest, which predicts the mean of its trees, or a booster: ``base_return`` plus their sum.

    A split sends a row left if predictor number ``predictor_no`` is at most ``threshold``.
    """

    name: str
    predictors: tuple[str, ...]
    base_return: float
    trees: np.ndarray

    def __eq__(self, other: object) -> bool:
        return (
            isinstance(other, TreeModel)
            and (self.name, self.predictors) == (other.name, other.predictors)
            and self.base_return == other.base_return
            and all(map(np.array_equal, self.nodes(), other.nodes()))
        )

    def predicts_like(self, other: TreeModel) -> bool:
        """Return whether both models have the same trees and aggregation, regardless of name."""
        is_same_kind = (self.name == FOREST) == (other.name == FOREST)
        return is_same_kind and replace(other, name=self.name) == self

    def nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tree index, slot and record of every node in use."""
        tree, slot = np.nonzero(self.trees["predictor_no"] != UNUSED)
        return tree, slot, self.trees[tree, slot]

    def most_leaves(self) -> int:
        """Return the maximum leaf count of any tree."""
        return int((self.trees["predictor_no"] == LEAF).sum(axis=1).max())

    def deepest(self) -> int:
        """Return the maximum depth of any tree, counted in splits."""
        return int(self.nodes()[1].max() + 1).bit_length() - 1

    def predictor_use(self) -> dict[str, dict[str, float]]:
        """Return feature importance: each predictor's split count and share of the total gain."""
        total_gain = self.trees["gain"].sum() or 1.0
        importance = {}
        for predictor_no, name in enumerate(self.predictors):
            gains = self.trees["gain"][self.trees["predictor_no"] == predictor_no]
            importance[name] = {
                "splits": len(gains),
                "gain_share": float(gains.sum() / total_gain),
            }
        return importance


class Split(NamedTuple):
    """The best split of one node, or of each node in an array. ``gain`` <= 0 means no split."""

    predictor_no: np.ndarray
    edge_no: np.ndarray
    gain: np.ndarray


def allocate_trees(count: int, depth: int) -> np.ndarray:
    """Allocate an empty node array for ``count`` trees of maximum depth ``depth``."""
    if depth > MAX_DEPTH:
        raise ValueError(f"trees may be {MAX_DEPTH} splits deep, not {depth}")
    trees = np.zeros((count, 2 ** (depth + 1) - 1), NODE_DTYPE)
    trees["predictor_no"] = UNUSED
    return trees


def side_score(
    count: np.ndarray | float, total: np.ndarray | float, l1: float, l2: float
) -> np.ndarray:
    """Return the regularized squared-error reduction from fitting a leaf to a set of rows."""
    shrunk = np.maximum(np.abs(total) - l1, 0) if l1 else total
    return shrunk**2 / np.maximum(count + l2, 1)


def split_gain(
    left_count: np.ndarray,
    left_total: np.ndarray,
    count: np.ndarray | float,
    total: np.ndarray | float,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Return the regularized squared-error reduction from splitting a node."""
    score = partial(side_score, l1=l1, l2=l2)
    children_score = score(left_count, left_total) + score(
        count - left_count, total - left_total
    )
    return children_score - score(count, total)


def find_best_split(
    count: np.ndarray,
    total: np.ndarray,
    min_rows: int = 1,
    l1: float = 0.0,
    l2: float = 0.0,
) -> Split:
    """Find the split with the highest regularized gain.

    ``count[..., p, e]`` and ``total[..., p, e]`` are the count and the target sum of a node's rows
    whose predictor p is at most its bin edge e; the last edge covers all rows.
    """
    node_count = count[..., -1:]
    node_total = total[..., -1:]
    gain = split_gain(count, total, node_count, node_total, l1, l2)
    gain = np.where(np.minimum(count, node_count - count) >= min_rows, gain, 0.0)
    flat = gain.reshape(*gain.shape[:-2], gain.shape[-2] * gain.shape[-1])
    return Split(*np.divmod(flat.argmax(axis=-1), gain.shape[-1]), flat.max(axis=-1))


class TreeScorer:
    """Scores batches of rows with all trees of a model at once.

    Instead of traversing each tree it keeps a leaf bitmask, as in QuickScorer (Lucchese et al.,
    SIGIR 2015). Each split that a row fails clears the bits of its left subtree, and the lowest
    set bit is the row's exit leaf. One binary search per predictor finds all failed splits.
    Trees allocated for more than 64 leaves fall back to level-by-level traversal.
    """

    def __init__(self, model: TreeModel) -> None:
        self.model = model
        count, slots = model.trees.shape
        width = (slots + 1) // 2
        self._walks = width > 64
        if self._walks:
            return
        self._all_leaves = np.min_scalar_type(2**width - 1).type(2**width - 1)
        tree, slot, nodes = model.nodes()
        level = np.log2(slot + 1).astype(np.int64)
        leaves_below = width >> level
        first_leaf = (slot + 1 - 2**level) * leaves_below

        is_leaf = nodes["predictor_no"] == LEAF
        self._tree_starts = np.arange(count) * width
        self._values = np.zeros(count * width)
        self._values[(tree * width + first_leaf)[is_leaf]] = nodes["leaf_value"][
            is_leaf
        ]

        left_masks = ((2 ** (leaves_below // 2) - 1) << first_leaf).astype(
            self._all_leaves.dtype
        )
        self._lookups = {}
        for predictor_no in np.unique(nodes["predictor_no"][~is_leaf]):
            uses_predictor = nodes["predictor_no"] == predictor_no
            thresholds, rank = np.unique(
                nodes["threshold"][uses_predictor], return_inverse=True
            )
            masks = np.full((len(thresholds) + 1, count), self._all_leaves)
            np.bitwise_and.at(
                masks, (rank + 1, tree[uses_predictor]), ~left_masks[uses_predictor]
            )
            name = model.predictors[predictor_no]
            self._lookups[name] = thresholds, np.bitwise_and.accumulate(masks)

    def tree_results(self, columns: Columns) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's row slice and its leaf values, indexed by row and tree."""
        return self._walk(columns) if self._walks else self._rule_out(columns)

    def predict(self, columns: Columns) -> np.ndarray:
        """Predict the log return of each row from predictor arrays keyed by name."""
        sums = np.zeros(_row_count(columns))
        if len(self.model.trees):
            for rows, leaf_values in self.tree_results(columns):
                sums[rows] = leaf_values.sum(axis=1)
        if self.model.name == FOREST:
            return sums / len(self.model.trees)
        return self.model.base_return + sums

    def _walk(self, columns: Columns) -> Iterator[tuple[slice, np.ndarray]]:
        trees = self.model.trees
        row_count = _row_count(columns)
        matrix = np.column_stack([columns[name] for name in self.model.predictors])
        tree = np.arange(len(trees))
        step = max(1, _CELLS_PER_CHUNK // len(trees))
        for start in range(0, row_count, step):
            rows = slice(start, min(start + step, row_count))
            slot = np.zeros((rows.stop - start, len(trees)), np.intp)
            while ((nodes := trees[tree, slot])["predictor_no"] != LEAF).any():
                values = np.take_along_axis(matrix[rows], nodes["predictor_no"], axis=1)
                child = 2 * slot + np.where(values <= nodes["threshold"], 1, 2)
                slot = np.where(nodes["predictor_no"] == LEAF, slot, child)
            yield rows, nodes["leaf_value"]

    def _rule_out(self, columns: Columns) -> Iterator[tuple[slice, np.ndarray]]:
        row_count = _row_count(columns)
        failed_counts = {
            name: thresholds.searchsorted(columns[name])
            for name, (thresholds, _) in self._lookups.items()
        }
        step = max(1, _CELLS_PER_CHUNK // len(self._tree_starts))
        for start in range(0, row_count, step):
            rows = slice(start, min(start + step, row_count))
            leaf_bits = np.full(
                (rows.stop - start, len(self._tree_starts)), self._all_leaves
            )
            for name, (_, masks) in self._lookups.items():
                leaf_bits &= masks.take(failed_counts[name][rows], axis=0)
            exit_leaf = np.bitwise_count(~leaf_bits & (leaf_bits - 1))
            yield rows, self._values.take(self._tree_starts + exit_leaf, mode="wrap")


def build_scorers(models: Iterable[TreeModel]) -> list[TreeScorer]:
    """Return a scorer per model. Equivalent models share one, so it only needs to run once."""
    scorers: list[TreeScorer] = []
    for model in models:
        equivalent = (scorer for scorer in scorers if scorer.model.predicts_like(model))
        scorers.append(next(equivalent, None) or TreeScorer(model))
    return scorers


def _row_count(columns: Columns) -> int:
    return len(next(iter(columns.values())))
