"""Batched tree fitting for a single short series.

On a few hundred rows, NumPy's per-call overhead outweighs the computation. So the split search is
vectorized over one level of all trees, using cumulative sums over presorted rows. The trees are
identical to those of ``forest.grow_forest`` and ``boosting.boost``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np

from troycast.domain import FOREST
from troycast.models.boosting import Booster, BoostSettings, Round, boost
from troycast.models.forest import ForestSettings, grow_forest
from troycast.models.growth import TreeRules, leaves_of
from troycast.models.histograms import Block, Labels, Sample, pick, sample_weights
from troycast.models.trees import LEAF, TreeModel, allocate_trees, side_score

# Cells (nodes x predictors x rows) searched per chunk; small enough to fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 16
# The summed weights of _MAX_ROWS rows fit in _COUNT_BITS. Longer series are fitted tree by tree.
_MAX_ROWS, _COUNT_BITS = 1600, 14
_COUNT_MASK = (1 << _COUNT_BITS) - 1


class ShortSeriesFitter:
    """Fits series one at a time, caching the trees' random draws for reuse across series."""

    def __init__(self, predictors: Sequence[str]) -> None:
        self._predictors = tuple(predictors)
        self._drawn: dict[BoostSettings | ForestSettings, tuple[Sample, np.ndarray]] = (
            {}
        )

    def forest(
        self, rows: Block, labels: Labels, settings: ForestSettings
    ) -> TreeModel:
        """Fit a forest to rows whose residuals are their labels minus the training mean."""
        if rows.train_rows > _MAX_ROWS:
            return grow_forest(rows, labels, self._predictors, settings)
        trees = _SortedRows(rows).grow(
            settings.tree_rules(labels), *self._draw(rows, settings)
        )
        return TreeModel(FOREST, self._predictors, 0.0, trees)

    def booster(self, rows: Block, labels: Labels, settings: BoostSettings) -> Booster:
        """Fit a booster to rows prepared as for ``forest``, without mutating them.

        On few rows, regularization often zeroes every leaf of a tree. The residuals are then
        unchanged, so the next trees are grown as a batch and kept up to the first non-zero tree.
        """
        rows = replace(rows)
        if rows.train_rows > _MAX_ROWS or settings.in_effect().max_leaves is not None:
            return boost(rows, labels, settings)
        booster = Booster(labels, settings)
        sorted_rows = _SortedRows(rows)
        rules, (weights, allowed) = settings.tree_rules(rows.unit), self._draw(
            rows, settings
        )

        def evaluate() -> Round:
            return Round(*labels.losses(rows.errors), attempt_no=1)

        booster.rounds.append(evaluate())
        noop_rounds = 0
        while not booster.is_finished:
            batch = slice(booster.tree_count, booster.tree_count + 1 + noop_rounds)
            for tree in sorted_rows.grow(rules, weights[batch], allowed[batch]):
                booster.trees[booster.tree_count] = tree
                noop_rounds = 0 if tree["leaf_value"].any() else noop_rounds + 1
                if not noop_rounds:
                    rows.subtract(leaves_of(tree))
                booster.rounds.append(booster.rounds[-1] if noop_rounds else evaluate())
                if not noop_rounds or booster.is_finished:
                    break
        return booster

    def _draw(
        self, rows: Block, settings: BoostSettings | ForestSettings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's training sample weights and mask of predictors it may split on."""
        if settings not in self._drawn:
            num_predictors = len(self._predictors)
            if isinstance(settings, ForestSettings):
                draws = [(sample, slice(None)) for sample in settings.samples()]
            else:
                draws = [
                    settings.draw(i, num_predictors) for i in range(settings.max_trees)
                ]
            allowed = np.zeros((len(draws), num_predictors), bool)
            for tree_mask, (_, predictors) in zip(allowed, draws):
                tree_mask[predictors] = True
            multipliers, limits = zip(*(sample for sample, _ in draws))
            self._drawn[settings] = (np.array(multipliers)[:, None], limits[0]), allowed
        samples, allowed = self._drawn[settings]
        return sample_weights(rows.draws, samples), allowed


class _SortedRows:
    """A block's training rows, presorted by each predictor. Uses the block's current residuals.

    Statistics are packed into one integer: the residual sum, quantized to the block's unit, in the
    high bits and the row count in the low bits. A single cumulative sum then computes both.
    """

    def __init__(self, rows: Block) -> None:
        self._rows = rows
        self._bins = rows.bins[:, : rows.train_rows]
        self._order, self._sorted_bins = np.argsort(self._bins), np.sort(self._bins)

    def grow(
        self, rules: TreeRules, weights: np.ndarray, allowed: np.ndarray
    ) -> np.ndarray:
        """Grow one tree per row of ``weights``, level by level, on the current residuals."""
        trees = allocate_trees(len(weights), rules.depth)
        rows = self._rows
        quantized = np.rint(rows.residuals[: rows.train_rows] / rows.unit).astype(
            np.int64
        )
        stats = (quantized << _COUNT_BITS) + 1
        step = max(1, _CELLS_PER_CHUNK // self._order.size)
        sorted_stats = stats.take(self._order)
        tree = np.arange(len(trees))
        slot = np.zeros(len(trees), np.intp)
        leaf_budget = np.full(len(trees), (rules.max_leaves or math.inf) - 1)
        for level in range(rules.depth + 1):
            node_stats = weights @ stats
            counts, totals = self._unpack(node_stats)
            values = list(map(rules.leaf_value, counts.tolist(), totals.tolist()))
            trees["predictor_no"][tree, slot], trees["leaf_value"][tree, slot] = (
                LEAF,
                values,
            )
            (nodes,) = (counts >= 2 * rules.min_rows).nonzero()
            if level == rules.depth or not len(nodes):
                break
            pos = np.zeros(len(tree), np.intp)
            gain = np.zeros(len(tree))
            for start in range(0, len(nodes), step):
                chunk = nodes[start : start + step]
                candidates = self._offers(
                    rules,
                    sorted_stats,
                    weights[chunk],
                    allowed[tree[chunk]],
                    node_stats[chunk],
                )
                pos[chunk], gain[chunk] = self._best(
                    rules, node_stats[chunk], *candidates
                )
            (nodes,) = (gain > 0).nonzero()
            if rules.max_leaves:
                rank_in_tree = np.arange(len(nodes)) - tree[nodes].searchsorted(
                    tree[nodes]
                )
                nodes = nodes[rank_in_tree < leaf_budget[tree[nodes]]]
                leaf_budget -= np.bincount(tree[nodes], minlength=len(trees))
            tree = tree[nodes]
            slot = slot[nodes]
            weights = weights[nodes]
            predictor_no = pos[nodes] // len(quantized)
            edge_no = self._sorted_bins.take(pos[nodes])
            splits = np.zeros(len(nodes), trees.dtype)
            splits["predictor_no"], splits["gain"] = predictor_no, gain[nodes]
            splits["threshold"] = rows.edges[predictor_no, edge_no]
            trees[tree, slot] = splits
            left = weights * (self._bins[predictor_no] <= edge_no[:, None]).view(
                np.uint8
            )
            weights = np.concatenate([left, weights - left], axis=1).reshape(
                -1, len(quantized)
            )
            tree = tree.repeat(2)
            slot = (2 * slot[:, None] + (1, 2)).ravel()
        return trees

    def _offers(
        self,
        rules: TreeRules,
        sorted_stats: np.ndarray,
        weights: np.ndarray,
        allowed: np.ndarray,
        node_stats: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the candidate splits for a chunk of nodes, grouped by node.

        Returns each candidate's packed left-side statistics, the flat position in the sorted rows
        where its left side ends, and the offsets that delimit each node's candidates.
        """
        sorted_weights = weights.take(self._order, axis=1, mode="wrap")
        sorted_weights[~allowed] = 0
        (cells,) = (sorted_weights > 0).ravel().nonzero()
        run_offsets = cells.searchsorted(
            np.arange(0, sorted_weights.size + 1, sorted_weights.shape[2])
        )
        offsets = run_offsets[:: sorted_weights.shape[1]]
        sizes = offsets[1:] - offsets[:-1]
        positions = cells - np.arange(0, sorted_weights.size, self._order.size).repeat(
            sizes
        )
        left = pick(sorted_stats, positions)
        left *= pick(sorted_weights, cells)
        # Reset the cumulative sum to zero at the last row of each (node, predictor) run.
        left[run_offsets[1:][allowed.ravel()] - 1] -= node_stats[allowed.nonzero()[0]]
        counts = left.cumsum(out=left).astype(np.uint16) & _COUNT_MASK
        max_counts = ((node_stats & _COUNT_MASK) - rules.min_rows).astype(np.uint16)
        is_candidate = (counts >= rules.min_rows) & (counts <= max_counts.repeat(sizes))
        bins = pick(self._sorted_bins, positions)
        is_candidate[:-1] &= bins[:-1] != bins[1:]
        (candidates,) = is_candidate.nonzero()
        return (
            pick(left, candidates),
            pick(positions, candidates),
            candidates.searchsorted(offsets),
        )

    def _best(
        self,
        rules: TreeRules,
        node_stats: np.ndarray,
        left: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[list[int], list[float]]:
        """Return the position and gain of each node's best split, taking the first on ties."""

        def score(stats: np.ndarray) -> np.ndarray:
            return side_score(*self._unpack(stats), rules.l1, rules.l2)

        sizes = offsets[1:] - offsets[:-1]
        gains = score(left)
        gains += score(node_stats.repeat(sizes) - left)
        gains -= score(node_stats).repeat(sizes)
        best_pos = [0] * len(node_stats)
        best_gain = [0.0] * len(node_stats)
        for node, (start, end) in enumerate(pairwise(offsets.tolist())):
            if start < end:
                best = start + gains[start:end].argmax()
                best_pos[node], best_gain[node] = positions[best], gains[best]
        return best_pos, best_gain

    def _unpack(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return stats & _COUNT_MASK, (stats >> _COUNT_BITS) * self._rows.unit
