"""Tests for exact-split trees against a brute-force NumPy reference."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.support import write_tables
from troycast.plans.training import fit_exact_tree

PREDICTOR_NAMES = ("a", "b", "c")


def brute_force_tree(matrix, labels, depth=3, min_rows=50, l1=0.0, l2=0.0, node_no=0):
    """Yield each node's number, row count, mean label, predictor, threshold and gain.

    The last three are None for leaves.
    """

    def leaf_score(total, count):
        return np.maximum(np.abs(total) - l1, 0) ** 2 / (count + l2)

    candidates, total, count = [], labels.sum(), len(labels)
    for predictor_no, column in enumerate(matrix.T if depth else []):
        order = np.argsort(column)
        values = column[order]
        left_sums = labels[order].cumsum()[:-1]
        left_counts = np.arange(1, count)
        gains = (
            leaf_score(left_sums, left_counts)
            + leaf_score(total - left_sums, count - left_counts)
            - leaf_score(total, count)
        )
        is_valid = (np.diff(values) > 1e-7) & (
            np.minimum(left_counts, count - left_counts) >= min_rows
        )
        thresholds = (values[:-1] + values[1:]) / 2
        candidates += [
            (predictor_no, *pair) for pair in zip(thresholds[is_valid], gains[is_valid])
        ]
    best_gain = max((gain for *_, gain in candidates), default=0)
    if best_gain <= 1e-12:
        yield node_no, count, labels.mean(), None, None, None
        return
    split = min(
        candidate for candidate in candidates if candidate[2] >= best_gain * (1 - 1e-9)
    )
    yield node_no, count, labels.mean(), *split
    left_mask = matrix[:, split[0]] <= split[1]
    for child_offset, mask in enumerate((left_mask, ~left_mask), 1):
        yield from brute_force_tree(
            matrix[mask],
            labels[mask],
            depth - 1,
            min_rows,
            l1,
            l2,
            2 * node_no + child_offset,
        )


def assert_same_splits(tree, nodes):
    expected = {
        node_no: split for node_no, _, _, *split in nodes if split[0] is not None
    }
    assert set(np.flatnonzero(tree["predictor_no"] >= 0)) == expected.keys()
    for node_no, (predictor_no, threshold, gain) in expected.items():
        assert tree[node_no].tolist()[:2] == (predictor_no, threshold)
        assert tree["gain"][node_no] == approx(gain, rel=1e-9)


MATRIX_GENERATORS = {
    "smooth": lambda rng, n: rng.normal(size=(n, 3)),
    "few values": lambda rng, n: rng.integers(-2, 3, (n, 3)).astype(float),
    "heavy tails": lambda rng, n: rng.standard_cauchy((n, 3)) ** 9,
    "around the least gap": lambda rng, n: rng.integers(0, 4 * n, (n, 3)) * 2.9e-8,
    "equal predictors": lambda rng, n: rng.normal(size=(n, 1)) * [-1, 1, 2],
    "mostly one value": lambda rng, n: rng.normal(size=(n, 3))
    * (rng.random((n, 3)) < 0.1),
}


def test_empty_training_set_produces_no_nodes(spark, tmp_path):
    assert fit_exact_tree(spark, write_tables(tmp_path)).collect() == []
