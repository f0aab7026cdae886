"""Compute the top eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

Inertia counts split the top of the spectrum into intervals that can be solved independently. The
contour integral of the resolvent around an interval projects onto its eigenspace. Gauss quadrature
reduces that integral to a few complex shifted solves, and Rayleigh-Ritz extracts the eigenpairs
from the projected subspace. An interval has converged only when the number of eigenpairs found
matches its inertia count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from troycast.llm.arrays import run_start_mask

PAIRS_PER_INTERVAL = 12
QUADRATURE_NODES = 8
# Eigenvalues below this fraction of the trace are indistinguishable from zero in double precision.
RELATIVE_NOISE_FLOOR = 1e-11

# Intervals narrower than this fraction of the trace are not split, to keep eigenvectors orthogonal.
_MIN_RELATIVE_WIDTH = 1e-6
_RESIDUAL_TOLERANCE = 1e-11
_MAX_PROJECTIONS = 20


class Interval(NamedTuple):
    """A spectral interval with ``count`` eigenvalues between ``low`` and ``high``.

    ``nearby`` counts the eigenvalues in an interval with the same centre and twice the width.
    """

    low: float
    high: float
    count: int
    nearby: int


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above a shift, by Sylvester's law of inertia.

    The count equals the number of positive pivots of the shifted matrix. The matrix is
    tridiagonalized once with Householder reflections, after which each count takes linear time.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        submatrix = matrix.astype(np.float64)
        diagonal = []
        off_diagonal = [0.0]
        while len(submatrix):
            normal = submatrix[1:, 0].copy()
            diagonal.append(submatrix[0, 0])
            off_diagonal.append(np.linalg.norm(normal))
            submatrix = submatrix[1:, 1:]
            if off_diagonal[-1] > 0:
                normal[0] += np.copysign(off_diagonal[-1], normal[0])
                normal /= np.linalg.norm(normal)
                product = 2 * submatrix @ normal
                update = np.outer(product - (normal @ product) * normal, normal)
                submatrix = submatrix - update - update.T
        self._rows = list(zip(diagonal, np.square(off_diagonal)))

    def above(self, shifts: np.ndarray | list[float]) -> np.ndarray:
        """Count the eigenvalues greater than each shift."""
        counts = np.zeros(len(shifts), np.int64)
        pivots = np.ones(len(shifts))
        # A zero pivot makes the next one infinite, which gives the same count as a tiny pivot.
        with np.errstate(divide="ignore", over="ignore"):
            for diagonal, coupling in self._rows:
                pivots = (
                    diagonal
                    - np.asarray(shifts)
                    - (coupling / pivots if coupling else 0.0)
                )
                counts += ~np.signbit(pivots)
        return counts

    def quietest(self, low: float, high: float) -> float:
        """Return the approximate midpoint of the widest spectral gap in ``[low, high]``."""
        grid = np.linspace(low, high, 4 * len(self._rows) + 4)
        starts = np.flatnonzero(run_start_mask(self.above(grid)))
        lengths = np.diff(starts, append=len(grid))
        return float(grid[starts[lengths.argmax()] + lengths.max() // 2])


def iter_top_intervals(
    covariance: np.ndarray, top_k: int, max_pairs: int = PAIRS_PER_INTERVAL
) -> Iterator[Interval]:
    """Yield intervals covering the ``top_k`` largest nonzero eigenvalues, in descending order.

    Each contains at most ``max_pairs`` eigenvalues, unless they are too tightly clustered to split.
    """
    trace = float(np.trace(covariance))
    if trace <= 0:
        return
    inertia = Inertia(covariance / trace)
    pending = [(inertia.quietest(RELATIVE_NOISE_FLOOR, 2 * RELATIVE_NOISE_FLOOR), 1.5)]
    while pending:
        low, high = pending.pop()
        width = high - low
        n_outer_low, n_low, n_high, n_outer_high = inertia.above(
            [low - width / 2, low, high, high + width / 2]
        ).tolist()
        if n_low == n_high or n_high >= top_k:
            continue
        exceeds_limit = (
            n_low - n_high > max_pairs or n_outer_low - n_outer_high > 3 * max_pairs
        )
        if exceeds_limit and width > _MIN_RELATIVE_WIDTH:
            split_point = inertia.quietest(low + width / 3, high - width / 3)
            pending += [(low, split_point), (split_point, high)]
        else:
            yield Interval(
                low * trace, high * trace, n_low - n_high, n_outer_low - n_outer_high
            )


def compute_eigenpairs(
    covariance: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues in the interval and their unit eigenvectors as rows.

    The subspace is sized for all nearby eigenvectors, so each projection gains at least four digits
    of accuracy. One extra iteration after all pairs converge refines them to full precision.
    """
    tolerance = _RESIDUAL_TOLERANCE * np.linalg.norm(covariance)
    vectors = np.random.default_rng(0).standard_normal(
        (len(covariance), interval.nearby)
    )
    previously_converged = False
    for _ in range(_MAX_PROJECTIONS):
        basis, _ = np.linalg.qr(apply_spectral_projector(covariance, interval, vectors))
        values, coefficients = np.linalg.eigh(basis.T @ covariance @ basis)
        vectors = basis @ coefficients
        residuals = np.linalg.norm(covariance @ vectors - vectors * values, axis=0)
        is_valid = (
            (interval.low < values)
            & (values < interval.high)
            & (residuals <= tolerance)
        )
        converged = is_valid.sum() == interval.count
        if converged and previously_converged:
            return values[is_valid], vectors.T[is_valid]
        previously_converged = converged
    raise ArithmeticError(
        f"found {is_valid.sum()} eigenpairs, but inertia counts {interval}"
    )


def apply_spectral_projector(
    covariance: np.ndarray, interval: Interval, vectors: np.ndarray
) -> np.ndarray:
    """Project the columns of ``vectors`` onto the interval's eigenspace, damping other components.

    The contour is the circle through both endpoints. By symmetry, only its upper half is evaluated.
    """
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    projected = np.zeros_like(vectors)
    identity = np.eye(len(covariance))
    for node, weight in zip(*np.polynomial.legendre.leggauss(QUADRATURE_NODES)):
        offset = radius * np.exp(0.5j * np.pi * (1 + node))
        solution = np.linalg.solve((centre + offset) * identity - covariance, vectors)
        projected += weight / 2 * (offset * solution).real
    return projected
