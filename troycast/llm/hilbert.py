"""Hilbert curve indices in any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np

KEY_BITS = 128

_MAX_CELL_BITS = 16


def compute_hilbert_keys(
    points: np.ndarray, min_value: int, max_value: int
) -> np.ndarray:
    """Return a Hilbert sort key, as a row of bytes, for each point in the given coordinate range.

    The grid resolution is limited by ``KEY_BITS``. With more dimensions than key bits, each key is
    a prefix of the full Hilbert index, which gives the same ordering at a coarser granularity.
    """
    bits = min(_MAX_CELL_BITS, -(-KEY_BITS // max(points.shape[1], 1)))
    normalized = (points - float(min_value)) / (float(max_value) - float(min_value) + 1)
    cells = np.minimum(normalized * 2**bits, 2**bits - 1).astype(np.uint16)
    padded_bits = np.zeros((len(points), KEY_BITS), np.uint8)
    index_bits = compute_hilbert_index_bits(cells, bits)[:, :KEY_BITS]
    padded_bits[:, : index_bits.shape[1]] = index_bits
    return np.packbits(padded_bits, axis=1)


def compute_hilbert_index_bits(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the bits of each cell's Hilbert index, most significant first."""
    axes = cells.T.copy()
    # From coarse to fine, reflect or rotate each half so that its sub-curve starts at its origin.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_upper)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_upper
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.bitwise_xor.accumulate(gray_code).T
