"""An FM-index over word sequences for finding substrings shared with owners that have lower ids.

The text is stored only as its Burrows-Wheeler transform, in a bit-packed wavelet tree. Matching
statistics are computed by backward search, falling back to the parent LCP interval when a step
fails (Ohlebusch, Gog and Kügel, 2010). The search is vectorized across all sequences in a batch.
"""

from __future__ import annotations

import numpy as np

from troycast.llm.arrays import enumerate_groups, counts_to_offsets, run_start_mask

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_bits = self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        return self._before.take(word_idx) + np.bitwise_count(low_bits)


class WaveletTree:
    """Stores non-negative integers as one bit vector per bit position, in wavelet matrix layout."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels: list[tuple[int, RankBitVector]] = []
        for bit_idx in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = (values >> bit_idx & 1).astype(bool)
            self._levels.append((bit_idx, RankBitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's occurrence count before its position, plus a per-value constant."""
        for bit_idx, level in self._levels:
            ones = level.ones_before(positions)
            positions = np.where(
                values >> bit_idx & 1, level.zeros + ones, positions - ones
            )
        return positions

    def smallest(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum of each range, given a row of starts and a row of stops."""
        minima = np.zeros(ranges.shape[1], np.int64)
        for _, level in self._levels:
            ones = level.ones_before(ranges)
            zeros = ranges - ones
            all_ones = zeros[0] == zeros[1]
            ranges = np.where(all_ones, level.zeros + ones, zeros)
            minima = 2 * minima + all_ones
        return minima


class FMIndex:
    """Indexes concatenated sequences of positive ``symbols``, given ``lengths`` and ``owners``."""

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> None:
        text = np.insert(symbols, np.cumsum(lengths), 0)
        suffixes, self._shared = _build_suffix_and_lcp_arrays(text)
        self._owner_ids, owner_ranks = np.unique(owners, return_inverse=True)
        self._owners = WaveletTree(
            np.repeat(owner_ranks.astype(np.int32), lengths + 1)[suffixes]
        )
        self._preceding = WaveletTree(text[suffixes - 1])
        symbol_offsets = counts_to_offsets(np.bincount(text))[:-1]
        alphabet = np.arange(len(symbol_offsets))
        self._shift = symbol_offsets - self._preceding.descend(
            alphabet, np.zeros_like(alphabet)
        )
        self._enclosing = np.stack(
            [_nearest_smaller(self._shared, step) for step in (-1, 1)]
        )
        self._everything = np.array([[0], [len(text)]])

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        Only indexed sequences with a lower owner id count. Symbol 0 is an out-of-vocabulary word.
        """
        statistics = np.zeros(len(symbols), np.int32)
        offsets = counts_to_offsets(lengths)
        starts, positions = offsets[:-1], offsets[1:] - 1
        owner_ranks = np.searchsorted(self._owner_ids, owners)
        match_lengths = np.zeros(len(lengths), np.int32)
        ranges = np.repeat(self._everything, len(lengths), axis=1)
        while (is_active := positions >= starts).any():
            starts, positions, owner_ranks, match_lengths, ranges = (
                state.compress(is_active, axis=-1)
                for state in (starts, positions, owner_ranks, match_lengths, ranges)
            )
            symbol = symbols[positions]
            next_ranges = self._shift[symbol] + self._preceding.descend(symbol, ranges)
            can_extend = (symbol > 0) & (next_ranges[0] < next_ranges[1])
            can_extend &= self._owners.smallest(next_ranges) < owner_ranks
            needs_retry = ~can_extend & (match_lengths > 0) & (symbol > 0)
            parent_ranges, parent_lengths = self._widen(ranges[:, needs_retry])
            ranges = np.where(can_extend, next_ranges, self._everything)
            match_lengths = np.where(can_extend, match_lengths + 1, 0)
            statistics[positions] = match_lengths
            ranges[:, needs_retry], match_lengths[needs_retry] = (
                parent_ranges,
                parent_lengths,
            )
            positions = positions - ~needs_retry
        return statistics

    def _widen(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix range and its common prefix length."""
        boundary = np.where(self._shared[ranges[0]] >= self._shared[ranges[1]], *ranges)
        return self._enclosing[:, boundary], self._shared[boundary]


def find_maximal_matches(
    statistics: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence, start and stop of maximal matches of at least ``min_length`` words."""
    sequence, start = enumerate_groups(lengths)
    stop = start + statistics
    mask = (statistics >= min_length) & (run_start_mask(stop) | (start == 0))
    return sequence[mask], start[mask], stop[mask]


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 in the text is treated as a unique sentinel, so no match crosses one. The LCP array is
    padded with -1 at both ends.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(size), text.astype(np.int64) + size)
    ranks: list[np.ndarray] = []
    while True:
        suffixes = np.argsort(keys)
        rank = np.empty(size, np.int32)
        rank[suffixes] = np.cumsum(run_start_mask(keys[suffixes])) - 1
        if rank[suffixes[-1]] == size - 1:
            break
        keys = rank.astype(np.int64) * size + np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank)
    lcp = np.zeros(size - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) << level
    return suffixes, np.pad(lcp, 1, constant_values=-1)


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Return the index of each element's nearest smaller value in direction ``step`` (-1 or 1).

    The first and last values must be smaller than all others.
    """
    nearest = np.arange(len(values), dtype=np.int32)
    nearest[1:-1] += step
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
