"""Shingle sets and prefix-filter signatures. Any two similar sets share at least one signature.

Tokens are sorted by ascending frequency. A rare token in a set's prefix is a signature by itself.
Frequent tokens would generate too many candidate pairs, so they are grouped by frequency class and
hash, and each signature is a combination of k tokens from one group (Wang et al., 2016).

Two sets with no common signature can share at most k - 1 prefix tokens per group, so the rest are
guaranteed *mismatches*. The prefix is extended until the mismatches exceed what the threshold
allows. The mismatches preceding a signature also bound the size of any match first found through it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from troycast.llm.arrays import (
    TokenizedTexts,
    enumerate_groups,
    counts_to_offsets,
    rolling_hashes,
    run_start_mask,
)

BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts whose shingle sets have at least ``percent`` Jaccard similarity.

    Tokens whose document frequency exceeds the first of ``class_limits`` are indexed in pairs, those
    above the second in triples, and so on. The limits affect performance only, not the result.
    """

    shingle_words: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = (32, 4096)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must be from 1 to 100"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens a set of this size must share with a match."""
        return -(-self.percent * size // 100)

    def reach(self, size: int, mismatches: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match that lacks ``mismatches`` of the ``size`` tokens."""
        return (100 + self.percent) * (size - mismatches) // self.percent - size


def compute_shingle_sets(
    texts: pa.StringArray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Zero-pad each text so that texts shorter than a shingle still produce one.
    starts = counts_to_offsets(words.counts + shingle_words - 1)
    text_idx, word_idx = enumerate_groups(words.counts)
    padded = np.zeros(starts[-1], np.uint64)
    padded[starts[text_idx] + word_idx] = words.hashes()
    shingles = rolling_hashes(padded, shingle_words)
    sizes = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    for start, size in zip(starts.tolist(), sizes.tolist()):
        sorted_hashes = np.sort(shingles[start : start + size])
        yield sorted_hashes[run_start_mask(sorted_hashes)]


def compute_parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words in which each token toggles one bit (Sandes et al., 2020).

    The Hamming distance between two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    num_bits = 64 * BITMAP_WORDS
    flip_counts = np.bincount(
        (tokens >> 32).astype(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


def compute_prefix_signatures(
    tokens: np.ndarray, frequencies: np.ndarray, similarity: SimilaritySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the maximum size of a match found through it.

    A token's value in ``frequencies`` must be consistent across sets, and may be 1 only if no other
    set contains it. Such a token is a guaranteed mismatch and needs no signature.
    """
    size = len(tokens)
    required_mismatches = size - similarity.least_overlap(size) + 1
    num_unique = np.count_nonzero(frequencies == 1)
    if num_unique >= min(required_mismatches, size):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    order = np.argsort(frequencies, kind="stable")
    tokens = tokens[order]
    arity = 1 + np.searchsorted(similarity.class_limits, frequencies[order])
    num_rare = min(np.count_nonzero(arity == 1), required_mismatches)
    signatures = [tokens[num_unique:num_rare]]
    size_bounds = [similarity.reach(size, np.arange(num_unique, num_rare))]
    if num_rare < required_mismatches:
        # Both sets in a pair must group tokens identically, so use the smaller size's bit length.
        for band in range(
            similarity.least_overlap(size).bit_length(), size.bit_length() + 1
        ):
            entries = _generate_combinations(
                tokens[num_rare:],
                arity[num_rare:],
                required_mismatches - num_rare,
                band,
                similarity,
            )
            band_signatures, mismatches = zip(*entries)
            max_sizes = similarity.reach(size, num_rare + np.array(mismatches))
            signatures.append(np.array(band_signatures, np.uint64))
            size_bounds.append(
                max_sizes
                if band == size.bit_length()
                else np.minimum(max_sizes, 2**band - 1)
            )
    return np.concatenate(signatures), np.concatenate(size_bounds)


def _generate_combinations(
    tokens: np.ndarray,
    arity: np.ndarray,
    required_mismatches: int,
    band: int,
    similarity: SimilaritySettings,
) -> Iterator[tuple[int, int]]:
    """Yield the signature and preceding mismatch count of each token combination within a group.

    Stops once ``required_mismatches`` are guaranteed. More groups mean fewer combinations but a
    longer prefix, which may grow by up to half the suffix length. Sets too small for one group per
    frequency class fall back to single tokens.
    """
    prefix_overhead = sum(range(len(similarity.class_limits) + 1))
    num_groups = similarity.least_overlap(2 ** (band - 1)) // (2 * prefix_overhead)
    groups, mismatches = defaultdict(list), 0
    for token, k in zip(
        tokens.tolist(), arity.tolist() if num_groups else [1] * len(tokens)
    ):
        group_tokens = groups[k, token % max(num_groups, 1)]
        for other_tokens in combinations(group_tokens, k - 1):
            yield (token + sum(other_tokens) + band) % 2**64, mismatches
        group_tokens.append(token)
        mismatches += len(group_tokens) >= k
        if mismatches == required_mismatches:
            return
