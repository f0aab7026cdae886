"""SVM with naive Bayes features (NBSVM; Wang and Manning, 2012) over hashed text n-grams.

A text is represented as the set of its word unigrams and bigrams, plus word shape n-grams, which
generalise to unseen words. Each binary feature is scaled by its log-count ratio between the
classes, and each vector is L2-normalised so that long and short texts are comparable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from troycast.llm.arrays import TokenizedTexts, mix64, rolling_hashes, run_start_mask

FEATURE_BITS = 20
WORD_ORDERS, SHAPE_ORDERS = (1, 2), (1, 2, 3)
CALIBRATION_FOLDS = 3
SNIPPET_WORDS = 8


@dataclass(frozen=True)
class SvmSettings:
    """``cost`` weights the hinge loss; ``interpolation`` weights the SVM against naive Bayes."""

    cost: float = 1.0
    smoothing: float = 0.1
    interpolation: float = 0.9
    tolerance: float = 0.05
    max_passes: int = 200
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A linear model with a sigmoid calibration from its margin to the probability of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the signed margin of each feature set."""
        margins = [
            self.weights.take(indices).dot(_l2_normalize(self.ratios.take(indices)))
            for indices in features
        ]
        return np.array(margins, np.float64) + self.bias

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each feature set."""
        return _sigmoid(self.slope * self.margins(features) + self.shift)


def extract_ngram_features(texts: pa.StringArray) -> list[np.ndarray]:
    """Return the sorted, distinct feature indices of all n-grams in each text."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    is_repeat = ~(run_start_mask(hashes) | run_start_mask(text_ids))
    shapes = mix64(2 * words.shapes() + is_repeat)
    packed_keys = []
    for tokens, orders in ((hashes, WORD_ORDERS), (shapes, SHAPE_ORDERS)):
        for order in orders:
            ngrams = rolling_hashes(tokens, order) >> (64 - FEATURE_BITS)
            ngram_text_ids = text_ids[: len(ngrams)]
            packed_keys.append(
                (ngram_text_ids << FEATURE_BITS | ngrams)[
                    ngram_text_ids == text_ids[order - 1 :]
                ]
            )
    sorted_keys = np.sort(np.concatenate(packed_keys))
    unique_keys = sorted_keys[run_start_mask(sorted_keys)]
    offsets = np.searchsorted(
        unique_keys, np.arange(1, len(texts), dtype=np.uint64) << FEATURE_BITS
    )
    return np.split((unique_keys % (1 << FEATURE_BITS)).astype(np.int32), offsets)


def extract_snippets(texts: pa.StringArray) -> pa.StringArray:
    """Extract a few words from the middle of each text, to train on with the text's label.

    Labelled datasets have few very short texts, and a model trained on none tends to reject them.
    """
    words = TokenizedTexts(texts)
    has_words = words.counts > 0
    length = np.minimum(words.counts, 1 + words.counts % SNIPPET_WORDS)[has_words]
    start = words.first[:-1][has_words] + (words.counts[has_words] - length) // 2
    return pc.replace_with_mask(texts, has_words, words.excerpts(start, start + length))


def fit(
    features: Sequence[np.ndarray], labels: np.ndarray, settings: SvmSettings
) -> QualityModel:
    """Fit a model to boolean labels and calibrate it on out-of-fold margins.

    With only one class, the model always predicts that class; with no rows, it predicts label 1.
    """
    if labels.all() or not labels.any():
        zeros = np.zeros(1 << FEATURE_BITS, np.float32)
        return QualityModel(zeros, zeros, np.inf if labels.all() else -np.inf)
    model = _fit_svm(features, labels, settings)
    margins = model.margins(features)
    if min(labels.sum(), (~labels).sum()) >= CALIBRATION_FOLDS:
        rows_by_class = (np.flatnonzero(labels == label) for label in (False, True))
        for fold in zip(
            *(np.array_split(rows, CALIBRATION_FOLDS) for rows in rows_by_class)
        ):
            holdout_rows = np.concatenate(fold)
            train_rows = np.setdiff1d(np.arange(len(labels)), holdout_rows)
            fold_model = _fit_svm(
                [features[row] for row in train_rows], labels[train_rows], settings
            )
            margins[holdout_rows] = fold_model.margins(
                [features[row] for row in holdout_rows]
            )
    return QualityModel(
        model.ratios, model.weights, model.bias, *_fit_sigmoid(margins, labels)
    )


def log_count_ratios(
    features: Sequence[np.ndarray], labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of label 1 to label 0, or zero if unseen."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for indices, label in zip(features, labels):
        counts[int(label), indices] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[seen] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    settings: SvmSettings,
) -> tuple[np.ndarray, float]:
    """Find weights and bias minimising half their squared norm plus ``cost`` times the hinge loss.

    ``rows`` are sparse ``(indices, values)`` pairs. Each step solves the dual problem exactly for
    one row (Hsieh et al., 2008), until no projected gradient exceeds the tolerance. Most rows lie
    beyond the margin and never update, so they are rechecked only once the active set converges.
    """
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    duals, signs = [0.0] * len(rows), signs.tolist()
    curvatures = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(settings.seed)
    active_rows = all_rows = list(range(len(rows)))
    for _ in range(settings.max_passes):
        max_gradient, updated_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            indices, values = rows[row]
            row_weights = weights.take(indices)
            gradient = signs[row] * (float(row_weights.dot(values)) + bias) - 1
            dual = min(max(duals[row] - gradient / curvatures[row], 0.0), settings.cost)
            if dual != duals[row]:
                step = (dual - duals[row]) * signs[row]
                weights.put(indices, row_weights + step * values)
                bias += step
                duals[row] = dual
                max_gradient = max(max_gradient, abs(gradient))
                updated_rows.append(row)
        if max_gradient < settings.tolerance and active_rows is all_rows:
            break
        active_rows = all_rows if max_gradient < settings.tolerance else updated_rows
    return weights, float(bias)


def _fit_svm(
    features: Sequence[np.ndarray], labels: np.ndarray, settings: SvmSettings
) -> QualityModel:
    ratios = log_count_ratios(features, labels, settings.smoothing)
    # Use one buffer for all values: unlike many small ones, it is returned to the OS when freed.
    end_offsets = np.cumsum([len(indices) for indices in features])
    rows = list(
        zip(features, np.split(np.empty(end_offsets[-1], np.float32), end_offsets[:-1]))
    )
    for indices, values in rows:
        values[:] = _l2_normalize(ratios.take(indices))
    weights, bias = dual_coordinate_descent(rows, np.where(labels, 1.0, -1.0), settings)
    mean_magnitude = np.abs(weights).sum() / max(1, np.count_nonzero(ratios))
    interpolated = (
        settings.interpolation * weights + (1 - settings.interpolation) * mean_magnitude
    )
    return QualityModel(
        ratios, interpolated.astype(np.float32), settings.interpolation * bias
    )


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Steps use an upper bound on the loss curvature to avoid overshooting."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    scaled_pinv = 4 * np.linalg.pinv(design)
    coefficients = np.zeros(2)
    for _ in range(2000):
        step = scaled_pinv @ (targets - _sigmoid(design @ coefficients))
        coefficients += step
        if np.abs(step).max() < 1e-4:
            break
    return float(coefficients[0]), float(coefficients[1])


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
