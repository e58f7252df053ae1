"""Classifier chains of sparse logistic models (Read et al., "Classifier Chains for Multi-label Classification")."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 22
# Maximum features per model. Each must occur in several positive rows, and far more often than expected by chance.
MAX_FEATURES = 512
MIN_POSITIVE_ROWS = 3
MIN_CHI_SQUARED = 20.0
L1_PENALTY = 1.0
L2_PENALTY = 0.02
COORDINATE_DESCENT_PASSES = 40
# Later links receive earlier probabilities as log odds, scaled by this factor to match the range of the other inputs.
LOG_ODDS_SCALE = 0.1


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` has its distinct ``features`` and their ``values`` at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def entries(
        self, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(rows, columns, values)`` for the sorted ``feature_ids``. Columns index into ``feature_ids``."""
        is_selected = np.zeros(2**FEATURE_BITS, bool)
        is_selected[feature_ids] = True
        entry_indices = np.flatnonzero(is_selected[self.features])
        rows = np.searchsorted(self.offsets, entry_indices, "right") - 1
        return (
            rows,
            np.searchsorted(feature_ids, self.features[entry_indices]),
            self.values[entry_indices],
        )


@dataclass(frozen=True)
class ChainLink:
    """The logistic model for one label, with weights for its ``features`` and for earlier labels in the chain."""

    features: np.ndarray
    weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def probabilities(
        self, matrix: SparseRows, earlier_probs: np.ndarray
    ) -> np.ndarray:
        rows, columns, values = matrix.entries(self.features)
        feature_logits = np.bincount(
            rows, self.weights[columns] * values, matrix.n_rows
        )
        return _sigmoid(
            feature_logits
            + _scaled_log_odds(earlier_probs) @ self.earlier_weights
            + self.bias
        )


def fit_chain(
    matrix: SparseRows, labels: np.ndarray, folds: np.ndarray
) -> list[ChainLink]:
    """Fit one link per column of ``labels``, where NaN marks a missing label.

    Each link is trained on the earlier links' out-of-fold probabilities, split by ``folds``, so its weights reflect
    how well those links perform on unseen data.
    """
    chain = []
    earlier_probs = np.empty((matrix.n_rows, 0))
    for link_number, target in enumerate(labels.T, 1):
        is_labelled = ~np.isnan(target)
        chain.append(_fit_link(matrix, earlier_probs, target > 0, is_labelled))
        if link_number < labels.shape[1]:
            out_of_fold_probs = np.empty(matrix.n_rows)
            for fold in np.unique(folds):
                link = _fit_link(
                    matrix, earlier_probs, target > 0, is_labelled & (folds != fold)
                )
                out_of_fold_probs[folds == fold] = link.probabilities(
                    matrix, earlier_probs
                )[folds == fold]
            earlier_probs = np.column_stack([earlier_probs, out_of_fold_probs])
    return chain


def predict_chain_probabilities(
    chain: Sequence[ChainLink], matrix: SparseRows
) -> np.ndarray:
    """Predict one probability column per link, passing each link the predictions of the links before it."""
    probs = np.empty((matrix.n_rows, 0))
    for link in chain:
        probs = np.column_stack([probs, link.probabilities(matrix, probs)])
    return probs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _scaled_log_odds(probabilities: np.ndarray) -> np.ndarray:
    return LOG_ODDS_SCALE * np.log(probabilities / (1 - probabilities))


def _count_rows_per_feature(matrix: SparseRows, row_mask: np.ndarray) -> np.ndarray:
    """Count the rows in ``row_mask`` that contain each feature."""
    counts = np.zeros(2**FEATURE_BITS, np.int32)
    for row in np.flatnonzero(row_mask):
        counts[matrix.features[matrix.offsets[row] : matrix.offsets[row + 1]]] += 1
    return counts


def _select_features(
    matrix: SparseRows, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    positive_counts = _count_rows_per_feature(matrix, is_positive)
    features = np.flatnonzero(positive_counts >= MIN_POSITIVE_ROWS)
    observed = positive_counts[features]
    total = (
        positive_counts[features]
        + _count_rows_per_feature(matrix, is_negative)[features]
    )
    n_rows = max(is_positive.sum() + is_negative.sum(), 1)
    base_rate = is_positive.sum() / n_rows
    excess = np.maximum(observed - base_rate * total, 0)
    chi_squared = excess**2 / np.maximum(
        total * (1 - total / n_rows) * base_rate * (1 - base_rate), 1e-9
    )
    top_indices = np.argsort(-chi_squared, kind="stable")[:MAX_FEATURES]
    return np.sort(features[top_indices[chi_squared[top_indices] >= MIN_CHI_SQUARED]])


def _fit_link(
    matrix: SparseRows,
    earlier_probs: np.ndarray,
    is_positive: np.ndarray,
    is_train: np.ndarray,
) -> ChainLink:
    """Fit elastic-net logistic regression on the ``is_train`` rows, using coordinate descent with Newton steps."""
    features = _select_features(matrix, is_train & is_positive, is_train & ~is_positive)
    rows, columns, values = matrix.entries(features)
    entries = np.flatnonzero(is_train[rows])
    entries_by_feature = np.split(
        entries[np.argsort(columns[entries])], np.cumsum(np.bincount(columns[entries]))
    )[:-1]
    train_rows = np.flatnonzero(is_train)
    inputs = [
        (train_rows, column)
        for column in (
            np.ones(len(train_rows)),
            *_scaled_log_odds(earlier_probs[is_train]).T,
        )
    ]
    inputs += [
        (rows[indices], values[indices].astype(float)) for indices in entries_by_feature
    ]

    weights = np.zeros(len(inputs))
    logits = np.zeros(matrix.n_rows)
    for iteration in range(COORDINATE_DESCENT_PASSES):
        # Most weights stay at zero, so most iterations update only the active set of non-zero weights.
        for coord in np.flatnonzero(weights) if iteration % 5 else range(len(inputs)):
            input_rows, values = inputs[coord]
            predicted = _sigmoid(logits[input_rows])
            gradient = (
                predicted - is_positive[input_rows]
            ) @ values + L2_PENALTY * weights[coord]
            hessian = (predicted * (1 - predicted)) @ values**2 + L2_PENALTY
            newton_weight = weights[coord] - gradient / hessian
            soft_thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - L1_PENALTY / hessian, 0
            )
            step = min(max(soft_thresholded - weights[coord], -1), 1)
            weights[coord] += step
            logits[input_rows] += step * values
    bias, earlier_weights, feature_weights = np.split(
        weights, [1, 1 + earlier_probs.shape[1]]
    )
    return ChainLink(
        features[feature_weights != 0],
        feature_weights[feature_weights != 0],
        earlier_weights,
        float(bias[0]),
    )
