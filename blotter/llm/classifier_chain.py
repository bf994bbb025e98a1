"""A chain of logistic regressions, each using the preceding models' predictions as features.

Each model must learn how reliable its predecessors are on unseen text. It is therefore trained on
their out-of-fold probabilities rather than on the true labels or their in-sample predictions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from blotter.llm.arrays import list_parent_indices, reduce_lists
from blotter.llm.sparse import SparseRows, sigmoid

# Minimum G-test statistic against the label for a feature to be selected (p of about 0.0001).
MIN_EVIDENCE = 15.0

_STEPS, _RATE, _PENALTY = 150, 0.25, 0.3


@dataclass
class CategoryModel:
    """Logistic regression for one category, over binary features and earlier models' probabilities."""

    bias: float
    columns: np.ndarray
    weights: np.ndarray
    earlier_weights: np.ndarray

    def predict(
        self, rows: SparseRows, earlier_probs: np.ndarray, n_features: int
    ) -> np.ndarray:
        weights = np.zeros(n_features, np.float32)
        weights[self.columns] = self.weights
        sparse_logits = reduce_lists(np.add, weights[rows.columns], rows.lengths)
        return sigmoid(self.bias + sparse_logits + earlier_probs @ self.earlier_weights)


@dataclass
class ClassifierChain:
    """A multi-label classifier with one model per category, applied in category order."""

    links: list[CategoryModel]
    n_features: int

    @classmethod
    def fit(
        cls, examples: SparseRows, labels: np.ndarray, n_features: int, folds: int = 3
    ) -> ClassifierChain:
        """Fit one model per column of ``labels``. The examples must already be shuffled."""
        fold_ids = np.arange(len(labels)) % folds
        # Only features present in positive examples can be selected, so reindex and fit on those.
        candidates = np.unique(
            examples.take(np.flatnonzero(labels.any(axis=1))).columns
        )
        splits = [
            examples.take(np.flatnonzero(fold_ids == fold)).only(candidates, n_features)
            for fold in range(folds)
        ]
        earlier_probs = [np.zeros((len(split), 0)) for split in splits]
        models = []
        for category in range(labels.shape[1]):
            fold_data = [
                _Fold(
                    split,
                    labels[fold_ids == fold, category],
                    earlier_probs[fold],
                    len(candidates),
                )
                for fold, split in enumerate(splits)
            ]
            models.append(_fit_link(fold_data))
            for fold, held_out in enumerate(
                fold_data if category + 1 < labels.shape[1] else ()
            ):
                model = _fit_link(fold_data[:fold] + fold_data[fold + 1 :])
                out_of_fold_probs = model.predict(
                    held_out.rows, held_out.earlier, len(candidates)
                )
                earlier_probs[fold] = np.column_stack(
                    (held_out.earlier, out_of_fold_probs)
                )
        return cls(
            [replace(model, columns=candidates[model.columns]) for model in models],
            n_features,
        )

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probabilities, indexed by ``[row, category]``."""
        probs = np.zeros((len(rows), 0))
        for model in self.links:
            probs = np.column_stack(
                (probs, model.predict(rows, probs, self.n_features))
            )
        return probs


class _Fold:
    """A cross-validation fold for one category, with feature counts for all and positive examples."""

    def __init__(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        earlier_probs: np.ndarray,
        n_features: int,
    ):
        self.rows = rows
        self.labels = labels
        self.earlier = earlier_probs
        positives = rows.take(np.flatnonzero(labels))
        self.in_all = np.bincount(rows.columns, minlength=n_features)
        self.in_positives = np.bincount(positives.columns, minlength=n_features)


def _fit_link(folds: list[_Fold]) -> CategoryModel:
    labels = np.concatenate([fold.labels for fold in folds])
    earlier_probs = np.concatenate([fold.earlier for fold in folds])
    columns, scales = _select_features(folds, labels.sum(), len(labels))

    selected = [fold.rows.only(columns, len(fold.in_all)) for fold in folds]
    feature_indices = np.concatenate(
        [rows.columns for rows in selected], dtype=np.int64
    )
    row_indices = list_parent_indices(
        np.concatenate([rows.lengths for rows in selected])
    )

    # Full-batch Adam. The bias and the earlier probabilities' weights are the first parameters.
    dense = np.column_stack((np.ones(len(labels)), earlier_probs))
    prior = np.zeros(dense.shape[1] + len(columns))
    prior[0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    parameters = prior.copy()
    moment1 = 0.0
    moment2 = 0.0
    dense_weights, sparse_weights = np.split(parameters, [dense.shape[1]])
    for step in range(1, _STEPS + 1):
        sparse_logits = np.bincount(
            row_indices, (sparse_weights * scales)[feature_indices], len(labels)
        )
        errors = sigmoid(dense @ dense_weights + sparse_logits) - labels
        sparse_gradient = (
            np.bincount(feature_indices, errors[row_indices], len(columns)) * scales
        )
        gradient = np.append(errors @ dense, sparse_gradient) + _PENALTY * (
            parameters - prior
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        parameters -= _RATE * (1 - step / _STEPS) * moment1 / (np.sqrt(moment2) + 1e-9)
    return CategoryModel(
        dense_weights[0], columns, sparse_weights * scales, dense_weights[1:]
    )


def _select_features(
    folds: list[_Fold], n_positives: float, n_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that strongly predict a category, with their naive Bayes log-count ratios.

    Scaling by this ratio (Wang and Manning, 2012) upweights rare but highly predictive words. Only
    positively associated features are selected, so benign text cannot mask toxic content.
    """
    positive_counts = sum(fold.in_positives for fold in folds)
    columns = np.flatnonzero(positive_counts > 1)
    pos_freq = positive_counts[columns]
    total_freq = sum(fold.in_all[columns] for fold in folds)
    neg_freq = total_freq - pos_freq
    base_rate = (n_positives + 0.5) / (n_examples + 1)
    log_likelihood_ratio = pos_freq * np.log(pos_freq / total_freq / base_rate)
    log_likelihood_ratio += neg_freq * np.log(
        np.maximum(neg_freq, 1) / total_freq / (1 - base_rate)
    )
    log_count_ratio = np.log(
        (pos_freq + base_rate)
        / base_rate
        * (1 - base_rate)
        / (neg_freq + 1 - base_rate)
    )
    is_selected = (2 * log_likelihood_ratio >= MIN_EVIDENCE) & (log_count_ratio > 1)
    return columns[is_selected], log_count_ratio[is_selected]
