"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from blotter.llm.arrays import reduce_lists, find_runs
from blotter.llm.sparse import SparseRows, sigmoid


@dataclass
class FactorisationMachine:
    """A linear model plus pairwise feature interactions, scored by dot products of latent vectors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 8,
        *,
        steps: int = 400,
        batch_size: int = 64,
        learning_rate: float = 0.1,
        penalties: np.ndarray | float = 1e-4,
        seed: int = 0,
    ) -> FactorisationMachine:
        """Minimise log loss using mini-batch AdaGrad with per-feature L2 regularisation.

        Features absent from the training data stay at zero. Unless both classes are present, only
        the bias is set, to the smoothed log-odds of the positive class.
        """
        rng = np.random.default_rng(seed)
        n_positives = float(labels.sum())
        bias = np.log((n_positives + 0.5) / (len(labels) - n_positives + 0.5))
        # Column 0 holds the weights and the rest hold the factors, so one step updates both.
        parameters = np.zeros((n_features, 1 + rank), np.float32)
        model = cls(bias, parameters[:, 0], parameters[:, 1:])
        if not 0 < n_positives < len(labels):
            return model

        seen_features = np.flatnonzero(np.bincount(examples.columns))
        model.factors[seen_features] = rng.normal(0, 0.01, (len(seen_features), rank))
        penalties = np.broadcast_to(penalties, n_features).astype(np.float32)
        squared_grad_sums = np.full_like(parameters, 1e-3)
        batches = np.resize(
            rng.permutation(len(labels)), (steps, min(batch_size, len(labels)))
        )
        for batch in batches:
            active_features, gradient, bias_gradient = model._gradient(
                examples.take(batch), labels[batch]
            )
            gradient += penalties[active_features, None] * parameters[active_features]
            squared_grad_sums[active_features] += gradient**2
            parameters[active_features] -= (
                learning_rate * gradient / np.sqrt(squared_grad_sums[active_features])
            )
            model.bias -= learning_rate * bias_gradient
        return cls(model.bias, model.weights.copy(), model.factors.copy())

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return sigmoid(self._forward(rows)[0])

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits and the intermediate values needed for the gradient.

        Pairwise interactions are computed in linear time as ``(square of sum - sum of squares) / 2``.
        """
        terms = self.factors[rows.columns] * rows.values[:, None]
        sums = reduce_lists(np.add, terms, rows.lengths)
        unary_terms = self.weights[rows.columns] * rows.values - 0.5 * np.einsum(
            "ij,ij->i", terms, terms
        )
        logits = (
            self.bias
            + reduce_lists(np.add, unary_terms, rows.lengths)
            + 0.5 * (sums**2).sum(axis=1)
        )
        return logits, sums, terms

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return a batch's active features, their mean-loss gradients and the bias gradient."""
        logits, sums, terms = self._forward(rows)
        errors = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        entry_gradients = np.column_stack(
            (np.ones_like(rows.values), sums.repeat(rows.lengths, 0) - terms)
        )
        entry_gradients *= (errors.repeat(rows.lengths) * rows.values)[:, None]
        order = np.argsort(rows.columns, kind="stable")
        starts, lengths = find_runs(rows.columns[order])
        gradient = reduce_lists(np.add, entry_gradients[order], lengths)
        return rows.columns[order[starts]], gradient, float(errors.sum())
