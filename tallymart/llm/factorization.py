"""A factorization machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a small vector of latent factors. Pairwise interactions are
inner products of these vectors, so the model learns them without explicit feature crosses.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallymart.llm import arrays


class SparseRows(NamedTuple):
    """A CSR matrix. Row i spans ``bounds[i] : bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_idx: np.ndarray) -> SparseRows:
        sizes = self.bounds[row_idx + 1] - self.bounds[row_idx]
        entry_idx = arrays.concat_ranges(self.bounds[row_idx], sizes)
        return SparseRows(
            arrays.sizes_to_offsets(sizes),
            self.columns[entry_idx],
            self.values[entry_idx],
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``entries``, an array aligned with ``values``."""
        is_nonempty = np.diff(self.bounds) > 0
        row_sums = np.zeros((len(is_nonempty), *entries.shape[1:]), entries.dtype)
        row_sums[is_nonempty] = np.add.reduceat(entries, self.bounds[:-1][is_nonempty])
        return row_sums


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the log loss. ``factors=0`` gives a linear model.

    The L2 penalties are precisions of Gaussian priors, so their effect shrinks with more examples.
    """

    factors: int = 8
    steps: int = 2000
    batch_rows: int = 128
    weight_rate: float = 0.5
    factor_rate: float = 0.1
    weight_penalty: float = 0.1
    factor_penalty: float = 2.0
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """A model with one row of ``parameters`` per feature: its weight, then its latent factors."""

    bias: float
    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probabilities, parameters scaled by each entry's value, and their per-row sums."""
        terms = self.parameters[rows.columns] * rows.values[:, None]
        row_sums = rows.sums(terms)
        interactions = (row_sums[:, 1:] ** 2).sum(axis=1) - rows.sums(
            (terms[:, 1:] ** 2).sum(axis=1)
        )
        logits = self.bias + row_sums[:, 0] + interactions / 2
        return np.exp(-np.logaddexp(0, -logits)), terms, row_sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias and parameters."""
        probabilities, terms, row_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_idx = arrays.parent_indices(np.diff(rows.bounds))
        entry_grads = row_sums[row_idx] - terms
        entry_grads[:, 0] = 1
        entry_grads *= (errors[row_idx] * rows.values)[:, None]
        grads = [
            np.bincount(rows.columns, grad, len(self.parameters))
            for grad in entry_grads.T
        ]
        return errors.sum(), np.column_stack(grads)


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, num_features: int, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a model deterministically. Column indices in ``rows`` must be below ``num_features``."""
    rng = np.random.default_rng(config.seed)
    is_factor = np.arange(1 + config.factors) > 0
    learning_rates = np.where(is_factor, config.factor_rate, config.weight_rate)
    penalties = np.where(is_factor, config.factor_penalty, config.weight_penalty) / len(
        labels
    )

    bias = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    parameters = rng.normal(0, 0.01, (num_features, len(is_factor))) * is_factor
    bias_grad_sq_sum = 1e-4
    grad_sq_sums = np.full_like(parameters, 1e-4)
    for _ in range(config.steps):
        batch_idx = rng.choice(
            len(labels), min(config.batch_rows, len(labels)), replace=False
        )
        model = FactorizationMachine(bias, parameters)
        bias_grad, grads = model.gradients(rows.take(batch_idx), labels[batch_idx])
        grads = grads + penalties * parameters
        bias_grad_sq_sum = bias_grad_sq_sum + bias_grad**2
        grad_sq_sums = grad_sq_sums + grads**2
        bias -= config.weight_rate * bias_grad / np.sqrt(bias_grad_sq_sum)
        parameters -= learning_rates * grads / np.sqrt(grad_sq_sums)
    return FactorizationMachine(float(bias), parameters)
