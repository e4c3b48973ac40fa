"""A factorisation machine (Rendle, 2010) for binary classification of sparse features."""

from typing import NamedTuple

import numpy as np

from codeloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
)


class SparseRows(NamedTuple):
    """A CSR matrix with no empty rows. Row `i` spans `bounds[i]:bounds[i + 1]` of `indices` and `values`."""

    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.indices[entries], self.values[entries]
        )

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            vector.take(self.indices) * self.values, self.bounds[:-1]
        )


class FactorisationMachine(NamedTuple):
    """A second-order model in which features i and j have interaction weight `factors[:, i] @ factors[:, j]`."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probabilities and the per-factor sums for each row.

        Pairwise interactions are computed in linear time as (squared sum - sum of squares) / 2.
        """
        sums = np.empty((len(self.factors), len(rows.bounds) - 1))
        squares = np.zeros(len(rows.values))
        for factor, factor_sum in zip(self.factors, sums):
            terms = factor.take(rows.indices) * rows.values
            factor_sum[:] = np.add.reduceat(terms, rows.bounds[:-1])
            squares += terms * terms
        interactions = (
            (sums * sums).sum(axis=0) - np.add.reduceat(squares, rows.bounds[:-1])
        ) / 2
        return (
            1 + np.tanh((self.bias + rows.dot(self.weights) + interactions) / 2)
        ) / 2, sums


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    width: int,
    rank: int,
    steps: int,
    seed: int,
    batch_rows: int = 64,
    rate: float = 0.3,
    factor_rate: float = 0.03,
    penalty: float = 1e-3,
    dropout: float = 0.2,
) -> FactorisationMachine:
    """Minimise the logistic loss, with an L2 `penalty`, using mini-batch AdaGrad.

    Factors use a lower learning rate than the linear weights, and each batch drops a `dropout` fraction of its
    features. Both keep the interactions from overfitting a small sample.

    If `labels` does not contain both classes, return a model that always predicts the smoothed positive rate.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    # The first row holds the linear weights; the rest hold the factors.
    params = np.zeros((1 + rank, width), np.float32)
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(bias, params[0], params[1:])

    rng = np.random.default_rng(seed)
    seen_features = np.bincount(rows.indices).nonzero()[0]
    params[1:, seen_features] = rng.normal(0, 0.02, (rank, len(seen_features)))
    # A positive initial accumulator keeps a rare feature's first update proportional to its gradient.
    accumulator = np.full_like(params, 1e-3)
    bias_accumulator = 1e-3
    learning_rates = np.array([[rate]] + [[factor_rate]] * rank)
    for _ in range(steps):
        sampled_rows = rng.integers(len(labels), size=batch_rows)
        batch = rows.take(sampled_rows)
        batch.values[:] *= (rng.random(len(batch.values)) >= dropout) / (1 - dropout)
        probabilities, sums = FactorisationMachine(
            bias, params[0], params[1:]
        )._forward(batch)
        errors = (probabilities - labels[sampled_rows]) / batch_rows

        order = np.argsort(batch.indices, kind="stable")
        row_ids = offsets_to_row_indices(batch.bounds)[order]
        indices = batch.indices[order]
        values = batch.values[order]
        partials = np.vstack(
            (
                np.ones(len(row_ids)),
                sums.take(row_ids, axis=1) - params[1:].take(indices, axis=1) * values,
            )
        )
        starts = is_run_start(indices).nonzero()[0]
        features = indices[starts]
        gradient = (
            np.add.reduceat(partials * (errors[row_ids] * values), starts, axis=1)
            + penalty * params[:, features]
        )
        accumulator[:, features] += gradient * gradient
        params[:, features] -= (
            learning_rates * gradient / np.sqrt(accumulator[:, features])
        )
        bias_accumulator += errors.sum() ** 2
        bias -= rate * errors.sum() / np.sqrt(bias_accumulator)
    return FactorisationMachine(float(bias), params[0], params[1:])
