"""Factorization machine scoring and gradient descent on batches of sparse vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 32
_MOMENTUM = 0.9
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Interaction rank and training hyperparameters.

    Each of the ``passes`` runs ``steps`` gradient steps on every shard, then averages the
    resulting parameters across shards.
    """

    rank: int = 8
    passes: int = 4
    steps: int = 96
    learning_rate: float = 0.2
    decay: float = 1e-4
    seed: int = 0

    def start(self, num_slots: int) -> np.ndarray:
        """Initialize parameters: a column of weight and factors per slot, then a bias column."""
        parameters = np.random.default_rng(self.seed).normal(
            0, 0.02, (self.rank + 1, num_slots + 1)
        )
        parameters[0] = 0
        return parameters.astype(np.float32)

    def descend(
        self, parameters: np.ndarray, shard: pa.Table, pass_number: int
    ) -> np.ndarray:
        """Minimize logistic loss on a shard's ``features`` and ``label`` using momentum SGD."""
        vectors = shard["features"].combine_chunks()
        labels = shard["label"].to_numpy()
        rng = np.random.default_rng([self.seed, pass_number])
        minibatches = np.resize(rng.permutation(len(labels)), (self.steps, _BATCH_ROWS))
        parameters, velocity = parameters.copy(), np.zeros_like(parameters)
        for indices in minibatches:
            gradient = loss_gradient(parameters, vectors.take(indices), labels[indices])
            gradient /= max(np.sqrt(np.square(gradient).sum()) / _MAX_GRADIENT_NORM, 1)
            velocity = _MOMENTUM * velocity + gradient + self.decay * parameters
            parameters -= self.learning_rate * velocity
        return parameters


def predict_probabilities(
    parameters: np.ndarray, vectors: pa.StructArray
) -> np.ndarray:
    """Return the predicted probability for each vector."""
    return _forward(parameters, *_to_coo_arrays(vectors), len(vectors))[0]


def loss_gradient(
    parameters: np.ndarray, vectors: pa.StructArray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss."""
    rows, slots, values = _to_coo_arrays(vectors)
    probabilities, terms, sums = _forward(parameters, rows, slots, values, len(vectors))
    errors = (probabilities - labels) / len(labels)
    partials = sums[:, rows] - terms
    partials[0] = 1
    gradient = _sum_by_group(
        partials * (errors[rows] * values), slots, parameters.shape[1]
    )
    gradient[0, -1] = errors.sum()
    return gradient.astype(parameters.dtype)


def _to_coo_arrays(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slots = vectors.field("slots")
    values = vectors.field("values")
    rows = np.repeat(np.arange(len(vectors)), slots.value_lengths().to_numpy())
    return rows, slots.flatten().to_numpy().astype(np.intp), values.flatten().to_numpy()


def _forward(
    parameters: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    values: np.ndarray,
    num_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass, returning probabilities, per-feature terms and their per-row sums.

    The sum of all pairwise products is computed as (square of the sum - sum of the squares) / 2.
    """
    terms = parameters.take(slots, axis=1) * values
    sums = _sum_by_group(terms, rows, num_rows)
    sum_squares = np.bincount(rows, np.square(terms[1:]).sum(axis=0), num_rows)
    logits = (
        parameters[0, -1]
        + sums[0]
        + (np.square(sums[1:]).sum(axis=0) - sum_squares) / 2
    )
    return np.exp(-np.logaddexp(0, -logits)), terms, sums


def _sum_by_group(terms: np.ndarray, groups: np.ndarray, num_groups: int) -> np.ndarray:
    return np.array([np.bincount(groups, row, num_groups) for row in terms])
