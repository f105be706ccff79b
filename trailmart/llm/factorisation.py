"""NumPy implementation of a second-order factorisation machine (Rendle, 2010).

Parameters are stored in one array with a column per feature slot. The first row holds the linear
weights. The remaining rows hold the latent factors, whose dot product is the interaction weight for
a pair of features.
"""

from typing import NamedTuple

import numpy as np

from trailmart.llm.arrays import lengths_to_offsets, expand_ranges


class Features(NamedTuple):
    """Sparse feature rows in a CSR-like layout. Every row has at least one feature."""

    slots: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, row_indices: np.ndarray) -> "Features":
        indices = expand_ranges(
            lengths_to_offsets(self.counts)[row_indices], self.counts[row_indices]
        )
        return Features(
            self.slots[indices], self.values[indices], self.counts[row_indices]
        )


class SGDOptimizer(NamedTuple):
    """Mini-batch stochastic gradient descent on the log loss, with gradient norm clipping."""

    steps: int
    learning_rate: float
    weight_decay: float
    seed: int
    batch_size: int = 32

    def run(
        self, initial_parameters: np.ndarray, features: Features, labels: np.ndarray
    ) -> np.ndarray:
        parameters = initial_parameters.copy()
        rng = np.random.default_rng(self.seed)
        for batch_indices in rng.integers(
            len(labels), size=(self.steps, self.batch_size)
        ):
            active_slots, gradient = compute_gradient(
                parameters, features.take(batch_indices), labels[batch_indices]
            )
            gradient /= max(1.0, np.linalg.norm(gradient))
            gradient += self.weight_decay * parameters[:, active_slots]
            parameters[:, active_slots] -= self.learning_rate * gradient
        return parameters


def compute_logits(parameters: np.ndarray, features: Features) -> np.ndarray:
    return _forward(parameters, features)[0]


def probability(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2


def compute_gradient(
    parameters: np.ndarray, features: Features, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the active feature slots and the mean log loss gradient for their parameters."""
    logits, terms, sums = _forward(parameters, features)
    errors = (
        np.repeat((probability(logits) - labels) / len(labels), features.counts)
        * features.values
    )
    partials = np.repeat(sums, features.counts, axis=1) - terms
    partials[0] = 1
    active_slots, inverse_indices = np.unique(features.slots, return_inverse=True)
    return active_slots, np.stack(
        [np.bincount(inverse_indices, errors * row) for row in partials]
    )


def _forward(parameters: np.ndarray, features: Features) -> tuple[np.ndarray, ...]:
    # Compute the pairwise interactions in linear time as (square of sum - sum of squares) / 2.
    row_starts = lengths_to_offsets(features.counts)[:-1]
    terms = parameters.take(features.slots, axis=1) * features.values
    sums = np.add.reduceat(terms, row_starts, axis=1)
    sum_of_squares = np.add.reduceat(np.square(terms[1:]).sum(axis=0), row_starts)
    return sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2, terms, sums
