"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are processed as a batch: their items are concatenated, and ``lengths`` gives the length of each sequence.
"""

from collections import deque
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from starmart.llm.texts import sequence_positions


class LinearChainCRF(NamedTuple):
    """A binary CRF that scores ``features @ weights`` per item labelled 1 and ``coupling`` per equal adjacent pair."""

    weights: np.ndarray
    coupling: float

    def marginals(
        self, features: Iterable[np.ndarray], lengths: np.ndarray
    ) -> np.ndarray:
        """Return each item's probability of label 1 given its full sequence. ``features`` yields batches of rows."""
        emissions = np.concatenate(
            [(batch * self.weights).sum(axis=1) for batch in features]
        )
        forward, backward = _forward_backward(emissions, lengths, self.coupling)
        return _sigmoid(forward + backward - emissions)


def fit_chain_model(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, ridge: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood under a Gaussian prior of precision ``ridge``."""
    successors = np.flatnonzero(sequence_positions(lengths) > 0)
    agreements = np.count_nonzero(labels[successors] == labels[successors - 1])
    last_indices = (np.cumsum(lengths) - 1)[lengths > 0]

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ parameters[:-1]
        coupling = parameters[-1]
        forward, backward = _forward_backward(emissions, lengths, coupling)
        left = forward[successors - 1]
        right = backward[successors]
        log_partition = (
            np.logaddexp(coupling, left).sum()
            + np.logaddexp(0, forward[last_indices]).sum()
        )
        agreement_probs = _sigmoid(
            coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        loss = (
            log_partition
            - emissions @ labels
            - coupling * agreements
            + ridge / 2 * parameters @ parameters
        )
        errors = _sigmoid(forward + backward - emissions) - labels
        return (
            loss,
            np.append(errors @ features, agreement_probs.sum() - agreements)
            + ridge * parameters,
        )

    parameters = _minimise_lbfgs(loss_and_gradient, np.zeros(features.shape[1] + 1))
    return LinearChainCRF(parameters[:-1], float(parameters[-1]))


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward (prefix) and backward (suffix) log-odds of label 1. Both include its own emission."""
    forward = emissions.copy()
    backward = emissions.copy()
    last_indices = np.cumsum(lengths) - 1
    first_indices = last_indices - lengths + 1
    for step in range(1, lengths.max(initial=0)):
        is_active = last_indices - first_indices >= step
        first_indices = first_indices[is_active]
        last_indices = last_indices[is_active]
        for log_odds, indices, offset in (
            (forward, first_indices + step, -1),
            (backward, last_indices - step, 1),
        ):
            neighbour = log_odds[indices + offset]
            log_odds[indices] += np.logaddexp(0, neighbour + coupling) - np.logaddexp(
                coupling, neighbour
            )
    return forward, backward


def _minimise_lbfgs(
    objective: Callable, point: np.ndarray, max_iter: int = 120, history_size: int = 20
) -> np.ndarray:
    """Minimise a strictly convex objective using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(point)
    history = deque(maxlen=history_size)
    for _ in range(max_iter):
        direction, alphas = gradient.copy(), []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(1, np.linalg.norm(gradient))
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step

        while (trial := objective(point - direction))[
            0
        ] > loss - 1e-4 * gradient @ direction:
            direction /= 2
        if loss - trial[0] <= 1e-6 * abs(loss):
            break
        history.append((-direction, trial[1] - gradient))
        point, (loss, gradient) = point - direction, trial
    return point


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
