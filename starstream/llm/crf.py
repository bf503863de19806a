"""A linear-chain conditional random field (CRF) with two labels, bad (0) and good (1).

With binary labels, each forward-backward message is a single log-odds value. Sequences are stored
as consecutive rows of ``features``, delimited by ``offsets``, and processed as a vectorised batch.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """``emission`` holds feature weights for label 1; ``transition[a, b]`` scores b following a."""

    emission: np.ndarray
    transition: np.ndarray


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * log_odds) + 0.5


def _rows_by_depth(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices across all sequences for each time step after the first."""
    rows, ends = offsets[:-1], offsets[1:]
    while (has_next := rows + 1 < ends).any():
        rows, ends = rows[has_next] + 1, ends[has_next]
        yield rows


def _forward_message(log_odds: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Compute the log-odds message passed from each row to the next."""
    to_bad, to_good = np.logaddexp(
        transition[0, :, None], transition[1, :, None] + log_odds
    )
    return to_good - to_bad


def _forward_backward(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-row emission, forward and backward log odds; both passes include the emission."""
    emissions = features @ model.emission
    forward = emissions.copy()
    backward = emissions.copy()
    rows_by_step = list(_rows_by_depth(offsets))
    for rows in rows_by_step:
        forward[rows] += _forward_message(forward[rows - 1], model.transition)
    for rows in reversed(rows_by_step):
        backward[rows - 1] += _forward_message(backward[rows], model.transition.T)
    return emissions, forward, backward


def marginals(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each row's marginal probability of the good label, given its full sequence."""
    emissions, forward, backward = _forward_backward(model, features, offsets)
    return _logistic(forward + backward - emissions)


def loss_and_gradient(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[float, LinearChainCRF]:
    """Return the negative log likelihood and its gradient (expected minus observed counts)."""
    emissions, forward, backward = _forward_backward(model, features, offsets)
    is_boundary = np.zeros(len(emissions) + 1, bool)
    is_boundary[offsets] = True
    next_rows = np.flatnonzero(~is_boundary[:-1])

    pairwise = np.repeat(model.transition[..., None], len(next_rows), axis=2)
    pairwise[1, :] += forward[next_rows - 1]
    # The partition function Z is the product of the message scaling factors.
    log_z = (
        np.logaddexp(*pairwise[:, 0]).sum()
        + np.logaddexp(0, forward[is_boundary[1:]]).sum()
    )
    pairwise[:, 1] += backward[next_rows]
    pairwise = np.exp(pairwise - pairwise.max(axis=(0, 1)))
    expected = (pairwise / pairwise.sum(axis=(0, 1))).sum(axis=2)

    observed = np.bincount(
        2 * labels[next_rows - 1] + labels[next_rows], minlength=4
    ).reshape(2, 2)
    loss = log_z - emissions @ labels - (observed * model.transition).sum()
    errors = _logistic(forward + backward - emissions) - labels
    return loss, LinearChainCRF(errors @ features, expected - observed)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (expected_decrease := gradient @ direction) > 1e-4 * max(loss, 1):
            new_loss, new_gradient = objective(params - direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        history.append((-direction, new_gradient - gradient))
        params = params - direction
        loss = new_loss
        gradient = new_gradient
    return params


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    max_iter: int,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with the L2 regularisation term ``penalty * ||w||^2 / 2``."""

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(unpack(params), features, offsets, labels)
        return (
            loss + penalty * params @ params / 2,
            np.append(*gradient) + penalty * params,
        )

    return unpack(_minimise(objective, np.zeros(features.shape[1] + 4), max_iter))
