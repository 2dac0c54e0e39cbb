"""A linear-chain conditional random field with binary labels.

Based on Lafferty, McCallum and Pereira (2001). The score of a label sequence is the sum of
``features @ weights`` over items labelled 1, plus ``transitions[a, b]`` over adjacent label pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wardbook.llm import ragged

UNKNOWN_LABEL = -1

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    transitions: np.ndarray


def viterbi(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring labels of each sequence as booleans. Ties resolve to 0."""
    (t_00, t_01), (t_10, t_11) = model.transitions.tolist()
    scores = (features @ model.weights).tolist()
    labels = [False] * len(scores)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if start == end:
            continue
        best_0 = 0.0
        best_1 = scores[start]
        backpointers = []
        for score in scores[start + 1 : end]:
            into_0 = (best_0 + t_00, best_1 + t_10)
            into_1 = (best_0 + t_01, best_1 + t_11)
            backpointers.append((into_0[1] > into_0[0], into_1[1] > into_1[0]))
            best_0, best_1 = max(into_0), max(into_1) + score
        labels[end - 1] = best_1 > best_0
        for index in range(end - 1, start, -1):
            labels[index - 1] = backpointers.pop()[labels[index]]
    return np.array(labels, bool)


def log_partition(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log partition function over paths consistent with ``labels``, and its gradient.

    The forward-backward algorithm is vectorized across sequences, which must all be non-empty.
    The gradient lists the weights, then the transitions.
    """
    emissions = np.column_stack([np.zeros(len(features)), features @ model.weights])
    emissions[labels == 1, 0] = emissions[labels == 0, 1] = -np.inf
    starts, lengths = offsets[:-1], np.diff(offsets)
    steps = [starts[lengths > step] + step for step in range(1, lengths.max())]

    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for indices in steps:
        path_scores = forward[indices - 1, :, None] + model.transitions
        forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    log_z = np.logaddexp(*forward[offsets[1:] - 1].T)
    forward -= log_z[ragged.owners(offsets), None]

    transition_grad = np.zeros((2, 2))
    for indices in reversed(steps):
        path_scores = (emissions[indices] + backward[indices])[
            :, None
        ] + model.transitions
        backward[indices - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
        transition_grad += np.exp(forward[indices - 1, :, None] + path_scores).sum(
            axis=0
        )
    weight_grad = np.exp(forward[:, 1] + backward[:, 1]) @ features
    return log_z.sum(), np.append(weight_grad, transition_grad)


def _minimise_bfgs(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search. ``objective`` returns ``(value, gradient)``."""
    identity = np.eye(len(params))
    inv_hessian, (value, gradient) = identity, objective(params)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -inv_hessian @ gradient
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if (curvature := step @ grad_delta) > 0:
            projection = identity - np.outer(step, grad_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params


def fit(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, prior: LinearChainCRF
) -> LinearChainCRF:
    """Fit the MAP estimate under a unit-variance Gaussian prior centred on ``prior``.

    Labels equal to ``UNKNOWN_LABEL`` are marginalized out, so sequences may be partially labelled.
    """
    if len(features) == 0:
        return prior
    prior_mean = np.append(prior.weights, prior.transitions)
    unlabelled = np.full(len(labels), UNKNOWN_LABEL)

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_z, expected = log_partition(
            build_model(params), features, offsets, unlabelled
        )
        constrained_log_z, observed = log_partition(
            build_model(params), features, offsets, labels
        )
        deviation = params - prior_mean
        loss = log_z - constrained_log_z + deviation @ deviation / 2
        return loss / len(offsets), (expected - observed + deviation) / len(offsets)

    return build_model(_minimise_bfgs(objective, prior_mean))
