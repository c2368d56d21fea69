"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of the ``logits`` of its tagged tokens, plus ``transition``
for each adjacent pair of tagged tokens. With two tags and untagged text boundaries, any transition
matrix reduces to this single scalar and a shift of the logits.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_LOGIT = 60.0


@dataclass(frozen=True)
class Posterior:
    """Result of the forward-backward algorithm.

    ``marginals`` is each token's probability of being tagged. ``tagged_neighbours`` (the expected
    number of adjacent tagged pairs) and ``log_partition`` are summed over all texts.
    """

    marginals: np.ndarray
    tagged_neighbours: float
    log_partition: float


def forward_backward(
    logits: np.ndarray, offsets: np.ndarray, transition: float
) -> Posterior:
    """Compute exact token marginals for a batch of texts delimited by ``offsets``."""
    odds = np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT))
    edge_potentials = np.full(
        len(odds) + 1, math.exp(np.clip(transition, -_MAX_LOGIT, _MAX_LOGIT))
    )
    edge_potentials[offsets] = 1.0
    forward = _forward_filter_odds(odds, edge_potentials[:-1])
    backward = _forward_filter_odds(odds[::-1], edge_potentials[:0:-1])[::-1]

    prev_forward = np.append(0.0, forward)
    prev_forward[offsets] = 0.0
    both_tagged = prev_forward[:-1] * edge_potentials[:-1] * backward
    total = 1 + prev_forward[:-1] + backward + both_tagged
    return Posterior(
        (backward + both_tagged) / total,
        (both_tagged / total).sum(),
        np.log1p(forward).sum(),
    )


def _forward_filter_odds(odds: np.ndarray, edge_potentials: np.ndarray) -> np.ndarray:
    """Compute each token's odds of being tagged, given the tokens up to and including it.

    ``edge_potentials`` holds the transition weight between each token and its predecessor.

    The chain is split into blocks to vectorize the scan. The first pass computes each block's 2x2
    transfer matrix, which gives the exact initial odds of every block for the second pass.
    """
    block_size = math.isqrt(len(odds)) // 4 + 1
    padding = np.ones(-len(odds) % block_size)
    steps = [
        np.append(values, padding).reshape(-1, block_size).T.copy()
        for values in (odds, edge_potentials)
    ]
    num_blocks = steps[0].shape[1]

    untagged, tagged = np.repeat(np.eye(2)[:, :, None], num_blocks, axis=2)
    for emission, potential in zip(*steps):
        untagged, tagged = untagged + tagged, emission * (untagged + potential * tagged)
        scale = 1 / (untagged[0] + tagged[0])
        untagged *= scale
        tagged *= scale
    initial_odds = [0.0]
    for a, b, c, d in zip(*untagged.tolist(), *tagged.tolist()):
        initial_odds.append((c + d * initial_odds[-1]) / (a + b * initial_odds[-1]))

    filtered = np.empty((block_size, num_blocks))
    current = np.array(initial_odds[:-1])
    for row, (emission, potential) in enumerate(zip(*steps)):
        filtered[row] = current = emission * (1 + potential * current) / (1 + current)
    return filtered.T.ravel()[: len(odds)]


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` must return ``(value, gradient)``."""
    x, history = x0, deque(maxlen=8)
    value, gradient = objective(x)
    for _ in range(iterations):
        step = _quasi_newton_step(gradient, history)
        if -(step @ gradient) <= 1e-6 * max(1.0, abs(value)):
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * (step @ gradient):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        x, (value, gradient) = x + step, trial
    return x


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
