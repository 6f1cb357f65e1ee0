"""Binary classifiers from positive and unlabelled examples.

Unlabelled texts are a mixture: a share of them, the class prior, is positive too. The risk of
calling positives negative is therefore subtracted from the unlabelled texts' risk, and training
steps back whenever that difference falls below zero, since a true risk cannot (non-negative
positive-unlabelled learning).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Linear(NamedTuple):
    """A logistic model over standardised features."""

    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the positive class."""
        return _sigmoid((features - self.mean) / self.scale @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.1, decay: float = 1e-4) -> Linear:
    """Fit by full-batch Adam on the non-negative risk with the logistic loss, averaged over the second half of the steps.

    Without any positive or unlabelled example the model scores everything at the prior.
    """
    prior = float(np.clip(prior, 1e-3, 1 - 1e-3))
    size = positive.shape[1]
    weights, bias = np.zeros(size), np.log(prior / (1 - prior))
    if not len(positive) or not len(unlabelled):
        return Linear(weights, bias, np.zeros(size), np.ones(size))
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    momentum, energy, settled = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        at_p, at_u = p @ weights + bias, u @ weights + bias
        as_negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        # Slopes of the losses: of positives called negative, and of unlabelled texts called negative.
        slope_p, slope_u = prior * _sigmoid(at_p) / len(p), _sigmoid(at_u) / len(u)
        if as_negative >= 0:
            g_p, g_u = -prior * _sigmoid(-at_p) / len(p) - slope_p, slope_u
        else:
            g_p, g_u = slope_p, -slope_u
        gradient = np.append(g_p @ p + g_u @ u + decay * weights, g_p.sum() + g_u.sum())
        momentum = 0.9 * momentum + 0.1 * gradient
        energy = 0.99 * energy + 0.01 * gradient ** 2
        change = rate * (momentum / (1 - 0.9 ** step)) / (np.sqrt(energy / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
        if step > steps // 2:
            settled += np.append(weights, bias) / (steps - steps // 2)
    return Linear(settled[:-1], float(settled[-1]), mean, scale)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled examples, from these two samples alone.

    A model fitted to half of the examples ranks the other half. Above any score, unlabelled texts
    are at least as frequent as the prior times the positives, and where all texts are positive
    exactly so. The ratio is therefore taken where it is least, chance included (best bin estimation).
    """
    if min(len(positive), len(unlabelled)) < 4:
        return 0.5
    # The order of the examples may follow their labels.
    draw = np.random.default_rng(0)
    positive, unlabelled = draw.permutation(positive), draw.permutation(unlabelled)
    ranking = fit(positive[::2], unlabelled[::2], 0.5)
    p, u = (np.sort(ranking.score(x[1::2])) for x in (positive, unlabelled))
    above_p, above_u = (1 - np.searchsorted(x, np.unique(p)) / len(x) for x in (p, u))
    chance = np.sqrt(np.log(40) / 2 / len(p)) + np.sqrt(np.log(40) / 2 / len(u))
    best = np.argmin((above_u + chance) / above_p)
    return float(min(1.0, above_u[best] / above_p[best]))
