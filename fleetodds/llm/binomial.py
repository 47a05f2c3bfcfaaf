"""Exact one-sided inference for a binomial proportion."""

import numpy as np

_BISECTION_STEPS = 40


def binomial_cdf(count: int, trials: int, rate: float) -> float:
    """Return ``P(X <= count)`` for ``X ~ Binomial(trials, rate)``, with ``rate`` in (0, 1)."""
    events = np.arange(count)
    log_ratios = np.log((trials - events) / (events + 1) * rate / (1 - rate))
    log_terms = trials * np.log1p(-rate) + np.concatenate([[0], np.cumsum(log_ratios)])
    return min(float(np.exp(np.logaddexp.reduce(log_terms))), 1.0)


def clopper_pearson_upper_bound(count: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(count, trials, mid) > alpha else (low, mid)
        )
    return high
