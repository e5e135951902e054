"""Table count sampling for the Pitman-Yor Chinese restaurant process.

Conditioned on the rest of the model, a dish with c customers has t tables with probability proportional to S(c, t) x^t.
S is the generalized Stirling number, which sums over seating arrangements, and x is the dish's new-table rate.
"""

from functools import cache
from itertools import pairwise

import numpy as np

# Sampling is exact up to this many customers. Larger counts use the saddle-point approximation of S, whose mean is
# within about 4% and becomes more accurate as the count grows.
MAX_EXACT_CUSTOMERS = 256

# Dishes with similar customer counts are sampled in batches of this size, so their weights fit in the CPU cache.
DISH_BATCH_SIZE = 1024


@cache
def log_stirling(discount: float, most: int = MAX_EXACT_CUSTOMERS) -> np.ndarray:
    """Return a lookup table of log S(c, t) for c and t up to ``most``."""
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[1, 1] = 0
    for customers in range(1, most):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, tables] = (
            np.log(customers - discount * tables) + log_s[customers, tables]
        )
        log_s[customers + 1, tables + 1] = np.logaddexp(
            log_s[customers + 1, tables + 1], log_s[customers, tables]
        )
    return log_s


def sample_table_counts(
    customers: np.ndarray,
    log_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw one Gibbs sample of each dish's table count."""
    tables = np.minimum(customers, 1)
    capped_counts = np.minimum(customers, MAX_EXACT_CUSTOMERS + 1).astype(np.uint16)
    order = np.argsort(capped_counts, kind="stable")
    _, exact_indices, approx_indices = np.split(
        order, np.searchsorted(capped_counts[order], [1, MAX_EXACT_CUSTOMERS], "right")
    )
    for start in range(0, len(exact_indices), DISH_BATCH_SIZE):
        batch = exact_indices[start : start + DISH_BATCH_SIZE]
        max_customers = customers[batch[-1]]
        log_weights = (
            log_stirling(discount)
            .T[1 : max_customers + 1, : max_customers + 1]
            .take(customers[batch], axis=1)
        )
        log_weights += np.arange(1.0, max_customers + 1)[:, None] * log_rates[batch]
        cumulative = np.exp(
            (log_weights - log_weights.max(axis=0)).clip(min=-60), dtype=np.float32
        )
        for prev_row, row in pairwise(cumulative):
            row += prev_row
        tables[batch] += (
            cumulative < rng.random(len(batch), np.float32) * cumulative[-1]
        ).sum(axis=0)

    # The saddle point z solves z (1 - z)^(discount - 1) = c / x. Newton's method finds its logit.
    target = np.log(customers[approx_indices]) - log_rates[approx_indices]
    logit = np.maximum(target, target / (1 - discount))
    for _ in range(4):
        softplus = np.logaddexp(0, logit)
        logit -= (logit - discount * softplus - target) / (
            1 - discount * np.exp(logit - softplus)
        )
    new_table_prob = (
        -np.expm1(-discount * np.logaddexp(0, logit)) * np.exp(-target) / discount
    )
    tables[approx_indices] += rng.binomial(
        customers[approx_indices] - 1, new_table_prob.clip(0, 1)
    )
    return tables


def sample_log_auxiliary(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the log of the auxiliary variable that makes a restaurant's dishes conditionally independent.

    A dish's new-table rate is the auxiliary variable multiplied by the dish's parent probability.
    """
    return np.log(
        np.maximum(discount * rng.standard_gamma(strength / discount + tables), 1e-300)
    )
