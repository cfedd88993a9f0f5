"""Gibbs sampling of per-dish table counts in a Chinese restaurant process.

Customers of a dish are exchangeable, so the table count is a sufficient statistic for their seating. Given the
rest of the model, c customers occupy t tables with probability proportional to S(c, t) * weight ** t, where S
is the generalised Stirling number for the discount and weight is the weight of a new table (Teh, 2006).
"""

from functools import cache

import numpy as np

# Dishes with up to this many customers are sampled exactly; larger ones use a saddle-point approximation.
MAX_EXACT_CUSTOMERS = 1024

_CELLS_PER_STEP = 1 << 19


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish, resampling all of its customers as one block."""
    table_counts = np.minimum(customer_counts, 1).astype(np.int64)
    weights = np.maximum(
        np.broadcast_to(weights, customer_counts.shape).astype(np.float64), 1e-300
    )
    size_buckets = np.frexp(np.maximum(customer_counts, 1) - 1)[1]
    for bits in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
        bucket_idx = np.flatnonzero(size_buckets == bits)
        for start in range(0, len(bucket_idx), _CELLS_PER_STEP >> bits):
            batch_idx = bucket_idx[start : start + (_CELLS_PER_STEP >> bits)]
            cum_weights = table_count_weights(
                customer_counts[batch_idx], weights[batch_idx], discount, 1 << bits
            ).cumsum(axis=0)
            table_counts[batch_idx] = 1 + (
                cum_weights < cum_weights[-1] * rng.random(len(batch_idx))
            ).sum(axis=0)
    approx_idx = np.flatnonzero(customer_counts > MAX_EXACT_CUSTOMERS)
    if len(approx_idx):
        table_counts[approx_idx] = sample_approx_table_counts(
            customer_counts[approx_idx], weights[approx_idx], discount, rng
        )
    return table_counts


def table_count_weights(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float, max_tables: int
) -> np.ndarray:
    """Return the unnormalised probabilities of 1 to `max_tables` tables, with one column per dish."""
    log_probs = _log_stirling(discount)[1 : max_tables + 1].take(
        customer_counts, axis=1
    )
    log_probs += np.arange(1, max_tables + 1)[:, None] * np.log(weights)
    return np.exp(log_probs - log_probs.max(axis=0))


def sample_approx_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts as 1 plus a binomial matched to the mean and variance of the exact distribution.

    Both moments come from the saddle point z of the table-size generating function, 1 - (1 - z) ** discount.
    """
    low = np.full(len(customer_counts), -60.0)
    high = np.zeros(len(customer_counts))
    for _ in range(50):
        mid = (low + high) / 2
        one_minus_z, z = np.exp(mid), -np.expm1(mid)
        first_table_term = z * (1 - discount) / one_minus_z
        other_tables_term = weights * z * one_minus_z ** (discount - 1)
        exceeds_target = first_table_term + other_tables_term > customer_counts - 1
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = weights / discount * -np.expm1(discount * mid)
    curvature = first_table_term / one_minus_z + other_tables_term * (
        1 + first_table_term
    )
    success_prob = np.clip(other_tables_term**2 / curvature / mean, 1e-6, 1)
    n_trials = np.ceil(mean / success_prob).astype(np.int64)
    return np.minimum(1 + rng.binomial(n_trials, mean / n_trials), customer_counts)


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Return log S(c, t), indexed by [t, c], using S(c + 1, t) = S(c, t - 1) + (c - t * discount) * S(c, t)."""
    log_s = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    np.fill_diagonal(log_s, 0)
    for n_customers in range(1, MAX_EXACT_CUSTOMERS):
        existing_table_term = (
            np.log(n_customers - discount * np.arange(1, n_customers + 1))
            + log_s[n_customers, 1 : n_customers + 1]
        )
        log_s[n_customers + 1, 1 : n_customers + 1] = np.logaddexp(
            log_s[n_customers, :n_customers], existing_table_term
        )
    return np.ascontiguousarray(log_s.T)
