"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count. The dishes of a
restaurant are coupled by the factor ``Gamma(strength / discount + total tables)``; a gamma-distributed
auxiliary variable decouples them. Given that variable and the parent probabilities, the ``c`` customers
of a dish occupy ``t`` tables with probability proportional to ``S(c, t) * rate ** t``, where ``S`` is the
generalised Stirling number (Teh, 2006). All dishes can therefore be resampled in parallel.
"""

import math
from itertools import pairwise

import numpy as np

from lapsewatch.llm.text import run_starts

# Above this customer count, table counts are sampled from their asymptotic distribution.
TABULATED_CUSTOMERS = 256

# Grid of values for the strength (concentration) parameter, with a uniform prior over the grid.
STRENGTHS = np.geomspace(0.1, 1e5, 61)


def log_stirling_numbers(
    discount: float, max_customers: int = TABULATED_CUSTOMERS
) -> np.ndarray:
    """Return log generalised Stirling numbers, indexed by ``[c, t]`` for ``c`` customers at ``t`` tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for n in range(1, max_customers):
        existing_table = log_stirling[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_stirling[n + 1, 1 : n + 2] = np.logaddexp(
            log_stirling[n, : n + 1], np.append(existing_table, -np.inf)
        )
    return log_stirling


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and its new-table weight in ``rates``."""
    log_stirling = log_stirling_numbers(discount)
    rates = np.maximum(rates, 1e-100)
    tables = np.minimum(customers, 1)
    capped_counts = np.minimum(customers, TABULATED_CUSTOMERS + 1).astype(np.int16)
    order = np.argsort(capped_counts, kind="stable")
    for start, stop in pairwise([*run_starts(capped_counts[order]), len(order)]):
        dishes = order[start:stop]
        count = capped_counts[order[start]]
        if count > TABULATED_CUSTOMERS:
            tables[dishes] = _sample_large_table_counts(
                customers[dishes], rates[dishes], discount, rng
            )
        elif count > 1:
            log_weights = log_stirling[count, 1 : count + 1, None] + np.arange(count)[
                :, None
            ] * np.log(rates[dishes])
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (
                cum_weights < rng.random(len(dishes)) * cum_weights[-1]
            ).sum(axis=0)
    return tables


def sample_new_table_weights(
    tables: np.ndarray | int, strength: float, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable, scaled so a dish's rate is this times its parent probability."""
    return discount * rng.gamma(strength / discount + tables)


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log-likelihood of each value in ``STRENGTHS``, given per-restaurant customer and table totals."""

    def sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lengths, counts = np.unique(lengths, return_counts=True)
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (
            log_gamma(bases[:, None] + lengths) - log_gamma(bases)[:, None]
        ) @ counts

    return sum_log_rising_factorials(
        STRENGTHS / discount, tables
    ) - sum_log_rising_factorials(STRENGTHS, customers)


def sample_strength(log_likelihood: np.ndarray, rng: np.random.Generator) -> float:
    """Sample the strength from its posterior, given :func:`strength_log_likelihood` summed over all restaurants."""
    return float(STRENGTHS[np.argmax(log_likelihood + rng.gumbel(size=len(STRENGTHS)))])


def _sample_large_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts for large customer counts using a saddle-point approximation.

    The table count is Poisson with independent table sizes, conditioned on the sizes summing to the customer
    count. At the saddle point ``1 - gap`` of their generating function, the expected sum equals that count.
    """
    low = np.full(len(rates), -100.0)
    high = np.zeros(len(rates))
    for _ in range(60):
        gap = np.exp((low + high) / 2)
        exceeds_target = rates * (1 - gap) * gap ** (discount - 1) > customers
        low = np.where(exceeds_target, np.log(gap), low)
        high = np.where(exceeds_target, high, np.log(gap))
    mean = rates * (1 - gap**discount) / discount
    variance = mean - customers / (1 + (1 - discount) * (1 - gap) / gap)
    normal_samples = np.rint(rng.normal(mean + 0.5, np.sqrt(variance.clip(0))))
    # With few tables, one holds nearly all customers, so the number of other tables is approximately Poisson.
    return np.where(variance > 0.95 * mean, 1 + rng.poisson(mean), normal_samples).clip(
        1, customers
    )
