"""Gibbs sampling of the table count for each dish (word) in a Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts. Summing over arrangements
with the same count gives the generalised Stirling number S(customers, tables). The dishes of a
restaurant are coupled by the factor strength * (strength + discount) * ..., with one term per
table. That factor is a moment of an auxiliary gamma variable, the restaurant's *opening rate*.
Given the rate, dishes are conditionally independent and can be resampled in parallel across tasks:

    P(tables) ~ S(customers, tables) * (opening rate * parent's probability of the dish) ** tables
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tillbook.llm.common.arrays import group_indices

TABULATED_CUSTOMERS = 1_024
_BISECTION_STEPS = 60


@dataclass(frozen=True)
class Prior:
    """Hyperparameters of the Pitman-Yor processes at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "discount must lie between 0 and 1, and strength be positive"
            )

    def parent_weight(self, table_counts: np.ndarray | float) -> np.ndarray | float:
        """Return the backoff weight: the unnormalised probability of opening a new table."""
        return self.strength + self.discount * table_counts

    def sample_opening_rate(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ):
        return rng.gamma(
            self.parent_weight(table_counts) / self.discount, self.discount
        )

    def sample_tables(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count, given its opening rate times its parent probability."""
        table_counts = np.ones(len(customer_counts), np.int64)
        log_rates = np.log(np.maximum(rates, np.finfo(float).tiny))
        for n_customers, indices in group_indices(
            np.minimum(customer_counts, TABULATED_CUSTOMERS + 1)
        ):
            if n_customers > TABULATED_CUSTOMERS:
                table_counts[indices] = self.sample_crowded(
                    customer_counts[indices], log_rates[indices], rng
                )
            elif n_customers > 1:
                log_weights = np.outer(
                    np.arange(1, n_customers + 1), log_rates[indices]
                )
                log_weights += log_stirling(self.discount)[
                    n_customers, 1 : n_customers + 1, np.newaxis
                ]
                cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                table_counts[indices] += (
                    cum_weights < cum_weights[-1] * rng.random(len(indices))
                ).sum(axis=0)
        return table_counts

    def sample_crowded(
        self,
        customer_counts: np.ndarray,
        log_rates: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample table counts from a mean-matched binomial for dishes beyond the Stirling lookup.

        The mean comes from the saddle point ``s`` of the Stirling numbers' generating function,
        where ``rate * s * (1 - s) ** (discount - 1)`` equals ``customer_counts - 1``.
        """
        n_trials = customer_counts - 1
        # Bisection bounds on log(1 - s).
        low = np.full(len(n_trials), -1e4)
        high = np.zeros(len(n_trials))
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            log_expected = (
                log_rates + np.log(-np.expm1(middle)) + (self.discount - 1) * middle
            )
            above_target = log_expected > np.log(n_trials)
            low = np.where(above_target, middle, low)
            high = np.where(above_target, high, middle)
        mean = np.exp(log_rates) / self.discount * -np.expm1(self.discount * low)
        return 1 + rng.binomial(n_trials, np.minimum(mean / n_trials, 1))


@lru_cache(maxsize=2)
def log_stirling(discount: float) -> np.ndarray:
    """Return log generalised Stirling numbers, indexed by customer count and table count."""
    lookup = np.full((TABULATED_CUSTOMERS + 1, TABULATED_CUSTOMERS + 1), -np.inf)
    lookup[1, 1] = 0
    for n in range(1, TABULATED_CUSTOMERS):
        table_counts = np.arange(1, n + 1)
        existing_table_term = lookup[n, table_counts] + np.log(
            n - discount * table_counts
        )
        lookup[n + 1, table_counts] = np.logaddexp(
            existing_table_term, lookup[n, table_counts - 1]
        )
        lookup[n + 1, n + 1] = 0
    return lookup
