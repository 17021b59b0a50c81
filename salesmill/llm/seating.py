"""Vectorized Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables serving each dish, so each
step resamples all customers of a dish jointly and stores only that count. Conditional on an auxiliary gamma
variable per restaurant, its dishes are independent, and ``c`` customers occupy ``t`` tables with probability
proportional to ``S(c, t) * rate**t``, where ``S`` is a generalized Stirling number (Teh, 2006).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from salesmill.llm.arrays import expand_group_indices, counts_to_offsets

TABULATED_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie in (0, 1), and the strength must be positive"
            )

    def backoff(self, table_counts: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalized backoff weight (the weight of a new table), given each restaurant's table count."""
        return self.strength + self.discount * table_counts

    def draw_rates(
        self, table_counts: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample each restaurant's rate given its table count. Multiply by a dish's parent probability to get its rate."""
        return self.discount * rng.gamma(self.backoff(table_counts) / self.discount)

    def draw_tables(
        self,
        customer_counts: np.ndarray,
        rates: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the table count of each dish, given its customer count and rate."""
        rates = np.broadcast_to(rates, len(customer_counts))
        table_counts = customer_counts.astype(np.int64)
        use_exact = (customer_counts > 1) & (customer_counts <= TABULATED_CUSTOMERS)
        use_approx = customer_counts > TABULATED_CUSTOMERS
        table_counts[use_exact] = self._draw_exactly(
            table_counts[use_exact], rates[use_exact], rng
        )
        table_counts[use_approx] = self._draw_from_limit(
            table_counts[use_approx], rates[use_approx], rng
        )
        return table_counts

    def _draw_exactly(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample exactly, using the Gumbel-max trick over all possible table counts."""
        dish_indices, positions = expand_group_indices(customer_counts)
        scores = (
            self._log_stirling[customer_counts[dish_indices], positions + 1]
            + positions * np.log(rates)[dish_indices]
        )
        scores -= np.log(rng.standard_exponential(len(dish_indices)))
        starts = counts_to_offsets(customer_counts)[:-1]
        return 1 + np.maximum.reduceat(
            positions * (scores == np.maximum.reduceat(scores, starts)[dish_indices]),
            starts,
        )

    def _draw_from_limit(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """For large counts, sample from a normal approximation at the saddle point of the Stirling numbers' series."""
        low = np.full(len(customer_counts), -700.0)
        high = np.zeros(len(customer_counts))
        for _ in range(50):
            mid = (low + high) / 2
            root_above_mid = np.log1p(-np.exp(mid)) + (
                self.discount - 1
            ) * mid > np.log(customer_counts / rates)
            low = np.where(root_above_mid, mid, low)
            high = np.where(root_above_mid, high, mid)
        gap = np.exp(low)
        mean = rates * (1 - gap**self.discount) / self.discount
        variance = (
            mean - customer_counts * gap / (gap + (1 - gap) * (1 - self.discount))
        ).clip(0)
        return np.rint(rng.normal(mean + variance / mean, np.sqrt(variance))).clip(
            1, customer_counts
        )

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        log_stirling = np.full(
            (TABULATED_CUSTOMERS + 1, TABULATED_CUSTOMERS + 1), -np.inf
        )
        np.fill_diagonal(log_stirling, 0.0)
        for n_customers in range(1, TABULATED_CUSTOMERS):
            table_counts = np.arange(1, n_customers + 1)
            existing_table_term = log_stirling[n_customers, table_counts] + np.log(
                n_customers - self.discount * table_counts
            )
            log_stirling[n_customers + 1, table_counts] = np.logaddexp(
                log_stirling[n_customers, table_counts - 1], existing_table_term
            )
        return log_stirling
