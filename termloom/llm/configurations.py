"""Bin packing over a histogram of lengths, using the configuration linear program (Gilmore and Gomory, 1961).

A *configuration* is a multiset of item lengths that fits in one sequence. The LP chooses how often to use each so that
all items are covered by the fewest sequences. Its size depends only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

# (length, copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Step sizes for the dual (price) and primal (usage) updates. Their product must stay well below 1 for convergence.
PRICE_RATE, USE_RATE = 0.01, 10.0


def plan_sequences(
    histogram: np.ndarray, pricing_rounds: int = 16, num_steps: int = 120
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration that packs exactly ``histogram[length]`` items of each length.

    The capacity is the histogram's last index. The few items left after rounding are packed by best-fit decreasing.
    """
    remaining, plan = histogram.copy(), Counter()
    usage = solve_lp_relaxation(histogram, pricing_rounds, num_steps)
    by_fraction = sorted(usage, key=lambda configuration: -(usage[configuration] % 1))
    rounded_up = [
        (configuration, 1)
        for configuration in by_fraction
        if usage[configuration] % 1 > 0.5
    ]
    for configuration, target_count in [*usage.items(), *rounded_up]:
        count = min(
            int(target_count),
            *(int(remaining[length]) // copies for length, copies in configuration),
        )
        plan[configuration] += count
        for length, copies in configuration:
            remaining[length] -= count * copies
    return best_fit_decreasing(remaining, +plan)


def solve_lp_relaxation(
    histogram: np.ndarray, pricing_rounds: int, num_steps: int
) -> dict[Configuration, float]:
    """Find a near-optimal fractional solution using primal-dual multiplicative weights.

    Each length has a dual price, which rises while the length is under-covered and falls while it is over-covered.
    A configuration's usage rises if its items' total price exceeds the cost of one sequence, and falls if it is lower.
    Between runs of ``num_steps`` updates, column generation solves a knapsack to add the highest-value configurations.
    A best-fit packing is the initial solution, and its configurations stay available so every length can be covered.
    """
    if not histogram.any():
        return {}
    capacity = len(histogram) - 1
    initial_plan = best_fit_decreasing(histogram, {})
    usage = initial_plan
    prices = np.arange(capacity + 1) / capacity
    for _ in range(pricing_rounds):
        usage = _ConfigurationPool.of(usage).reweighted(prices, histogram, num_steps)
        for configuration in [*price_configurations(prices, histogram), *initial_plan]:
            if configuration not in usage:
                usage[configuration] = 1e-3 * min(
                    histogram[length] / copies for length, copies in configuration
                )
    return _ConfigurationPool.of(usage).reweighted(prices, histogram, 8 * num_steps)


def price_configurations(
    prices: np.ndarray, histogram: np.ndarray
) -> list[Configuration]:
    """Return the highest-value configuration for each longest-item length, if its value exceeds one sequence's cost.

    One bounded knapsack pass finds them all. Lengths are processed in ascending order, in bundles of 1, 2, 4, ...
    copies plus a final single copy. Just before that copy, the DP table holds the best value for the remaining space.
    """
    capacity = len(histogram) - 1
    best_values = np.zeros(capacity + 1)
    bundles = []
    selected = []
    improving = {}
    for length in np.flatnonzero(histogram).tolist():
        remaining = min(int(histogram[length]), capacity // length) - 1
        bundle_sizes = []
        while remaining:
            bundle_sizes.append(min(remaining, 1 << len(bundle_sizes)))
            remaining -= bundle_sizes[-1]
        for copies in [*bundle_sizes, 1]:
            residual_value = best_values[capacity - length]
            candidates = (
                best_values[: len(best_values) - copies * length]
                + copies * prices[length]
            )
            selected.append(
                np.append(
                    np.zeros(copies * length, bool),
                    candidates >= best_values[copies * length :],
                )
            )
            np.maximum(
                candidates,
                best_values[copies * length :],
                out=best_values[copies * length :],
            )
            bundles.append((length, copies))
        if prices[length] + residual_value > 1:
            improving[length] = len(bundles) - 1
    # Backtracking table: for each capacity, row ``n`` holds the 1-based ID of the last selected of the first ``n`` bundles.
    bundle_ids = np.arange(len(bundles) + 1, dtype=np.min_scalar_type(len(bundles)))
    last_selected = np.maximum.accumulate(
        np.vstack([np.zeros(capacity + 1, bool), *selected]) * bundle_ids[:, None]
    )

    def backtrack(max_length: int, bundle_idx: int) -> Configuration:
        length_counts = Counter({max_length: 1})
        free_space = capacity - max_length
        while (bundle_idx := int(last_selected[bundle_idx, free_space]) - 1) >= 0:
            length, copies = bundles[bundle_idx]
            length_counts[length] += copies
            free_space -= copies * length
        return tuple(length_counts.items())

    return [backtrack(*entry) for entry in improving.items()]


def best_fit_decreasing(
    histogram: np.ndarray, plan: dict[Configuration, int]
) -> dict[Configuration, int]:
    """Add items to a plan, longest first, each in the tightest fit. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    by_free_space: list[list[tuple[Configuration, int]]] = [[] for _ in histogram]
    for configuration, count in plan.items():
        by_free_space[
            capacity - sum(length * copies for length, copies in configuration)
        ].append((configuration, count))
    by_free_space[capacity].append(((), int(histogram.sum())))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            configuration, count = by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            filled = min(count, remaining // copies)
            length_counts = Counter(dict(configuration)) + Counter({length: copies})
            by_free_space[free_space - copies * length].append(
                (tuple(sorted(length_counts.items(), reverse=True)), filled)
            )
            if count > filled:
                by_free_space[free_space].append((configuration, count - filled))
            remaining -= filled * copies
    merged = Counter()
    for sequences in by_free_space[:capacity]:
        for configuration, count in sequences:
            merged[configuration] += count
    return dict(merged)


@dataclass(frozen=True)
class _ConfigurationPool:
    """The configurations generated so far, stored as a sparse matrix, with their fractional usage."""

    configurations: list[Configuration]
    uses: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray
    copies: np.ndarray

    @staticmethod
    def of(usage: dict[Configuration, float]) -> _ConfigurationPool:
        entries = [
            (i, *entry)
            for i, configuration in enumerate(usage)
            for entry in configuration
        ]
        return _ConfigurationPool(
            list(usage),
            np.array(list(usage.values()), float),
            *np.array(entries).T.copy(),
        )

    def reweighted(
        self, prices: np.ndarray, histogram: np.ndarray, num_steps: int
    ) -> dict[Configuration, float]:
        """Update ``prices`` in place and return the lowest-cost usage from the second half of the steps.

        Negligible usage is pruned. Each uncovered item costs its fraction of a sequence filled with same-length items.
        """
        usage = self.uses
        coverage_per_use = self.copies / histogram[self.lengths]
        min_usage = 1e-7 / np.bincount(self.owners, coverage_per_use)
        uncovered_cost = histogram / (
            (len(histogram) - 1) // np.arange(len(histogram)).clip(1)
        )
        best_cost, best_usage, values = (
            np.inf,
            usage,
            np.bincount(self.owners, self.copies * prices[self.lengths]),
        )
        for step in range(num_steps):
            coverage = np.bincount(
                self.lengths, coverage_per_use * usage[self.owners], len(prices)
            )
            cost = usage.sum() + uncovered_cost @ np.maximum(1 - coverage, 0)
            if 2 * step >= num_steps and cost < best_cost:
                best_cost, best_usage = cost, usage
            prices *= (
                np.where(histogram > 0, np.clip(coverage, 1e-4, 1e4), 1) ** -PRICE_RATE
            )
            prev_values = values
            values = np.bincount(self.owners, self.copies * prices[self.lengths])
            # Using the price trend as well as the price level corrects coverage immediately, which damps oscillation.
            trend = (values / prev_values) ** (1 / PRICE_RATE)
            usage = np.maximum(
                usage * trend * np.exp(np.clip(USE_RATE * (values - 1), -1, 1)),
                min_usage,
            )
        return {
            self.configurations[i]: float(best_usage[i])
            for i in np.flatnonzero(best_usage > 100 * min_usage)
        }
