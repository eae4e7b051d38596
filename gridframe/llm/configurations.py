"""Configuration LP for bin packing with few distinct item sizes: computes how many bins use each packing pattern."""

import numpy as np

_EPSILON = 1e-9
_MIN_GAIN = 1e-6


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (one row of item counts per configuration) and the fractional bin count of each.

    Uses column generation: a knapsack over the dual prices generates candidate columns for the simplex basis, until
    the total bin count is within ``gap`` of a lower bound or no configuration improves it.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Equal demands make most pivots degenerate, so perturb each demand by less than 0.001 to break ties.
    bin_counts = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    lower_bound = float(sizes @ demand) / capacity
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        item_values = np.maximum(dual_prices, 0)
        candidates = _solve_knapsack(sizes, item_values, capacity)
        lower_bound = max(
            lower_bound, item_values @ demand / (candidates @ item_values).max()
        )
        if (
            bin_counts.sum() <= lower_bound * (1 + gap) + 0.5
            or (candidates @ dual_prices - 1).max() <= _MIN_GAIN
        ):
            return basis, bin_counts
        while (gains := candidates @ dual_prices - 1).max() > _MIN_GAIN:
            entering = candidates[gains.argmax()]
            used_sizes = np.flatnonzero(entering)
            direction = basis_inverse[:, used_sizes] @ entering[used_sizes]
            ratios = np.where(
                direction > _EPSILON,
                bin_counts / np.maximum(direction, _EPSILON),
                np.inf,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            changed_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
            basis_inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            dual_prices -= gains.max() * pivot_row
            basis[leaving], basis_inverse[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )


def _solve_knapsack(
    sizes: np.ndarray, item_values: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack, returning for each size the highest-value configuration that includes it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    step = int(sizes.min())
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            (remaining >= 0) & (item_values > 0),
            best_value[np.maximum(remaining, 0)] + item_values,
            0,
        )
        best_value[capacities] = candidate_values.max(axis=1)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(best_item[capacities] >= 0)):
        added_items = best_item[capacities[unfilled]]
        configurations[unfilled, added_items] += 1
        capacities[unfilled] -= sizes[added_items]
    return configurations
