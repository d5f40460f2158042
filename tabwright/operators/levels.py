"""Division of a short ordered series into levels: penalised optimal partitioning."""

from __future__ import annotations

import numpy as np


def best_levels(
    count: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float, equal: float = 1e-6
) -> list[int]:
    """Where the levels of the cheapest division start; the first starts at 0.

    Each step of the series holds a number of values with their sum and sum of squares. A division
    costs the squared distances of all values from the mean of their level, plus ``penalty`` for
    every level after the first. Of divisions that cost the same up to ``equal``, the one with the
    fewest levels holds, and then the one whose first differing level starts earlier.
    """
    n, s, q = (np.concatenate([[0.0], np.cumsum(v, dtype=float)]) for v in (count, total, squares))
    steps = len(count)
    values = np.maximum(n[None, :] - n[:, None], 1)
    apart = (q[None, :] - q[:, None]) - (s[None, :] - s[:, None]) ** 2 / values
    apart = np.where(np.tri(steps + 1, dtype=bool), np.inf, np.maximum(apart, 0))
    # rest[k][i]: the cheapest way to divide everything from step i on into k + 1 levels
    rest = [apart[:, steps]]
    costs = [rest[0][0]]
    while len(rest) < steps and penalty * len(rest) <= min(costs):
        rest.append((apart + rest[-1][None, :]).min(axis=1))
        costs.append(rest[-1][0] + penalty * (len(rest) - 1))
    left = next(k for k, cost in enumerate(costs) if cost <= min(costs) + equal)
    starts = [0]
    while left:
        options = apart[starts[-1]] + rest[left - 1]
        starts.append(int(np.flatnonzero(options <= options.min() + equal)[0]))
        left -= 1
    return starts
