"""Monthly series split into trend, yearly season and remainder."""

from __future__ import annotations

import numpy as np


def trend_matrix(months: int, reach: int = 12) -> np.ndarray:
    """The matrix that gives each month the value of a straight line fitted around it.

    Months less than ``reach`` away count, the nearer the more (tricube weights).
    """
    apart = np.arange(months)[None, :] - np.arange(months)[:, None]
    weight = np.where(np.abs(apart) < reach, (1 - (np.abs(apart) / reach) ** 3).clip(0) ** 3, 0.0)
    total, first, second = (np.sum(weight * apart**k, axis=1, keepdims=True) for k in range(3))
    return weight * (second - first * apart) / (total * second - first**2)


def seasonal_trend(values: np.ndarray, first_month: int, reach: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of consecutive months, of which there must be at least 24.

    The trend is the local line through what the season leaves, and the season the mean of what the
    trend leaves in the months of one name, less the mean over the names. Both hold at once: with
    the trend written as a function of the season, twelve linear equations are left.
    """
    name = (first_month - 1 + np.arange(len(values))) % 12
    of_name = (name[:, None] == np.arange(12)).astype(float)
    centred_means = (np.eye(12) - 1 / 12) @ (of_name / of_name.sum(axis=0)).T
    line = trend_matrix(len(values), reach)
    twelve = np.linalg.solve(
        np.eye(12) - centred_means @ line @ of_name, centred_means @ (values - line @ values)
    )
    season = of_name @ twelve
    return line @ (values - season), season
