"""Weighted dominance counting for many query points, without an all-pairs comparison."""

from __future__ import annotations

import numpy as np

_BRUTE_FORCE_THRESHOLD = 1 << 16


def dominated_weight(
    points: np.ndarray, weights: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """For each query, sum the weights of the points strictly less than it in every coordinate.

    Uses divide and conquer on the first coordinate (Bentley, 1980). That coordinate can be dropped
    when comparing points in the lower half with queries in the upper half.
    """
    if len(points) * len(queries) <= _BRUTE_FORCE_THRESHOLD:
        return (points < queries[:, None]).all(axis=2) @ weights
    if points.shape[1] == 1:
        order = np.argsort(points[:, 0])
        num_below = np.searchsorted(points[order, 0], queries[:, 0])
        return np.append(0, np.cumsum(weights[order]))[num_below]

    # Dominance is strict, so queries sort before points on ties.
    order = np.argsort(np.append(queries[:, 0], points[:, 0]), kind="stable")
    in_lower_half = np.zeros(len(order), bool)
    in_lower_half[order[: len(order) // 2]] = True
    query_is_low, point_is_low = np.split(in_lower_half, [len(queries)])
    totals = np.zeros(len(queries), weights.dtype)
    totals[query_is_low] = dominated_weight(
        points[point_is_low], weights[point_is_low], queries[query_is_low]
    )
    totals[~query_is_low] = dominated_weight(
        points[~point_is_low], weights[~point_is_low], queries[~query_is_low]
    )
    totals[~query_is_low] += dominated_weight(
        points[point_is_low, 1:], weights[point_is_low], queries[~query_is_low, 1:]
    )
    return totals
