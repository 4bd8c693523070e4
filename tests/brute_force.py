"""Brute-force reference implementations that compute results row by row with exact fractions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from math import sqrt
from statistics import mean, median_low, variance

from tests.compare import fetch_rows


def compute_series_metrics(
    times: Sequence[int | None], history: int = 10, z_limit: int = 3
) -> Iterator[tuple]:
    """Yield the headway, rolling mean and stddev, z-score and anomaly flag for each row of a series."""
    headways = [
        None if None in (start, end) else round(Fraction(end - start, 60), 2)
        for start, end in pairwise([None, *times])
    ]
    for index, headway in enumerate(headways):
        window = headways[max(index - history, 0) : index]
        prior_headways = [value for value in window if value is not None]
        rolling_mean = mean(prior_headways) if prior_headways else None
        rolling_variance = variance(prior_headways) if len(prior_headways) > 1 else None
        can_score = rolling_variance and headway is not None
        yield (
            None if headway is None else float(headway),
            None if rolling_mean is None else float(rolling_mean),
            None if rolling_variance is None else sqrt(rolling_variance),
            (headway - rolling_mean) / sqrt(rolling_variance) if can_score else None,
            (
                (headway - rolling_mean) ** 2 > z_limit**2 * rolling_variance
                if can_score
                else None
            ),
        )


def gaps_by_pair(data_dir: str) -> dict[tuple[str, str], list[tuple[int, int]]]:
    """Return the ordered (end, length) gaps of each station-route pair that has any."""
    series = fetch_rows(
        data_dir,
        """SELECT station_uri, route_uri, list(DISTINCT dep_ts) FROM departures
        WHERE station_uri IS NOT NULL AND dep_ts IS NOT NULL GROUP BY ALL""",
    )
    return {
        (station, route): [(end, end - start) for start, end in pairwise(sorted(times))]
        for station, route, times in series
        if len(times) > 1
    }


def clipped_baseline(data_dir: str) -> Iterator[tuple]:
    for pair, gaps in gaps_by_pair(data_dir).items():
        sample, passes = [Fraction(length) for _, length in gaps], 0
        while len(sample) > 1:
            sample_mean, sample_variance = mean(sample), variance(sample)
            inliers = [
                length
                for length in sample
                if (length - sample_mean) ** 2 <= 9 * sample_variance
            ]
            if inliers == sample:
                break
            sample, passes = inliers, passes + 1
        stddev = sqrt(variance(sample)) if len(sample) > 1 else None
        yield *pair, len(sample), len(gaps) - len(sample), passes, float(
            mean(sample)
        ), stddev


def smoothed_headways(data_dir: str) -> Iterator[tuple]:
    for pair, gaps in gaps_by_pair(data_dir).items():
        expected = None
        for end, length in gaps:
            smoothed = (
                float(length) if expected is None else (2 * length + 9 * expected) / 11
            )
            yield *pair, end, length, expected, smoothed, expected and length / expected
            expected = smoothed


def headway_drift_alarms(data_dir: str) -> Iterator[tuple]:
    for pair, gaps in gaps_by_pair(data_dir).items():
        median_gap = median_low(length for _, length in gaps)
        cusum = run_length = 0
        for end, length in gaps:
            cusum = max(cusum + length - 2 * median_gap, 0)
            run_length = run_length + 1 if cusum else 0
            if cusum > 3 * median_gap:
                yield *pair, end, median_gap, cusum, run_length
                cusum = run_length = 0


def disruption_clusters(data_dir: str) -> Iterator[tuple]:
    lengths = {}
    for pair, gaps in gaps_by_pair(data_dir).items():
        for index, (end, length) in enumerate(gaps):
            prior_lengths = [
                prior_length for _, prior_length in gaps[max(index - 10, 0) : index]
            ]
            if (
                prior_lengths
                and length <= 10800
                and length * len(prior_lengths) >= 2 * sum(prior_lengths)
            ):
                lengths[(end, *pair)] = length

    def are_adjacent(left: tuple, right: tuple) -> bool:
        overlaps = (
            left[0] - lengths[left] < right[0] and right[0] - lengths[right] < left[0]
        )
        return overlaps and (left[1] == right[1] or left[2] == right[2])

    unvisited = set(lengths)
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                candidate for candidate in unvisited if are_adjacent(member, candidate)
            }
            unvisited -= neighbours
            cluster += neighbours
        for member in cluster:
            yield *member[1:], member[0], lengths[member], *min(cluster), len(cluster)


def headways_by_route_hour(data_dir: str) -> dict[tuple[str, int], list[float]]:
    """Group all headways, in minutes, by route and end hour, without deduplicating departures."""
    series = fetch_rows(
        data_dir,
        """SELECT route_uri, list(dep_ts) FROM departures WHERE dep_ts IS NOT NULL
        GROUP BY station_uri, route_uri""",
    )
    headways = defaultdict(list)
    for route, times in series:
        for start, end in pairwise(sorted(times)):
            headways[route, end - end % 3600].append(round((end - start) / 60, 2))
    return dict(headways)
