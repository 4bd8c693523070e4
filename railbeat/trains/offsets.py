"""Estimate each platform's travel-time offset along its line, without a timetable or a map.

A line is a route in one direction. All its platforms have the same departure pattern, delayed by
the travel time, so the delay between two platforms is the lag that maximises their cross-correlation.
Nearby platforms correlate most strongly. Chaining the strongest matches gives each platform's offset,
regardless of the line's length or how much the trains spread out along it.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import DAY, MINUTE, floor_div
from railbeat.model import CLOSURE_SEC
from railbeat.operators.histograms import histogram, percentile
from railbeat.sources.folders import materialize
from railbeat.trains.revisions import with_headway

LINE_KEY = ("route_uri", "direction")

# Time is bucketed into slots, with this many slots per median headway of the line.
SLOTS_PER_HEADWAY = 10
_MIN_SLOT_SEC = 5

# Each task correlates a line's signals over this many slots, at every lag up to half a day. Larger
# lags would match departures from different days.
_BLOCK_SLOTS = 1 << 13

# A match must explain at least this fraction of the sparser signal's energy. Near ties, as on a
# line with constant headways, are broken in favour of the shorter lag.
_MIN_SUPPORT = 0.5
_DISCOUNT_PER_SLOT = 1e-4

# Band-pass filter: smooth each departure over five slots and subtract its mean over four headways.
# This keeps the pattern of individual trains and removes the day/night cycle.
_TRAIN_KERNEL = np.pad([1, 2, 3, 2, 1], 2 * SLOTS_PER_HEADWAY - 2) - 9 / (
    4 * SLOTS_PER_HEADWAY + 1
)

_MATCH_COLUMNS = ["a", "b", "delay_sec", "strength"]


class _PlatformSections:
    """Disjoint sets (sections) of platforms, with each platform's offset from its section's root."""

    def __init__(self) -> None:
        self.places: dict[Hashable, tuple[Hashable, float]] = {}

    def join_strongest(self, matches: Iterable[tuple]) -> list[tuple]:
        """Apply matches, strongest first, and return those that merged two sections."""
        applied = []
        for match in sorted(matches, key=lambda match: (-match[3], match)):
            a, b, delay, _ = match
            (root_a, offset_a), (root_b, offset_b) = (
                self.places.setdefault(p, (p, 0.0)) for p in (a, b)
            )
            if root_a != root_b:
                applied.append(match)
                for platform, (section, offset) in self.places.items():
                    if section == root_b:
                        self.places[platform] = (
                            root_a,
                            offset - offset_b + offset_a + delay,
                        )
        return applied


def _cross_correlate_platforms(trains: pd.DataFrame) -> Iterator[tuple]:
    """Cross-correlate each pair of platforms in one block at all lags, using the FFT."""
    slot_sec = int(trains.slot_sec.iloc[0])
    fft_size = 2 * _BLOCK_SLOTS
    platforms, row_indices = np.unique(trains.platform, return_inverse=True)
    signals = np.zeros((len(platforms), fft_size))
    signals[row_indices, trains.slot % _BLOCK_SLOTS] = 1
    spectra = np.fft.rfft(signals) * np.fft.rfft(_TRAIN_KERNEL, fft_size)
    energies = np.fft.irfft(np.abs(spectra) ** 2)[:, 0]
    lags = np.fft.fftfreq(fft_size, 1 / fft_size)
    lag_weights = (np.abs(lags) * slot_sec <= DAY / 2) * (
        1 - _DISCOUNT_PER_SLOT * np.abs(lags)
    )

    for a in range(len(platforms) - 1):
        for b, correlation in enumerate(
            np.fft.irfft(spectra[a + 1 :] * spectra[a].conj()), a + 1
        ):
            peak_index = (correlation * lag_weights).argmax()
            before, peak, after = correlation.take(
                [peak_index - 1, peak_index, peak_index + 1], mode="wrap"
            )
            if peak >= max(before, after, _MIN_SUPPORT * min(energies[a], energies[b])):
                fractional_lag = (after - before) / (4 * peak - 2 * before - 2 * after)
                yield platforms[a], platforms[b], (
                    lags[peak_index] + fractional_lag
                ) * slot_sec, peak


def _find_strongest_matches(key: tuple, trains: pd.DataFrame) -> pd.DataFrame:
    matches = _PlatformSections().join_strongest(_cross_correlate_platforms(trains))
    return pd.DataFrame([(key[0], *match) for match in matches])


def _merge_into_sections(matches: pd.DataFrame) -> pd.DataFrame:
    sections = _PlatformSections()
    sections.join_strongest(matches[_MATCH_COLUMNS].itertuples(index=False))
    return pd.DataFrame(
        [
            (p, section, round(offset))
            for p, (section, offset) in sections.places.items()
        ]
    )


def _compute_slot_lengths(trains: DataFrame) -> DataFrame:
    headways = with_headway(trains, ["platform", "line"]).where(
        F.col("headway_sec") <= CLOSURE_SEC
    )
    raw_slot_sec = F.ceil(percentile("headway_sec", 50) / SLOTS_PER_HEADWAY)
    slot_sec = F.greatest(raw_slot_sec, F.lit(_MIN_SLOT_SEC)).alias("slot_sec")
    return histogram(headways, ["line"], "headway_sec").groupBy("line").agg(slot_sec)


def estimate_platform_offsets(trains: DataFrame) -> DataFrame:
    """Return each platform's `section`, its `offset_sec` within it, and its line's `slot_sec`.

    `trains` must have `dep_ts` and the numeric surrogate keys `platform` and `line`.
    Platforms not connected by strong enough matches are in different sections and never share a run.
    """
    slotted = (
        trains.join(materialize(_compute_slot_lengths(trains)), "line", "left")
        .fillna({"slot_sec": MINUTE})
        .withColumn("slot", floor_div(F.col("dep_ts"), F.col("slot_sec")))
    )
    match_schema = "line LONG, a LONG, b LONG, delay_sec DOUBLE, strength DOUBLE"
    offsets = (
        slotted.withColumn("block", floor_div(F.col("slot"), _BLOCK_SLOTS))
        .select("line", "block", "platform", "slot", "slot_sec")
        .groupBy("line", "block")
        .applyInPandas(_find_strongest_matches, match_schema)
        .groupBy("line")
        .applyInPandas(
            _merge_into_sections, "platform BIGINT, section BIGINT, offset_sec BIGINT"
        )
    )
    platforms = slotted.select("platform", "slot_sec").distinct()
    return platforms.join(offsets, "platform", "left").select(
        "platform",
        "slot_sec",
        F.coalesce("section", "platform").alias("section"),
        F.zeroifnull("offset_sec").alias("offset_sec"),
    )
