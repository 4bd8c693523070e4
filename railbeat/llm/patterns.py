"""Plan sequence packing from a length histogram (Krell et al., "Efficient sequence packing").

A pattern is a small combination of lengths that fills a sequence exactly. Non-negative least squares
finds a repeat count for each pattern so that their combined use of each length approximates the
histogram. The plan's size depends on the sequence length, never on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

from railbeat.llm.arrays import lengths_to_offsets, concat_ranges

MAX_PATTERNS = 1 << 16

_FITTING_STEPS = 300


@dataclass(frozen=True)
class PatternAllocation:
    """`count` sequences with the given piece `lengths`. `fitted` is False for best-fit fallbacks."""

    lengths: tuple[int, ...]
    count: int
    fitted: bool


def find_exact_fit_patterns(
    histogram: np.ndarray, max_patterns: int = MAX_PATTERNS
) -> np.ndarray:
    """Return descending, zero-padded triples of observed lengths that fill a sequence exactly.

    `histogram[n]` is the number of pieces of length n, up to the sequence length. If a first length
    exceeds its share of `max_patterns`, patterns whose other lengths are most frequent are preferred.
    """
    capacity = len(histogram) - 1
    piece_counts = np.append(np.inf, histogram[1:])
    first_lengths = [
        length for length in np.flatnonzero(histogram) if 3 * length >= capacity
    ]
    rng = np.random.default_rng(0)
    patterns = [np.empty((0, 3), np.int64)]
    for first in first_lengths:
        remaining = capacity - first
        second = np.arange((remaining + 1) // 2, min(first, remaining) + 1)
        available = np.minimum(piece_counts[second], piece_counts[remaining - second])
        # Weighted sampling varies the choice among nearby lengths. A two-piece pattern is always kept.
        priority = np.where(
            second == remaining, np.inf, available / rng.exponential(size=len(second))
        )
        second = second[available > 0][
            np.argsort(-priority[available > 0])[
                : max(max_patterns // len(first_lengths), 1)
            ]
        ]
        patterns.append(
            np.column_stack([np.full(len(second), first), second, remaining - second])
        )
    return np.concatenate(patterns)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses accelerated projected gradient descent. Each pattern's step size is the inverse of its row
    sum in the normal equations, which is stable because all their entries are non-negative.
    """
    slot_lengths = np.ascontiguousarray(patterns.T)

    def compute_gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        residual = (
            sum(
                np.bincount(lengths, repeats, len(histogram))
                for lengths in slot_lengths
            )
            - target
        )
        residual[0] = 0
        return residual[slot_lengths].sum(axis=0)

    step_sizes = 1 / compute_gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(_FITTING_STEPS):
        repeats, previous = (
            np.maximum(
                lookahead - step_sizes * compute_gradient(lookahead, histogram), 0
            ),
            repeats,
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


class _PieceInventory:
    """Tracks the pieces not yet allocated to a sequence."""

    def __init__(self, histogram: np.ndarray) -> None:
        self._counts = histogram.tolist()
        self.lengths = np.flatnonzero(histogram).tolist()

    def __contains__(self, length: int) -> bool:
        return self._counts[length] > 0

    def take(self, lengths: tuple[int, ...], max_sequences: float) -> int:
        """Allocate pieces for up to `max_sequences` sequences and return the number filled."""
        required = Counter(lengths)
        count = int(
            min(
                max_sequences,
                *(self._counts[length] // n for length, n in required.items()),
            )
        )
        for length, n in required.items():
            self._counts[length] -= count * n
            if count and length not in self:
                self.lengths.remove(length)
        return count

    def best_fit(self, capacity: int) -> tuple[int, ...]:
        """Greedily select the longest pieces that fit within `capacity` and return their lengths."""
        selected, index = [], len(self.lengths)
        while index := bisect_right(self.lengths, capacity, hi=index):
            index -= 1
            length = self.lengths[index]
            count = min(self._counts[length], capacity // length)
            selected += [length] * count
            capacity -= length * count
        return tuple(selected)


def plan_packing(histogram: np.ndarray) -> list[PatternAllocation]:
    """Build a packing plan that allocates every piece exactly once.

    Long pieces are the hardest to pack, so they are allocated first. Repeat counts of patterns with
    the same first length are rounded to preserve their sum, then capped by the available inventory.
    Any remaining pieces of that length fall back to best-fit packing.
    """
    patterns = find_exact_fit_patterns(histogram)
    repeats = fit_pattern_counts(patterns, histogram)
    rows_by_first_length = defaultdict(list)
    for row in np.argsort(-repeats, kind="stable").tolist():
        rows_by_first_length[patterns[row, 0]].append(row)

    inventory, plan = _PieceInventory(histogram), []
    for first in inventory.lengths[::-1]:
        rows = rows_by_first_length[first]
        for row, target_count in zip(
            rows, np.diff(np.cumsum(repeats[rows]).round(), prepend=0)
        ):
            lengths = tuple(filter(None, patterns[row].tolist()))
            if count := target_count and inventory.take(lengths, target_count):
                plan.append(PatternAllocation(lengths, count, fitted=True))
        while first in inventory:
            lengths = inventory.best_fit(len(histogram) - 1)
            plan.append(
                PatternAllocation(
                    lengths, inventory.take(lengths, np.inf), fitted=False
                )
            )
    return plan


class PlacementIndex:
    """Maps a piece's length and its rank within that length to a sequence and offset."""

    def __init__(self, plan: list[PatternAllocation]) -> None:
        counts = np.array([allocation.count for allocation in plan], np.int64)
        sizes = np.array([len(allocation.lengths) for allocation in plan], np.int64)
        lengths = np.array(
            [length for allocation in plan for length in allocation.lengths], np.int64
        )
        global_offsets = lengths_to_offsets(lengths)[:-1]
        offsets = (
            global_offsets
            - global_offsets[np.arange(len(lengths)) - concat_ranges(0, sizes)]
        )

        # A slot is one position in a pattern, shared by all sequences that use the pattern.
        slots = np.argsort(lengths, kind="stable")
        pattern_indices = np.repeat(np.arange(len(plan)), sizes)[slots]
        self._lengths = lengths[slots]
        self._offsets = offsets[slots]
        self._first_sequences = lengths_to_offsets(counts)[pattern_indices]
        self._first_pieces = lengths_to_offsets(counts[pattern_indices])

    def place(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's zero-based sequence id and its offset within that sequence."""
        piece_indices = (
            self._first_pieces[np.searchsorted(self._lengths, lengths)] + ranks
        )
        slots = np.searchsorted(self._first_pieces, piece_indices, "right") - 1
        repeat_indices = piece_indices - self._first_pieces[slots]
        return self._first_sequences[slots] + repeat_indices, self._offsets[slots]
