"""Array utilities used within Spark tasks: hashing, ragged arrays and integer compression."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_PACKED_HEADER = "<BQ"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _SPLITMIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _SPLITMIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def chain(prefixes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine `prefixes` and `hashes` element-wise into order-sensitive hashes."""
    return mix64(prefixes.astype(np.uint64, copy=False) * _SPLITMIX_GAMMA + hashes)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash per sliding window of `size` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, size):
        ngrams *= _SPLITMIX_GAMMA
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        run_starts = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *run_starts.tolist(), len(values)])
        )


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below `budget`."""
    return iter_equal_runs(lengths_to_offsets(sizes)[:-1] // budget)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at `positions`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def at(self, positions: np.ndarray) -> RaggedArray:
        """Select the values at `positions`, which must be ascending, preserving all rows."""
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def padded(self, fill_value: int, counts: np.ndarray | int = 1) -> RaggedArray:
        """Return the rows right-padded with `counts` copies of `fill_value`."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], counts), fill_value)
        return RaggedArray(values, lengths_to_offsets(self.lengths + counts))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `terms`, which must be aligned with `values`."""
        sums = np.zeros(len(self), terms[:0].sum().dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, viewing the 64-bit values as signed integers for Spark."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))


def compress_uints(values: np.ndarray) -> bytes:
    """Compress unsigned integers with zstd, using byte planes so leading zeros compress well."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    header = struct.pack(_PACKED_HEADER, width, len(planes))
    return header + pa.compress(planes, "zstd", asbytes=True)


def decompress_uints(compressed: bytes) -> np.ndarray:
    """Decode `compress_uints` output into the narrowest unsigned dtype that fits the values."""
    width, size = struct.unpack_from(_PACKED_HEADER, compressed)
    planes = pa.decompress(compressed[struct.calcsize(_PACKED_HEADER) :], size, "zstd")
    return np.stack(np.frombuffer(planes, np.uint8).reshape(width, -1), 1).view(
        f"<u{width}"
    )[:, 0]
