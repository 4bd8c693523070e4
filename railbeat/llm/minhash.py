"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per coordinate. C-MinHash uses two: the first removes any
structure in the shingle universe, and the second is circularly shifted by one position per
coordinate to produce the minima. A shingle's values for all coordinates are contiguous in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from railbeat.llm.arrays import (
    RaggedArray,
    chain,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from railbeat.llm.texts import hash_words

_FILLER = 1
_SHINGLES_PER_CHUNK = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's sorted, distinct word-shingle hashes. Short texts are padded to one shingle."""
    words = hash_words(texts)
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    words = words.padded(_FILLER, pad_lengths)
    counts = np.maximum(words.lengths - shingle_size + 1, 0)
    hashes = ngram_hashes(words.values, shingle_size)[
        concat_ranges(words.offsets[:-1], counts)
    ]
    shingles = RaggedArray(hashes, lengths_to_offsets(counts))
    for doc_shingles in shingles:
        doc_shingles.sort()
    unique_mask = np.ones(len(hashes) + 1, bool)
    unique_mask[1:-1] = hashes[1:] != hashes[:-1]
    unique_mask[shingles.offsets] = True
    return shingles.at(np.flatnonzero(unique_mask[:-1]))


class CirculantMinHash:
    """Computes signatures of length `bands` * `rows` from shingle hashes modulo `universe`."""

    def __init__(
        self, bands: int, rows: int, universe: int = 1 << 20, seed: int = 0
    ) -> None:
        self.bands, self.rows = bands, rows
        rng = np.random.default_rng(seed)
        self.first = rng.permutation(universe).astype(np.uint32)
        self.second = rng.permutation(universe).astype(np.uint32)

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return signatures whose coordinate k is the minimum `second[(first[shingle] + k) % universe]`."""
        universe = len(self.first)
        signature_length = self.bands * self.rows
        shifted = sliding_window_view(
            np.resize(self.second, universe + signature_length - 1), signature_length
        )
        permuted_sets = RaggedArray(
            self.first[sets.values % np.uint64(universe)], sets.offsets
        )
        signatures = np.full((len(sets), signature_length), universe, np.uint32)
        for signature, indices in zip(signatures, permuted_sets):
            for start in range(0, len(indices), _SHINGLES_PER_CHUNK):
                chunk_min = shifted[indices[start : start + _SHINGLES_PER_CHUNK]].min(
                    axis=0
                )
                np.minimum(signature, chunk_min, out=signature)
        return signatures

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return each set's LSH bucket keys, one per signature band."""
        bands = self.signatures(sets).reshape(-1, self.rows)
        keys = np.tile(np.arange(self.bands), len(sets))
        for coordinate in bands.T:
            keys = chain(keys, coordinate)
        return RaggedArray(keys, np.arange(len(sets) + 1) * self.bands)
