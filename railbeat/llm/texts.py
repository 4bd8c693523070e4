"""Vectorised word tokenization of text batches, without creating a Python object per word.

Words are identified by a 64-bit hash of their bytes. The collision probability for any two distinct
words is one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railbeat.llm.arrays import (
    RaggedArray,
    chain,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_by_budget,
)

# An alphabet maps each byte to a class. A word is a run of one class, and class 0 marks delimiters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_SYMBOLS = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC)))

_CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices of about one megabyte to bound memory usage. Texts are never split."""
    sizes = sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns)
    return split_by_budget(sizes + _BYTES_PER_ROW, _CHUNK_BYTES)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts and their byte offsets. Nulls are treated as empty strings."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer by copying the bytes of an Arrow array."""
        binary = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def cut(self, split_after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split after each flagged byte and each text, returning the start and end offsets."""
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return boundaries[:-1], boundaries[1:]

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Hash the byte ranges, which must be in ascending order, and group the hashes by text."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )

        lengths = ends - starts
        hashes = hash_blocks(starts, lengths)
        long_ranges = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_ranges] - 1) // 8
        range_ids = np.repeat(long_ranges, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = chain(
            offsets,
            hash_blocks(starts[range_ids] + offsets, lengths[range_ids] - offsets),
        )
        hashes[long_ranges] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return RaggedArray(
            chain(lengths, hashes), np.searchsorted(starts, self.offsets)
        )


def hash_words(
    texts: pa.Array, alphabet: bytes = NON_SPACE, lower: bool = True
) -> RaggedArray:
    """Return the word hashes for each text. `lower` lowercases ASCII letters only."""
    buffer = TextBuffer.of(pc.ascii_lower(texts) if lower else texts)
    byte_classes = np.frombuffer(buffer.data.translate(alphabet), np.uint8)
    starts, ends = buffer.cut(byte_classes[1:] != byte_classes[:-1])
    word_indices = np.flatnonzero(byte_classes[starts] != 0)
    return buffer.hashed(starts[word_indices], ends[word_indices])
