"""Winnowing fingerprints of word sequences (Schleimer, Wilkerson and Aiken, 2003).

Winnowing selects the minimum k-gram hash in every window of `span` words. Two texts that share a
window therefore share a fingerprint at the same offset within it. Comparing the words around
matching fingerprints then recovers the exact matching spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from railbeat.llm.arrays import (
    RaggedArray,
    chain,
    ngram_hashes,
    concat_ranges,
    split_by_budget,
)
from railbeat.llm.texts import ALPHANUMERIC, hash_words

_NGRAM_SIZE = 7
_HITS_PER_BATCH = 1 << 19

# Documents and items use different end markers so that a match cannot cross a text boundary.
DOCUMENT_END, ITEM_END = 1, 2


def words_with_end_marker(texts: pa.Array, end_marker: int) -> RaggedArray:
    """Return the word hashes of each text, followed by `end_marker`."""
    return hash_words(texts, ALPHANUMERIC).padded(end_marker)


@dataclass(frozen=True)
class Fingerprints:
    """The hashes selected for windows of `span` words, with their k-gram start positions."""

    span: int
    places: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: RaggedArray, span: int) -> Fingerprints:
        """Compute fingerprints, keeping every position that ties for a window's minimum hash."""
        ngram_size = min(span, _NGRAM_SIZE)
        hashes = ngram_hashes(words.values, ngram_size)
        num_windows = max(len(words.values) - span + 1, 0)
        slices = [
            slice(shift, shift + num_windows) for shift in range(span - ngram_size + 1)
        ]
        min_hashes = reduce(np.minimum, (hashes[shifted] for shifted in slices))
        selected = np.zeros(len(hashes), bool)
        for shifted in slices:
            selected[shifted] |= hashes[shifted] == min_hashes
        positions = np.flatnonzero(selected)
        return cls(span, positions, hashes[positions])

    @classmethod
    def of_items(cls, words: RaggedArray, window_size: int) -> Iterator[Fingerprints]:
        """Fingerprint each item using `window_size` words, or its full length if it is shorter."""
        spans = np.minimum(words.lengths - 1, window_size)
        for span in np.unique(spans[spans > 0]).tolist():
            fingerprints = cls.of(words, span)
            yield fingerprints[spans[words.rows_at(fingerprints.places)] == span]

    def __getitem__(self, index: np.ndarray) -> Fingerprints:
        return Fingerprints(self.span, self.places[index], self.hashes[index])

    @property
    def lead(self) -> int:
        """The maximum offset of a fingerprint from the start of its window, in words."""
        return max(self.span - _NGRAM_SIZE, 0)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (item, start, end) spans of the same item."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    item, start, end = spans.T
    item_offset = item * (end.max(initial=0) + 1)
    max_end = np.maximum.accumulate(end + item_offset)
    first_idx = np.flatnonzero(start + item_offset > np.append(-1, max_end)[:-1])
    return np.column_stack(
        [item[first_idx], start[first_idx], np.maximum.reduceat(end, first_idx)]
    )


class ItemIndex:
    """An index of benchmark item fingerprints, sorted by hash for lookup."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window_size: int) -> None:
        self._ids = ids
        self._words = words_with_end_marker(texts, ITEM_END)
        self._tiers = [
            self._distinct(tier)
            for tier in Fingerprints.of_items(self._words, window_size)
        ]

    def _distinct(self, fingerprints: Fingerprints) -> Fingerprints:
        """Deduplicate fingerprints by item and surrounding words, then sort by hash.

        Duplicates would produce the same matches, so only one is needed.
        """
        context_hash = self._words.rows_at(fingerprints.places)
        for offset in range(-fingerprints.lead, fingerprints.span):
            context_hash = chain(
                context_hash,
                self._words.values.take(fingerprints.places + offset, mode="wrap"),
            )
        fingerprints = fingerprints[np.unique(context_hash, return_index=True)[1]]
        return fingerprints[np.argsort(fingerprints.hashes)]

    def _extend(
        self,
        words: RaggedArray,
        doc_pos: np.ndarray,
        tier: Fingerprints,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Extend hits both ways; return (item, start, end) spans of at least `tier.span` words."""

        def count_matching_words(offsets: range) -> np.ndarray:
            matching = np.ones(len(doc_pos), bool)
            count = np.zeros(len(doc_pos), np.int64)
            for offset in offsets:
                item_words = self._words.values.take(item_pos + offset, mode="wrap")
                matching &= (
                    words.values.take(doc_pos + offset, mode="wrap") == item_words
                )
                count += matching
            return count

        start = doc_pos - count_matching_words(range(-1, -tier.lead - 1, -1))
        end = doc_pos + count_matching_words(range(tier.span))
        return np.column_stack([self._words.rows_at(item_pos), start, end])[
            end - start >= tier.span
        ]

    def _shared(self, words: RaggedArray) -> np.ndarray:
        matches = [np.empty((0, 3), np.int64)]
        for tier in self._tiers:
            fingerprints = Fingerprints.of(words, tier.span)
            first_idx = np.searchsorted(tier.hashes, fingerprints.hashes)
            is_hit = tier.hashes.take(first_idx, mode="clip") == fingerprints.hashes
            fingerprints = fingerprints[is_hit]
            first_idx = first_idx[is_hit]
            hit_counts = (
                np.searchsorted(tier.hashes, fingerprints.hashes, "right") - first_idx
            )
            for batch in split_by_budget(hit_counts, _HITS_PER_BATCH):
                doc_pos = np.repeat(fingerprints.places[batch], hit_counts[batch])
                item_pos = tier.places[
                    concat_ranges(first_idx[batch], hit_counts[batch])
                ]
                matches.append(
                    _merge_spans(self._extend(words, doc_pos, tier, item_pos))
                )
        return _merge_spans(np.concatenate(matches))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and its list of matching (start, end, item_id) spans."""
        words = words_with_end_marker(texts, DOCUMENT_END)
        matches = self._shared(words)
        item, start, end = matches[np.argsort(matches[:, 1])].T
        doc_offset = words.offsets[words.rows_at(start)]
        fields = [
            pa.array(start - doc_offset),
            pa.array(end - doc_offset),
            self._ids.take(item),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "item_id"])
        spans_per_doc = pa.ListArray.from_arrays(
            np.searchsorted(start, words.offsets), spans
        )
        return words.lengths - 1, spans_per_doc
