"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Every word has a sparse random index vector, which is derived from its hash and needs no storage.
Its context vector is the sum of its neighbours' index vectors, so words that occur in similar
contexts get similar vectors. Tokenization is case-sensitive, and a run of symbols counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.llm.arrays import RaggedArray
from railbeat.llm.hash_table import HashTable
from railbeat.llm.texts import WORDS_AND_SYMBOLS, iter_chunk_slices, hash_words

DIMENSIONS = 128

_NONZEROS = 4
_SEGMENT_SIZE = DIMENSIONS // _NONZEROS
_CONTEXT_DISTANCES = (1, 2)

# Sizes of the three feature groups in a pooled vector.
POOLED_PARTS = (DIMENSIONS, DIMENSIONS, len(_CONTEXT_DISTANCES))

# Pseudocounts that shrink means towards zero, since estimates from few words are unreliable.
_PRIOR_NEIGHBOURS = 32
_PRIOR_WORDS = 8


def _words(texts: pa.Array) -> RaggedArray:
    return hash_words(texts, WORDS_AND_SYMBOLS, lower=False)


def _words_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[RaggedArray]:
    return (
        _words(batch[0][chunk])
        for batch in batches
        for chunk in iter_chunk_slices(batch[0])
    )


def _index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (dimensions, signs) of the words' index vectors, one nonzero entry per segment."""
    for segment in range(_NONZEROS):
        bits = hashes.view(np.int8)[segment::8]
        yield (bits & (_SEGMENT_SIZE - 1)).astype(np.int16) + segment * _SEGMENT_SIZE, (
            bits >> 7
        ) | 1


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _words_by_chunk(batches):
        hashes, counts = np.unique(words.values.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": hashes, "uses": counts})


def _context_sums(
    vocabulary: HashTable, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's partial sums of the context matrix in sparse form."""
    sums, counts = np.zeros((2, size * DIMENSIONS), np.int64)
    for words in _words_by_chunk(batches):
        text_ids, row_offsets = (
            words.rows(),
            (vocabulary.get(words.values) % size) * DIMENSIONS,
        )
        left = [
            np.flatnonzero(text_ids[distance:] == text_ids[:-distance])
            for distance in _CONTEXT_DISTANCES
        ]
        right = [
            indices + distance for indices, distance in zip(left, _CONTEXT_DISTANCES)
        ]
        target_offsets = row_offsets[np.concatenate(left + right)]
        neighbours = np.concatenate(right + left)
        for dimensions, signs in _index_entries(words.values):
            cells = target_offsets + dimensions[neighbours]
            np.add.at(sums, cells, signs[neighbours].astype(np.int64))
        np.add.at(counts, target_offsets, 1)
    cells = np.flatnonzero(sums | counts)
    yield pa.record_batch({"cell": cells, "total": sums[cells], "uses": counts[cells]})


@dataclass(frozen=True)
class WordSpace:
    """Context vectors of the most frequent words. Out-of-vocabulary words share the last vector."""

    vocabulary: HashTable
    contexts: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame, max_words: int) -> WordSpace:
        """Fit on a single-column text DataFrame in two passes: vocabulary, then context vectors."""
        word_counts = texts.mapInArrow(
            _word_counts, "word BIGINT, uses BIGINT"
        ).groupBy("word")
        ranked = word_counts.agg(F.sum("uses").alias("uses")).orderBy(
            F.desc("uses"), "word"
        )
        words = ranked.limit(max_words).toArrow()["word"].to_numpy().view(np.uint64)
        vocabulary = HashTable(len(words))
        vocab_size = len(words) + 1
        vocabulary.add(words, np.arange(len(words)))

        partial_sums = texts.mapInArrow(
            partial(_context_sums, vocabulary, vocab_size),
            "cell BIGINT, total BIGINT, uses BIGINT",
        )
        totals = partial_sums.groupBy("cell").sum("total", "uses").toArrow()
        cells, *values = (column.to_numpy() for column in totals.columns)
        sums, counts = np.zeros((2, vocab_size, DIMENSIONS))
        sums.flat[cells], counts.flat[cells] = values
        counts = counts[:, :1]
        expected_sums = counts * sums.sum(axis=0) / max(counts.sum(), 1)
        contexts = (sums - expected_sums) / (counts + _PRIOR_NEIGHBOURS)
        return cls(vocabulary, contexts.astype(np.float32))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one vector per text, mean-pooled over all its words.

        Concatenates the mean index vector, the mean context vector, and the mean dot product of
        nearby words' index vectors. Only the last depends on word order; it captures repetition.
        """
        words = _words(texts)
        rows = words.rows()
        vocab_size = len(self.contexts)
        index_sums, context_sums, product_sums = (
            np.zeros((len(words), width)) for width in POOLED_PARTS
        )
        for dimensions, signs in _index_entries(words.values):
            segment_sums = np.bincount(
                rows * DIMENSIONS + dimensions, signs, index_sums.size
            )
            index_sums += segment_sums.reshape(index_sums.shape)
            for column, distance in enumerate(_CONTEXT_DISTANCES):
                matches = np.flatnonzero(
                    dimensions[distance:] == dimensions[:-distance]
                )
                products = (
                    signs[matches]
                    * signs[matches + distance]
                    * (rows[matches] == rows[matches + distance])
                )
                product_sums[:, column] += np.bincount(
                    rows[matches], products, len(words)
                )

        word_ids = self.vocabulary.get(words.values) % vocab_size
        pair_keys, pair_counts = np.unique(
            rows * vocab_size + word_ids, return_counts=True
        )
        offsets = np.searchsorted(pair_keys, np.arange(len(words) + 1) * vocab_size)
        per_text = zip(
            RaggedArray(pair_keys % vocab_size, offsets),
            RaggedArray(pair_counts.astype(np.float32), offsets),
        )
        for row, (text_word_ids, counts) in enumerate(per_text):
            context_sums[row] = counts @ self.contexts[text_word_ids]
        return (
            np.hstack([index_sums, context_sums, product_sums])
            / (words.lengths + _PRIOR_WORDS)[:, None]
        )
