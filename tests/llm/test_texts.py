"""Tests for the array helpers against pure-Python reference results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railbeat.llm.arrays import mix64, compress_uints, decompress_uints
from railbeat.llm.frames import with_group_row_number
from railbeat.llm.hash_table import ABSENT, HashTable
from railbeat.llm.texts import ALPHANUMERIC, NON_SPACE, iter_chunk_slices, hash_words
from tests.llm.corpus import words_of

PATTERNS = {
    NON_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXTS = st.lists(
    st.none() | st.text("aAbé0_ \n\x00\x1c", max_size=40), min_size=2, max_size=8
)
DETERMINISTIC_SETTINGS = settings(database=None, derandomize=True, deadline=None)


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_hashes_are_equal_iff_words_are_equal(texts, alphabet):
    hashed = hash_words(pa.array(texts, pa.string())[1:], alphabet)
    expected = [words_of(text, PATTERNS[alphabet]) for text in texts[1:]]
    assert hashed.lengths.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = hashed.values.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hashes_depend_on_block_order_and_suffix():
    a, b, c = "aaaaaaaa", "bbbbbbbb", "cccccccc"
    words = [
        a,
        a + "\x00",
        a + b + c,
        a + c + b,
        b + a + c,
        a * 999 + "x",
        a * 999 + "y",
    ]
    assert len(set(hash_words(pa.array(words)).values)) == len(words)


def test_chunks_cover_all_texts_and_have_bounded_size():
    texts = pa.array(["x" * 300_000] * 9 + [None, "y" * 3_000_000, ""])
    slices = list(iter_chunk_slices(texts))
    assert [row for chunk in slices for row in range(len(texts))[chunk]] == list(
        range(len(texts))
    )
    assert max(chunk.stop - chunk.start for chunk in slices) <= 4


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_uint_compression_round_trips(values):
    assert (
        decompress_uints(compress_uints(np.array(values, np.uint64))).tolist() == values
    )


def test_full_hash_table_finds_only_inserted_keys_and_rejects_inserts():
    keys = mix64(np.arange(2048, dtype=np.uint64))
    table = HashTable(1024)
    for batch in (slice(0, 500), slice(500, 1024)):
        table.add(keys[batch], np.arange(2048)[batch])
    assert table.get(keys).tolist() == [*range(1024), *[ABSENT] * 1024]
    with pytest.raises(OverflowError):
        table.add(keys[-1:], np.array([0]))


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    def collect_row_numbers(num_partitions):
        df = spark.range(0, 3000, 1, num_partitions).selectExpr(
            "id", "least(id % 9, 2) AS _lane"
        )
        return sorted(
            with_group_row_number(df, "_lane", ["id"], "n")
            .select("_lane", "n", "id")
            .collect()
        )

    result = collect_row_numbers(1)
    assert [row.n for row in result] == [*range(334), *range(334), *range(2332)]
    assert result == collect_row_numbers(5)
