"""Tests for winnowing-based decontamination against a brute-force sliding-window search."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from railbeat.llm.decontamination import BROADCAST_BYTES, mark_contamination
from railbeat.llm.winnowing import (
    DOCUMENT_END,
    Fingerprints,
    ItemIndex,
    words_with_end_marker,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, -1], ids=["broadcast", "shuffle"]
)


def _find_expected_hits(text, items, window=13):
    """Return (item ID, word position) for every word covered by a benchmark match."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            item_ids_by_ngram[tuple(item_words[start : start + window])].add(item_id)
    words = words_of(text, WORD_PATTERN)
    return {
        (item_id, position)
        for size in set(map(len, item_ids_by_ngram))
        for start in range(len(words) - size + 1)
        for item_id in item_ids_by_ngram.get(tuple(words[start : start + size]), ())
        for position in range(start, start + size)
    }


def _make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("window", [1, 5, 8, 13, 20])
def test_search_finds_all_matching_windows_with_tied_hashes(window):
    rng = Random(window)

    def generate_repetitive_text(word_limit):
        return " ".join(rng.choices("ab", [4, 1], k=rng.randrange(word_limit)))

    items = [(str(n), generate_repetitive_text(40)) for n in range(25)]
    texts = [generate_repetitive_text(90) for _ in range(60)]
    _, spans = ItemIndex(*map(pa.array, zip(*items)), window).search(pa.array(texts))
    for text, doc_spans in zip(texts, spans.to_pylist()):
        actual = [
            (span["item_id"], n)
            for span in doc_spans
            for n in range(span["start"], span["end"])
        ]
        assert sorted(actual) == sorted(_find_expected_hits(text, items, window))


def test_winnowing_keeps_about_a_quarter_of_hashes():
    words = words_with_end_marker(
        pa.array([generate_text(Random(0), 20_000)]), DOCUMENT_END
    )
    assert len(Fingerprints.of(words, 13).hashes) == pytest.approx(5_000, rel=0.05)


@BOTH_JOIN_STRATEGIES
def test_mark_contamination_matches_brute_force(spark, limit):
    rng = Random(3)
    passages = [
        generate_text(rng, num_words)
        for num_words in (3, 12, 13, 14, 30, 30, 60, 60, 60, 60, 60)
    ]
    items = [
        *enumerate(passages),
        (10, passages[4]),
        (20, passages[5] + " more"),
        (21, "Again"),
    ]
    items += [(22, None), (23, "?!"), (None, "without any id"), (4, passages[4])]
    texts = [f"{passages[2]} {'pad ' * count}" for count in (247, 248)]
    texts += [" ".join(passages[6].split()[part]) for part in (slice(7), slice(7, 14))]
    for _ in range(80):
        excerpt = rng.choice(passages).split()[rng.randrange(3) :][
            : rng.randint(11, 40)
        ]
        filler = generate_text(rng, rng.randrange(300))
        texts.append(f"{filler}\n{', '.join(excerpt).capitalize()}." * 2)
    rows = [*enumerate(texts), *make_edge_case_rows()]

    expected = []
    for doc_id, text in rows:
        hits, num_words = _find_expected_hits(text, items), len(
            words_of(text, WORD_PATTERN)
        )
        num_hits = len({position for _, position in hits})
        item_ids = sorted({str(item_id) for item_id, _ in hits if item_id is not None})
        expected.append(
            (
                doc_id,
                num_words,
                num_hits,
                item_ids,
                num_hits > 0 and 20 * num_hits >= num_words,
                "_digest",
            )
        )
    marked_df = mark_contamination(
        make_documents_df(spark, rows),
        _make_benchmark_df(spark, items),
        broadcast_bytes=limit,
    )
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated", "_digest"]
    assert_same_rows(marked_df.select(columns), expected)
    assert [row[4] for row in expected[:4]] == [True, False, False, False]


@BOTH_JOIN_STRATEGIES
def test_handles_empty_documents_or_benchmark(spark, limit):
    def run_marking(rows, items):
        docs_df = make_documents_df(spark, rows)
        benchmark_df = _make_benchmark_df(spark, items)
        marked_df = mark_contamination(docs_df, benchmark_df, broadcast_bytes=limit)
        return marked_df.select("n_words", "n_hit", "item_ids", "contaminated")

    assert_same_rows(run_marking([(1, "some text")], []), [(2, 0, [], False)])
    assert_same_rows(run_marking([], [(1, "some text")]), [])
