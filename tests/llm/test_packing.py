"""Tests for pattern-based sequence packing: plan efficiency and consistency with the tokenizer."""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement
from math import ceil
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from railbeat.llm.jobs import PACKING_TOKENIZER
from railbeat.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from railbeat.llm.patterns import (
    find_exact_fit_patterns,
    fit_pattern_counts,
    plan_packing,
)
from railbeat.llm.pretokens import tokenizer_path
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text


def _make_histogram(counts, capacity=2048):
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    return histogram


def _build_and_check_plan(counts):
    plan = plan_packing(_make_histogram(counts))
    packed_counts = Counter()
    for entry in plan:
        assert entry.count > 0 and sum(entry.lengths) <= 2048
        for length in entry.lengths:
            packed_counts[length] += entry.count
    assert packed_counts == counts
    return plan


def test_finds_all_exact_fit_patterns_of_up_to_three_pieces():
    lengths = [30, 22, 17, 15, 13, 10, 8, 7, 5, 1]
    expected = [
        pattern
        for pattern in combinations_with_replacement([*lengths, 0], 3)
        if sum(pattern) == 30
    ]
    patterns = find_exact_fit_patterns(
        _make_histogram(dict.fromkeys(lengths, 4), capacity=30)
    )
    assert sorted(map(tuple, patterns.tolist())) == sorted(expected)


def test_pattern_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(17).integers(0, 1000, 24))
    patterns = find_exact_fit_patterns(histogram)
    pattern_counts = fit_pattern_counts(patterns, histogram)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=25)[1:] for pattern in patterns]
    )
    gradient = packing_matrix @ (pattern_counts @ packing_matrix - histogram[1:])
    assert (
        pattern_counts.min() >= 0
        and gradient.min() > -0.5
        and np.abs(gradient[pattern_counts > 0]).max() < 0.5
    )


@pytest.mark.parametrize("times", [1, 10**7])
def test_lognormal_lengths_pack_mostly_by_fitted_patterns_with_minimal_padding(times):
    lengths = np.random.default_rng(18).lognormal(6.4, 1, 20_000).astype(int) % 2048 + 1
    plan = _build_and_check_plan(
        {length: n * times for length, n in Counter(lengths.tolist()).items()}
    )
    num_sequences = sum(entry.count for entry in plan)
    assert num_sequences < 1.001 * int(lengths.sum()) * times / 2048
    assert sum(entry.count for entry in plan if entry.fitted) > 0.8 * num_sequences


@pytest.mark.parametrize(
    ("counts", "fewest"),
    [
        ({}, 0),
        ({1: 5000}, 3),
        ({1025: 7}, 7),
        ({1024: 7}, 4),
        ({1100: 30, 700: 20, 648: 10}, 30),
    ],
)
def test_edge_case_histograms_use_minimum_number_of_sequences(counts, fewest):
    assert sum(entry.count for entry in _build_and_check_plan(counts)) == fewest


def test_packed_sequences_preserve_document_tokens(spark):
    path = tokenizer_path(PACKING_TOKENIZER)
    rng = Random(19)
    capacity = 128
    texts = [generate_text(rng, rng.randrange(90)) for _ in range(300)] + [
        "same text"
    ] * 150
    rows = [
        *enumerate([*texts, "a " * (capacity - 1), "a " * capacity]),
        *make_edge_case_rows(),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            expected[
                doc_id, start // capacity, tuple(token_ids[start : start + capacity])
            ] += 1

    packed_df = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), path, capacity), capacity
    )
    sequences = assemble_sequences(packed_df).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length <= capacity
        ends = [piece.offset for piece in sequence.pieces[1:]] + [len(token_ids)]
        for piece, end in zip(sequence.pieces, ends):
            actual[piece.doc_id, piece.piece, tuple(token_ids[piece.offset : end])] += 1
    assert actual == expected
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert len(sequences) <= ceil(sum(row.length for row in sequences) / capacity) + 2
    assert packed_df.filter(f"start != piece * {capacity}").isEmpty()


def test_pack_pieces_handles_empty_input_and_rejects_oversized_piece(spark):
    empty_df = split_into_pieces(
        make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER)
    )
    assert pack_pieces(empty_df).collect() == []
    with pytest.raises(ValueError):
        pack_pieces(
            spark.createDataFrame([(1, 0, 2049)], ["doc_id", "piece", "length"])
        )
