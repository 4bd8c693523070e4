"""Tests for circulant MinHash and near-duplicate grouping against brute-force comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from railbeat.llm import near_duplicates
from railbeat.llm.minhash import CirculantMinHash, shingle_sets
from railbeat.llm.near_duplicates import near_duplicate_groups
from railbeat.llm.prefix_filter import (
    find_cross_group_prefixes,
    possible_pairs,
    build_prefixes,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    find_component_ids,
    make_edge_case_rows,
    generate_text,
    words_of,
)

SHINGLE_SETS_SCHEMA = "node BIGINT, group BIGINT, size BIGINT, shingles ARRAY<BIGINT>"


def _make_shingles(text, size):
    words = words_of(text)
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def _is_similar(left, right):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)


def _make_numbered_text(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def _apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_signatures_derive_from_two_permutations():
    minhash = CirculantMinHash(bands=4, rows=5, universe=4096)
    sets = shingle_sets(pa.array([generate_text(Random(0), 3000), "two words"]), 5)
    for signature, shingles in zip(minhash.signatures(sets), sets):
        positions = minhash.first[shingles % np.uint64(4096)]
        assert signature.tolist() == [
            np.roll(minhash.second, -k)[positions].min() for k in range(20)
        ]


def test_signatures_estimate_jaccard_and_pairs_at_threshold_share_a_bucket():
    texts = [
        _make_numbered_text(f"w{n}_", *bounds)
        for n in range(2000)
        for bounds in ((0, 94), (10, 104))
    ]
    minhash = CirculantMinHash(bands=32, rows=5)
    sets = shingle_sets(pa.array(texts), 5)
    signatures = minhash.signatures(sets)
    buckets = minhash.buckets(sets).values.reshape(-1, 32)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.005)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_groups_match_brute_force(spark):
    rng = Random(8)
    original = generate_text(rng, 120)
    template = generate_text(rng, 100)
    texts = [original] * 150 + [
        _apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(150)
    ]
    texts += [
        f"{template} {generate_text(rng, rng.randint(10, 40))}" for _ in range(80)
    ]
    texts += [
        _make_numbered_text("chain", start, start + 100) for start in range(0, 200, 8)
    ]
    texts += [
        _make_numbered_text("at", 0, 83),
        _make_numbered_text("at", 0, 103),
        _make_numbered_text("AT", 0, 103),
    ]
    texts += [_make_numbered_text("below", 0, 82), _make_numbered_text("below", 0, 103)]
    texts += ["a b c", "A  b\nc", "a b", "b a"]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        *make_edge_case_rows(),
        (None, original),
        (3, "an id that is used twice"),
    ]

    ids = [doc_id for doc_id, _ in rows]
    sets = [_make_shingles(text, 4) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if _is_similar(sets[a], sets[b])
    ]
    component_ids = find_component_ids(ids, edges)
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, rows), shingle_words=4),
        [
            (doc_id, len(shingles), component_id, doc_id == component_id)
            for doc_id, shingles, component_id in zip(ids, sets, component_ids)
        ],
    )


def test_finds_pair_when_neither_document_matches_bucket_representative(spark):
    def make_text(n):
        return f"{_make_numbered_text('shared', 0, 120)} {_make_numbered_text(f'own{n // 2}_', 0, 20)} twin{n % 2}"

    rows = [(n, make_text(n)) for n in range(40)]
    sets = shingle_sets(pa.array([text for _, text in rows]), 5)
    buckets = CirculantMinHash(bands=1, rows=1).buckets(sets).values
    assert np.unique(buckets, return_counts=True)[1].max() > 10
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), bands=1, band_rows=1
    )
    expected = [
        (n, n - 1 if n % 2 and buckets[n] == buckets[n - 1] else n) for n, _ in rows
    ]
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)


def test_prefix_filter_keeps_similar_pairs_and_prunes_boilerplate_and_same_group_pairs(
    spark,
):
    rng = Random(9)
    sets = [set(rng.sample(range(14), rng.randint(8, 13))) for _ in range(80)]
    groups = [rng.choice([0, 0, 0, 1, 2, node]) for node in range(80)]
    sets += [{*range(100, 185), *range(1000 * n, 1000 * n + 15)} for n in range(1, 201)]
    sets += [{*range(100, 185), *range(300, 315), -n} for n in range(1, 201)]
    groups += [*range(80, 280), *[280] * 200]
    rows = [
        (node, groups[node], len(shingles), list(shingles))
        for node, shingles in enumerate(sets)
    ]

    prefixes_df = build_prefixes(spark.createDataFrame(rows, SHINGLE_SETS_SCHEMA), 80)
    candidate_pairs = possible_pairs(
        find_cross_group_prefixes(prefixes_df, crowd=len(rows)), 80
    ).collect()
    cross_group_pairs = [
        (a, b) for a, b in combinations(range(len(sets)), 2) if groups[a] != groups[b]
    ]
    expected = {(a, b) for a, b in cross_group_pairs if _is_similar(sets[a], sets[b])}
    assert expected and expected <= {tuple(sorted(pair)) for pair in candidate_pairs}
    assert max(map(max, candidate_pairs)) < 80


@pytest.fixture
def passes(monkeypatch):
    """Record the candidate pairs of each pass over unresolved sets, using test-sized batches."""
    recorded_dfs = []

    def record_candidate_pairs(batches_df, threshold_percent):
        recorded_dfs.append(possible_pairs(batches_df, threshold_percent))
        return recorded_dfs[-1]

    monkeypatch.setattr(near_duplicates, "possible_pairs", record_candidate_pairs)
    monkeypatch.setattr(near_duplicates, "_FIRST_CROWD", 32)
    return recorded_dfs


def test_sparse_component_stays_connected_across_batches(spark, passes):
    rng, num_docs = Random(22), 400

    def make_variant(doc_id):
        edited_positions = rng.sample(range(150), 3)
        return " ".join(
            f"own{doc_id}" if n in edited_positions else f"w{n}" for n in range(150)
        )

    rows = [(doc_id, make_variant(doc_id)) for doc_id in range(num_docs)]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), shingle_words=4)
    sets = [_make_shingles(text, 4) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(num_docs), 2)
        if _is_similar(sets[a], sets[b])
    ]
    component_ids = find_component_ids(list(range(num_docs)), edges)
    assert len(passes) > 1
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), enumerate(component_ids)
    )


def test_groups_merged_in_small_batches_are_not_compared_again(spark, passes):
    rows = [(node, node, 21, [*range(20), -1 - node]) for node in range(2000)]
    sets_df = spark.createDataFrame(rows, SHINGLE_SETS_SCHEMA)
    unresolved_df = sets_df.select("node", "group")
    empty_df = sets_df.select("node", "group").limit(0)
    components_df = near_duplicates._resolve_components(
        empty_df.toDF("node", "component"), unresolved_df, sets_df.drop("group"), 80
    )
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [2000]
    assert sum(pairs_df.count() for pairs_df in passes) < 100 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
