"""Tests for the subspace pigeonhole join against brute-force pairwise cosine similarity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from railbeat.llm.embedding_duplicates import similar_vector_groups
from railbeat.llm.subspaces import Cliques, SubspaceIndex, cosine_similarities
from tests.compare import assert_same_rows
from tests.llm.corpus import find_component_ids

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, node STRING, vector STRING"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 3,
    *([1.0, invalid_value, 0.0] for invalid_value in (None, np.nan, np.inf)),
]


def _generate_cluster(rng, count, noise_scale, dimensions=20):
    centre = rng.normal(size=dimensions)
    noise = rng.normal(size=(count, dimensions)) * noise_scale
    return (centre / centre.std() + noise).astype(np.float32)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(14)
    clusters = [
        _generate_cluster(rng, 200, 0.09),
        *(_generate_cluster(rng, 6, 0.14) for _ in range(30)),
    ]
    vectors = np.vstack(
        [*clusters, _generate_cluster(rng, 100, 9), clusters[0][:1].repeat(50, 0)]
    ).tolist()
    labelled = [(vector, int(rng.random() < 0.2)) for vector in vectors]
    labelled += [(vectors[0], None)] * 2 + [([4 * value for value in vectors[0]], 0)]
    labelled += [
        ([7.0, 1.0, 0.0], 0),
        ([7.0, 0.0, 1.0], 0),
        ([7.0, -0.0, 1.0], 0),
        ([7.0, 1.0], 0),
    ]
    labelled += [(vector, 0) for vector in INVALID_EMBEDDINGS]
    ids = rng.permutation(len(labelled)).tolist()
    rows = [
        (vec_id, *fields, "node", "vector") for vec_id, fields in zip(ids, labelled)
    ]
    return [*rows, *rows[-8:], (None, *rows[0][1:])]


def _compute_expected_rows(rows, by_label):
    valid_vectors = {
        index: (label if by_label else 0, np.array(vector))
        for index, (_, vector, label, *_) in enumerate(rows)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    edges = [
        (a, b)
        for (a, (label, u)), (b, (other_label, v)) in combinations(
            valid_vectors.items(), 2
        )
        if label is not None and (label, len(u)) == (other_label, len(v))
        if u @ v / np.sqrt((u @ u) * (v @ v)) >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    assignments = enumerate(zip(ids, find_component_ids(ids, edges)))
    return [
        (vec_id, degrees[index], component_id, vec_id == component_id)
        for index, (vec_id, component_id) in assignments
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"tile_rows": 40, "block_width": 3, "label": None}],
    ids=["plain", "tiled"],
)
def test_degrees_and_groups_match_brute_force(spark, rows, settings):
    groups_df = similar_vector_groups(spark.createDataFrame(rows, SCHEMA), **settings)
    assert_same_rows(
        groups_df, _compute_expected_rows(rows, by_label="label" not in settings)
    )


@pytest.mark.parametrize("axes", [0, 3, 8])
def test_each_similar_pair_is_found_exactly_once_across_blocks_and_cells(axes):
    rng = np.random.default_rng(15)
    matrix = np.vstack(
        [_generate_cluster(rng, 4, 0.14, 64) for _ in range(400)]
    ).astype(float)
    index, actual = SubspaceIndex(0.98, 8), []
    for block, (rows, points, cells, replica_mask) in enumerate(
        index.cells(matrix, axes)
    ):
        for cell in np.unique(cells):
            members = np.flatnonzero(cells == cell)
            for a, b, pair_mask in index.candidates(points, members, members, 64):
                pair_mask &= (replica_mask[a, None] & replica_mask[b] == 0) & (
                    rows[a, None] < rows[b]
                )
                pair_mask &= pair_mask.any() and index.links(
                    matrix[rows[a]], matrix[rows[b]], block
                )
                actual += [(rows[a[i]], rows[b[j]]) for i, j in np.argwhere(pair_mask)]
    expected = list(
        zip(*np.nonzero(np.triu(cosine_similarities(matrix, matrix) >= 0.98, 1)))
    )
    assert 400 < len(expected) < 2000 and sorted(actual) == expected


def test_range_join_prunes_most_pairs():
    index = SubspaceIndex(0.98, 8)
    all_rows = np.arange(16_384)
    points = index.blocks(np.random.default_rng(0).normal(size=(len(all_rows), 64)))[0]
    num_comparisons = sum(
        pair_mask.size
        for *_, pair_mask in index.candidates(points, all_rows, all_rows, 64)
    )
    assert num_comparisons < 0.1 * len(all_rows) ** 2


def test_dense_cluster_forms_a_clique_of_similar_vectors():
    rng = np.random.default_rng(16)
    matrix = np.vstack(
        [_generate_cluster(rng, 300, 0.08), _generate_cluster(rng, 300, 9)]
    )
    vectors = pa.array(list(matrix))
    members = matrix[Cliques(vectors[::5], 0.98, crowd=8).of(vectors) == 1].astype(
        float
    )
    assert len(members) > 250 and cosine_similarities(members, members).min() >= 0.98


def test_empty_input_returns_no_rows(spark):
    assert similar_vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []
