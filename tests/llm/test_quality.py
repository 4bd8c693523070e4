"""Tests for the quality classifier, evaluated on held-out documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from railbeat.llm.examples import labelled_examples
from railbeat.llm.network import MLPClassifier
from railbeat.llm.quality import QualityClassifier
from railbeat.llm.random_indexing import DIMENSIONS, WordSpace
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[::5] for _ in range(5)),
)


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def corpus():
    rng = Random(6)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(600)]
    return [
        text if n % 4 else TEXT_CORRUPTIONS[n % 3](text.split())
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (9000, 1),
        (9004, None),
        (None, 0),
    ]
    docs_df = make_documents_df(spark, [*enumerate(corpus), *make_edge_case_rows()])
    return QualityClassifier.fit(docs_df, _make_labels_df(spark, labels))


def test_classifies_held_out_documents(spark, classifier, corpus):
    scored_rows = classifier.score(
        make_documents_df(spark, list(enumerate(corpus))[300:])
    ).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 4 > 0) for row in scored_rows]) > 0.99
    )
    assert (
        np.mean([(row.score - (row.doc_id % 4 > 0)) ** 2 for row in scored_rows]) < 0.01
    )


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    rows = make_edge_case_rows()
    unbatched_scores = [
        float(classifier.probabilities(pa.array([text or ""]))[0]) for _, text in rows
    ]
    assert all(0 <= score <= 1 for score in unbatched_scores)
    assert_same_rows(
        classifier.score(make_documents_df(spark, rows)).select(
            "doc_id", "score", "predicted", "label"
        ),
        [
            (doc_id, score, int(score >= 0.7), "label")
            for (doc_id, _), score in zip(rows, unbatched_scores)
        ],
    )


def test_corrupted_suffix_lowers_score_of_long_text(classifier):
    clean_text = generate_text(Random(7), 20_000)
    corrupted_suffix = TEXT_CORRUPTIONS[0](clean_text.split() * 4)
    clean_score, corrupted_score = classifier.probabilities(
        pa.array([clean_text, clean_text + corrupted_suffix])
    )
    assert corrupted_score < 0.7 < clean_score


def test_words_in_same_context_have_similar_context_vectors(spark):
    lines = [
        "we feed the cat every day",
        "we feed the dog every day",
        "a blue van drove past us",
    ]
    word_space = WordSpace.learn(
        spark.createDataFrame([(line,) for line in lines * 50]), 100
    )
    context_vectors = word_space.pool(pa.array(["cat", "dog", "van"]))[
        :, DIMENSIONS : 2 * DIMENSIONS
    ]
    _, cat_dog_corr, cat_van_corr = np.corrcoef(context_vectors)[0]
    assert cat_dog_corr > 0.99 and cat_van_corr < 0.3


def test_mlp_learns_nonlinear_boundary_and_is_calibrated_by_temperature_scaling():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4200, 12)) * ([1, 1] + [0.3] * 10)
    labels = ((features[:, 0] * features[:, 1] > 0) ^ (rng.random(4200) < 0.1)).astype(
        int
    )
    uncalibrated_model = MLPClassifier.fit(features[:200], labels[:200], hidden=32)
    calibrated_model = uncalibrated_model.calibrated(
        features[200:2200], labels[200:2200]
    )
    probabilities = calibrated_model.probabilities(features[2200:])
    test_labels = labels[2200:]
    accuracy = np.mean((probabilities > 0.5) == test_labels)
    assert calibrated_model.temperature > 1.5 and accuracy > 0.65
    assert np.maximum(probabilities, 1 - probabilities).mean() == pytest.approx(
        accuracy, abs=0.03
    )


def test_labelled_examples_are_capped_and_deduplicated(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, " "), (5, None), (6, "c")]
    )
    labels_df = _make_labels_df(
        spark, [(1, 0), (2, 1), (3, 0), (3, 0), (4, 1), (5, 1), (6, None), (7, 1)]
    )
    examples_df = labelled_examples(
        docs_df, labels_df, "quality", 100, "doc_id", "text"
    )
    assert_same_rows(examples_df.select("text", "label"), [("a", 1), ("b", 0)])
    assert (
        labelled_examples(docs_df, labels_df, "quality", 1, "doc_id", "text").count()
        <= 1
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "one text"), (2, "another")])
    classifier = QualityClassifier.fit(docs_df, _make_labels_df(spark, labels))
    assert not classifier.informed
    assert_same_rows(classifier.score(docs_df).select("score"), [(score,)] * 2)
    assert classifier.score(make_documents_df(spark, [])).collect() == []
