"""Tests for the deleted-interpolation language model against an in-memory reference model."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railbeat.llm.language_model import MAGNITUDES, InterpolatedModel
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)

TRAINING_FILTER = "doc_id % 5 != 0"


class ReferenceTrigramModel:
    """In-memory 1- to 3-gram counts, with start and end markers that cannot collide with words."""

    def __init__(self, texts):
        self.counts = Counter(
            ngram for text in texts for ngrams in self.grams(text) for ngram in ngrams
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def grams(text):
        tokens = [" start", " start", *words_of(text), " end"]
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(3)]
            for i in range(2, len(tokens))
        ]

    def estimates(self, ngrams):
        context_counts = [self.contexts[ngram[:-1]] for ngram in ngrams]
        order = np.count_nonzero(context_counts)
        probabilities = [
            self.counts[ngram] / max(count, 1)
            for ngram, count in zip(ngrams, context_counts)
        ]
        bucket = order * MAGNITUDES + context_counts[order - 1].bit_length()
        return bucket, np.array([1 / (len(self.vocabulary) + 1), *probabilities])

    def probability(self, ngrams, weights):
        bucket, estimates = self.estimates(ngrams)
        return weights[bucket] @ estimates


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    phrases = [generate_text(rng, rng.randint(1, 5)) for _ in range(400)]
    texts = [
        " ".join([*rng.choices(phrases, k=15), generate_text(rng, 8)])
        for _ in range(400)
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def model(spark, rows):
    return InterpolatedModel(
        make_documents_df(spark, rows).repartition(5),
        F.expr(TRAINING_FILTER),
        block_tokens=999,
    )


@pytest.fixture(scope="module")
def plain(rows):
    return ReferenceTrigramModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 5
    )


def test_scores_match_reference_model(model, plain, rows):
    total_tokens = plain.contexts[()]
    smoothed_total = total_tokens + 0.1 * (len(plain.vocabulary) + 1)
    expected = []
    for doc_id, text in rows:
        ngrams_per_token = plain.grams(text)
        counts = [plain.counts[ngrams[0]] for ngrams in ngrams_per_token]
        base_score = sum(log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(
            log10(plain.probability(ngrams, model.weights))
            for ngrams in ngrams_per_token
        )
        expected.append(
            (
                doc_id,
                len(ngrams_per_token),
                sum(map(bool, counts)),
                total_tokens,
                base_score,
                score,
            )
        )
    assert_same_rows(model.scores().drop("perplexity"), expected)


def test_probabilities_sum_to_one_for_any_context(model, plain, rows):
    seen_words = words_of(rows[1][1])
    for a, b in [
        (" start", " start"),
        seen_words[:2],
        ("unseen", seen_words[0]),
        (seen_words[0], "unseen"),
    ]:
        outcomes = [[(c,), (b, c), (a, b, c)] for c in [*plain.vocabulary, "unseen"]]
        assert sum(
            plain.probability(ngrams, model.weights) for ngrams in outcomes
        ) == pytest.approx(1)


def test_weights_fit_held_out_fold_about_as_well_as_per_token_em(spark, model, rows):
    training_rows = (
        make_documents_df(spark, rows)
        .filter(TRAINING_FILTER)
        .select("text", F.xxhash64("doc_id") % 10)
        .collect()
    )
    reference = ReferenceTrigramModel(text for text, fold in training_rows if fold)
    estimates_by_bucket = defaultdict(list)
    for ngrams in (
        token_ngrams
        for text, fold in training_rows
        if not fold
        for token_ngrams in reference.grams(text)
    ):
        bucket, estimates = reference.estimates(ngrams)
        estimates_by_bucket[bucket].append(estimates)

    model_loglik = optimal_loglik = uniform_loglik = 0
    for bucket, estimates in estimates_by_bucket.items():
        estimates = np.array(estimates)
        weights = np.full(4, 0.25)
        uniform_loglik += np.log(estimates @ weights).sum()
        for _ in range(500):
            weights = (weights * estimates / (estimates @ weights)[:, None]).mean(
                axis=0
            )
        optimal_loglik += np.log(estimates @ weights).sum()
        model_loglik += np.log(estimates @ model.weights[bucket]).sum()
    assert model_loglik - uniform_loglik > 0.98 * (optimal_loglik - uniform_loglik) > 0


def test_outperforms_unigram_baseline_on_held_out_documents(model):
    held_out_df = model.scores().filter(f"NOT ({TRAINING_FILTER}) AND n_tokens > 1")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.8 * base_score


@pytest.mark.parametrize("rows", [[], [(1, "never trained on"), (2, None)]])
def test_scores_are_zero_without_training_documents(spark, rows):
    scores_df = InterpolatedModel(
        make_documents_df(spark, rows), F.lit(False), order=2
    ).scores()
    expected = [(doc_id, 0.0, 0.0) for doc_id, _ in rows]
    assert_same_rows(scores_df.select("doc_id", "score", "base_score"), expected)
