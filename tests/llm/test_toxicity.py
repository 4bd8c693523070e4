"""The toxicity lexicon. The insults and their disguised spellings are made up for the tests."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from railbeat.llm.lexicon import Lexicon
from railbeat.llm.toxicity import ToxicityScorer
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

SLURS = ["grobnak", "grobnaks", "grobnakish", "grobnakery", "zilth", "vump"]

EXPECTED_MATCHES = {
    "you IDIOT!!": {"idiot*": 1},
    "1d10t, 1oser": {"idiot*": 1, "loser": 1},
    "ѕtuріd ｍｏｒｏｎ 𝐬𝐜𝐮𝐦": {"stupid": 1, "moron*": 1, "scum": 1},
    "stú​pïd": {"stupid": 1},
    "$tupid! worthle$$ tr@sh id!ot": {
        "stupid": 1,
        "worthless": 1,
        "trash": 1,
        "idiot*": 1,
    },
    "@loser loser$$$": {"loser": 2},
    "shut\n  up, shut up": {"shut up": 2},
    "Scunthorpe closer scumble undisgusting": {},
    "an idiot-proof trash can, and pond scum": {},
    "trash can trash": {"trash": 1},
    "fuck you": {"fuck you": 1},
    "": {},
}


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.mark.parametrize("text", EXPECTED_MATCHES)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text):
    assert Lexicon().match(text).terms == EXPECTED_MATCHES[text]


def test_automaton_matches_brute_force_scan():
    rng = Random(11)
    weights = {"a": 1.0, "a b": 2.0, "b c a": 4.0, "c c": 8.0}
    lexicon = Lexicon(weights, ["d a"])
    phrases = sorted([*weights, "d a"], key=len, reverse=True)
    for _ in range(300):
        words = rng.choices("abcd", k=rng.randrange(30))
        counts, pos = Counter(), 0
        while pos < len(words):
            matched = next(
                (
                    phrase
                    for phrase in phrases
                    if " ".join(words[pos:]).startswith(phrase)
                ),
                "-",
            )
            counts[matched] += matched in weights
            pos += len(matched.split())
        total_weight = sum(weights[term] * count for term, count in (+counts).items())
        assert lexicon.match(" ".join(words)) == (len(words), total_weight, +counts)


def test_unfitted_scorer_normalises_scores_by_length(spark):
    benign_text = generate_text(Random(12), 5000)
    texts = [
        "you idiot",
        f"you idiot {benign_text}",
        benign_text + " stupid moron" * 50,
    ]
    scored = (
        ToxicityScorer()
        .score(make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]))
        .collect()
    )
    assert [row.predicted for row in scored] == [1, 0, 1] + [0] * len(
        make_edge_case_rows()
    )
    (baseline_score,) = {row.score for row in scored[3:]}
    assert 0 < baseline_score < scored[1].score and scored[0].terms == {"idiot*": 1}


def test_fit_learns_new_slurs_without_overfitting_to_near_duplicates(spark):
    rng = Random(13)

    def make_text(is_toxic):
        words = generate_text(rng, rng.randint(40, 200)).split()
        words += rng.choices(SLURS, k=is_toxic * (2 + len(words) // 50))
        return " ".join(rng.sample(words, len(words)))

    rows = [(n, make_text(n % 8 == 0)) for n in range(600)]
    rows += [(1000 + n, f"innocent bystander {rows[0][1]} {n}") for n in range(100)]
    labels = [(n, int(n % 8 == 0 or n >= 1000)) for n, _ in rows if not 300 <= n < 600]
    docs_df = make_documents_df(spark, [*rows, *make_edge_case_rows()])
    scorer = ToxicityScorer().fit(
        docs_df, _make_labels_df(spark, [*labels, (9000, 1), (9004, None)])
    )

    holdout_rows = scorer.score(docs_df).filter("doc_id BETWEEN 300 AND 599").collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 8 == 0) for row in holdout_rows]) > 0.99
    )
    assert scorer.lexicon.match("gr0bnakhood").weight > 0.9
    assert scorer.lexicon.match("innocent bystander").weight == 0


def test_fit_on_empty_input_keeps_defaults(spark):
    scorer = ToxicityScorer().fit(
        make_documents_df(spark, []), _make_labels_df(spark, [])
    )
    assert (scorer.lexicon.weights, scorer.curve) == (
        Lexicon().weights,
        ToxicityScorer().curve,
    )
    assert scorer.score(make_documents_df(spark, [])).collect() == []
