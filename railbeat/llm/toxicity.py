"""Toxicity scoring by weighted lexicon density, extended and calibrated with labelled documents."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.llm.examples import MAX_EXAMPLES, labelled_examples
from railbeat.llm.frames import (
    Fields,
    CachedBroadcast,
    map_texts,
    materialise,
    with_struct_fields,
)
from railbeat.llm.lexicon import Lexicon
from railbeat.llm.minhash import shingle_sets
from railbeat.llm.network import log_loss, sigmoid, smooth_labels

# Density is matched weight per word, smoothed by adding this pseudocount of non-toxic words.
PIVOT_WORDS = 100

_DENSITY_UNIT = 0.002
_DEFAULT_CURVE = (-5.0, 4.0)
_NEWTON_STEPS = 50

_STEM_LENGTHS = range(5, 10)
_MIN_PRECISION = 0.5
_MIN_LOG_LIKELIHOOD_RATIO = 10.0

_MATCHES_SCHEMA = "n_words BIGINT, weight DOUBLE, terms MAP<STRING, BIGINT>"
_PROFILE_SCHEMA = (
    "lowest BIGINT, highest BIGINT, explained BOOLEAN, words ARRAY<STRING>"
)


def _with_matches(docs: DataFrame, lexicon: Lexicon, text: str) -> DataFrame:
    broadcast_lexicon = CachedBroadcast(docs.sparkSession, lexicon)

    def match_batch(texts: pa.Array) -> Fields:
        return list(zip(*map(broadcast_lexicon.value.match, texts.to_pylist())))

    return with_struct_fields(docs, map_texts(text, match_batch, _MATCHES_SCHEMA))


def _log_density() -> Column:
    """Return the density on a log scale, so that a few outliers do not skew the calibration."""
    return F.log1p(F.col("weight") / (F.col("n_words") + PIVOT_WORDS) / _DENSITY_UNIT)


def _profile_texts(seed: Lexicon, texts: pa.Array) -> Fields:
    shingles = shingle_sets(texts, 5)
    hashes = shingles.values.view(np.int64)
    return (
        hashes[shingles.offsets[:-1]],
        hashes[shingles.offsets[1:] - 1],
        [seed.match(text).weight > 0 for text in texts.to_pylist()],
        [list(set(seed.folder.fold(text).split())) for text in texts.to_pylist()],
    )


def _deduplicate_examples(examples: DataFrame, seed: Lexicon) -> DataFrame:
    """Return deduplicated examples with their distinct normalized words.

    Near-duplicates, detected by an equal minimum or maximum shingle hash, would make all their words
    look toxic, so only one is kept. Toxic texts already matched by the seed lexicon are dropped too.
    """
    profile = map_texts("text", partial(_profile_texts, seed), _PROFILE_SCHEMA)
    profiles_df = materialise(
        with_struct_fields(examples, profile)
        .drop("text")
        .filter("label = 0 OR NOT explained")
    )
    min_example_id = F.min("example").alias("example")
    by_min_hash, by_max_hash = (
        profiles_df.groupBy(col).agg(min_example_id) for col in ("lowest", "highest")
    )
    unique_ids_df = by_min_hash.join(by_max_hash, "example").select("example")
    return profiles_df.join(F.broadcast(materialise(unique_ids_df)), "example")


def _learn_term_weights(
    examples: DataFrame, seed: Lexicon, max_terms: int
) -> dict[str, float]:
    """Return words and stems significantly associated with toxic texts, weighted by precision."""
    deduplicated_df = _deduplicate_examples(examples, seed)
    words_by_label = dict(
        deduplicated_df.groupBy("label").agg(F.sum(F.size("words"))).collect()
    )
    if not (words_by_label.get(0) and words_by_label.get(1)):
        return {}
    base_rate = words_by_label[1] / sum(words_by_label.values())

    word = F.col("word")
    n_toxic = F.col("toxic")
    n_total = F.col("uses")
    toxic_example_id = F.when(F.col("label") == 1, F.col("example"))
    stems = [
        F.when(F.length(word) > n, F.concat(word[1:n], F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / n_total / expected_rate), F.lit(0.0))
        for count, expected_rate in (
            (n_toxic, base_rate),
            (n_total - n_toxic, 1 - base_rate),
        )
    )
    terms_df = (
        deduplicated_df.select("label", "example", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.sum("label"),
            F.count("*"),
            F.min(toxic_example_id),
            F.max(toxic_example_id),
        )
        .toDF("word", "toxic", "uses", "first", "last")
        .withColumn("term", F.explode(F.array_compact(F.array(word, *stems))))
        .groupBy("term")
        .agg(F.sum(n_toxic), F.sum(n_total), F.min("first") != F.max("last"))
        .toDF("term", "toxic", "uses", "confirmed")
        .filter(
            F.col("confirmed") & (n_toxic / n_total > max(_MIN_PRECISION, base_rate))
        )
        .filter(log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    weights = dict(terms_df.select("term", n_toxic / (n_total + 1)).collect())
    # Stem weights are estimated from longer words only, so the bare stem defaults to zero weight.
    return {**{term[:-1]: 0.0 for term in weights if term.endswith("*")}, **weights}


def _fit_logistic_curve(
    log_densities: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by damped Newton steps, weakly regularised to the default curve."""
    if not 0 < labels.sum() < len(labels):
        return _DEFAULT_CURVE
    features = np.column_stack([np.ones(len(log_densities)), log_densities])
    targets = smooth_labels(labels)

    def compute_loss(coefs: np.ndarray) -> float:
        return (
            log_loss(features @ coefs, targets)
            + np.sum((coefs - _DEFAULT_CURVE) ** 2) / 2
        )

    coefs = np.array(_DEFAULT_CURVE)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (probs - targets) + coefs - _DEFAULT_CURVE
        step = np.linalg.solve(
            features.T * (probs - probs**2) @ features + np.eye(2), gradient
        )
        coefs = min(
            (coefs - step / 4**backtracks for backtracks in range(5)), key=compute_loss
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores toxicity with a lexicon and a logistic curve (intercept, slope) over its log density.

    Defaults to the built-in insult lexicon, which needs no labelled data.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    curve: tuple[float, float] = _DEFAULT_CURVE

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = 10_000,
        key: str = "doc_id",
        text: str = "text",
    ) -> ToxicityScorer:
        """Fit a new scorer on at most `max_examples` labelled texts, adding up to `max_terms` terms.

        Null labels and blank texts are ignored, and duplicates count once. If either class is
        missing, no terms are added and the default curve is used.
        """
        examples = labelled_examples(docs, labels, label, max_examples, key, text)
        lexicon = self.lexicon.extended(
            _learn_term_weights(examples, self.lexicon, max_terms)
        )
        matches_df = _with_matches(examples, lexicon, "text")
        table = matches_df.select(
            "example", "label", _log_density().alias("level")
        ).toArrow()
        log_densities, targets = (
            table.sort_by("example")[name].to_numpy() for name in ("level", "label")
        )
        return ToxicityScorer(lexicon, _fit_logistic_curve(log_densities, targets))

    def score(
        self, docs: DataFrame, threshold: float = 0.7, text: str = "text"
    ) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if `score` >= `threshold`, otherwise 0).

        Also adds columns that explain the score: the matched `terms` with their counts, their total
        `weight`, and `n_words`. Does not shuffle. Null and empty texts have zero words and the
        minimum score. Duplicate rows are each scored, and long texts are not truncated. Empty input
        produces empty output, and output columns overwrite existing columns of the same name.
        """
        intercept, slope = self.curve
        return (
            _with_matches(docs, self.lexicon, text)
            .withColumn("score", 1 / (1 + F.exp(-intercept - slope * _log_density())))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        )
