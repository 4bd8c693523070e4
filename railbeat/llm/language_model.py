"""Score documents with a deleted-interpolation n-gram model (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood
estimates of every order. An estimate's reliability depends on the frequency of its context, so
weights are fitted per bucket. A bucket is defined by the length of the longest observed context
and the binary order of magnitude of its count.

A held-out (deleted) split of the training documents is excluded from the counts while
expectation-maximisation fits the weights that maximise its likelihood. It is then added back.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.llm.frames import to_valid_utf8
from railbeat.llm.ngram_counts import (
    BLOCK_TOKENS,
    DELETED,
    KEPT,
    UNCOUNTED,
    CountedBlock,
    NgramCounts,
    lag_within_document,
)

MAX_ORDER = 5
MAGNITUDES = 64

_BASE_PSEUDOCOUNT = 0.1
_LEVELS = 16
_MAX_STEPS = 1000
_TOLERANCE = 1e-9
_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE"


def _estimate_token_probabilities(
    block: CountedBlock, vocabulary_size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform model and each order."""
    n_tokens = len(block.tokens.values)
    buckets = np.zeros(n_tokens, np.int32)
    estimates = [np.broadcast_to(1 / (vocabulary_size + 1), n_tokens)]
    context_counts = np.full(n_tokens, float(block.corpus.tokens))
    for order, counts in enumerate(block.counts, 1):
        buckets = np.where(
            context_counts > 0,
            order * MAGNITUDES + np.frexp(context_counts)[1],
            buckets,
        )
        estimates.append(counts / np.maximum(context_counts, 1))
        # Every n-gram except a document's last has a next token, so its count is the context count.
        context_counts = lag_within_document(
            block.tokens, counts, block.corpus.documents
        )
    return buckets, estimates


def _held_out_counts(vocabulary_size: int, block: CountedBlock) -> pa.Table:
    """Aggregate tokens into cells by bucket and normalised estimates, quantised to powers of two.

    The weights depend only on the ratios between estimates. Each cell stores their sums so its mean
    can represent all its tokens, and the cells per bucket are bounded regardless of corpus size.
    """
    buckets, estimates = _estimate_token_probabilities(block, vocabulary_size)
    total = sum(estimates)
    cells = buckets.astype(np.int64)
    for estimate in estimates:
        level = np.clip(-np.frexp(estimate / total)[1], 0, _LEVELS - 2)
        cells = cells * _LEVELS + np.where(estimate > 0, level, _LEVELS - 1)
    cells, first_indices, cell_indices = np.unique(
        cells, return_index=True, return_inverse=True
    )
    shares = {
        f"share_{n}": np.bincount(cell_indices, p / total)
        for n, p in enumerate(estimates)
    }
    cell_counts = {
        "bucket": buckets[first_indices],
        "cell": cells,
        "tokens": np.bincount(cell_indices),
    }
    return pa.table({**cell_counts, **shares})


def _uniform_weights(order: int) -> np.ndarray:
    """Return equal weights for each bucket over the estimates whose contexts were observed."""
    observed = np.repeat(np.tri(order + 1), MAGNITUDES, axis=0)
    return observed / observed.sum(axis=1, keepdims=True)


def _fit_bucket_weights(cells: pa.Table) -> pa.Table:
    """Fit one bucket's weights with EM. A pseudocount of one, split evenly, keeps them positive."""
    bucket = cells["bucket"][:1]
    token_counts = cells["tokens"].to_numpy()
    share_sums = cells.drop_columns(["bucket", "cell", "tokens"])
    estimates = np.column_stack(share_sums.columns) / token_counts[:, None]
    weights = prior = _uniform_weights(share_sums.num_columns - 1)[bucket[0].as_py()]
    for _ in range(_MAX_STEPS):
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + prior
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return pa.table({"bucket": bucket, "weights": [weights]})


def _fit_mixture_weights(counts: NgramCounts) -> np.ndarray:
    share_cols = [f"share_{n}" for n in range(counts.order + 1)]
    schema = "bucket INT, cell BIGINT, tokens BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in share_cols
    )
    fitted = (
        counts.map_deleted(partial(_held_out_counts, counts.vocabulary_size), schema)
        .groupBy("bucket", "cell")
        .agg(*[F.sum(name).alias(name) for name in ("tokens", *share_cols)])
        .groupBy("bucket")
        .applyInArrow(_fit_bucket_weights, "bucket INT, weights ARRAY<DOUBLE>")
    )
    weights = _uniform_weights(counts.order)
    for bucket, bucket_weights in fitted.collect():
        weights[bucket] = bucket_weights
    return weights


def _score_block(
    vocabulary_size: int, weights: np.ndarray, block: CountedBlock
) -> pa.Table:
    buckets, estimates = _estimate_token_probabilities(block, vocabulary_size)
    interpolated = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    unigram_counts = block.counts[0]
    tokens = block.tokens
    smoothed_total = block.corpus.tokens + _BASE_PSEUDOCOUNT * (vocabulary_size + 1)
    return pa.table(
        {
            "id": block.ids,
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums(unigram_counts > 0),
            "train_tokens": np.full(len(tokens), block.corpus.tokens),
            "base_score": tokens.sums(
                np.log10((unigram_counts + _BASE_PSEUDOCOUNT) / smoothed_total)
            ),
            "score": tokens.sums(np.log10(interpolated)),
        }
    )


class InterpolatedModel:
    """An n-gram model that trains on documents where `training` is true and scores all documents.

    One in `deleted_one_in` training documents, selected by key hash, is held out to fit the weights.
    N-grams are not pruned. `weights[order * MAGNITUDES + count.bit_length()]` holds the fitted
    weights, uniform model first, where `order` is the highest with a non-zero context `count`.

    Null or empty text yields only the end token, and a null `training` is treated as false. Every
    row is counted and scored, including duplicates and rows with null keys. With no training
    documents every token is unknown, so all scores are 0. Empty input returns no rows, long texts
    are not truncated, and no other columns are read.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: Column,
        order: int = 3,
        deleted_one_in: int = 10,
        key: str = "doc_id",
        text: str = "text",
        block_tokens: int = BLOCK_TOKENS,
    ) -> None:
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 1 and {MAX_ORDER}")
        held_out = F.pmod(F.xxhash64(key), F.lit(deleted_one_in)) == 0
        role = (
            F.when(training & held_out, DELETED)
            .when(training, KEPT)
            .otherwise(UNCOUNTED)
        )
        corpus = docs.select(key, role, to_valid_utf8(text)).toDF("id", "role", "text")
        self._key = key
        self._counts = NgramCounts(corpus, order, block_tokens)
        self.weights = _fit_mixture_weights(self._counts)

    def scores(self) -> DataFrame:
        """Return one row per document with its key and scores.

        `score` is the log10 probability of the whole text, and `perplexity` is normalised per token.
        `base_score` is a baseline from a unigram model with add-0.1 smoothing. `n_known` counts how
        many of the document's `n_tokens` occur in the training data, whose size is `train_tokens`.
        """
        counts = self._counts
        score_func = partial(_score_block, counts.vocabulary_size, self.weights)
        return (
            counts.map_all(score_func, f"id {counts.id_type}, {_SCORES_SCHEMA}")
            .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
            .withColumnRenamed("id", self._key)
        )
