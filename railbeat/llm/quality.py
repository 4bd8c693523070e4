"""Text quality classification with a small calibrated MLP over pooled random-indexing vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.llm.examples import MAX_EXAMPLES, labelled_examples
from railbeat.llm.frames import Fields, CachedBroadcast, map_texts, with_struct_fields
from railbeat.llm.network import MLPClassifier
from railbeat.llm.random_indexing import POOLED_PARTS, WordSpace

_CALIBRATION_ONE_IN = 5


def _embed_examples(
    examples: DataFrame, space: WordSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return embeddings and labels, sorted by label and then in a deterministic random order."""
    broadcast_space = CachedBroadcast(examples.sparkSession, space)

    def embed_batch(texts: pa.Array) -> Fields:
        return [list(broadcast_space.value.pool(texts).astype(np.float32))]

    vector = map_texts("text", embed_batch, "vector ARRAY<FLOAT>").vector.alias(
        "vector"
    )
    table = examples.select("label", "example", vector).toArrow()
    table = table.sort_by([("label", "ascending"), ("example", "ascending")])
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, sum(POOLED_PARTS))
    return vectors, table["label"].to_numpy()


def _compute_scale_factors(vectors: np.ndarray) -> np.ndarray:
    """Return scale factors that equalise the total variance of each feature group."""
    if not len(vectors):
        return np.ones(vectors.shape[1])
    group_variances = np.split(vectors.var(axis=0), np.cumsum(POOLED_PARTS)[:-1])
    return np.repeat(
        [1 / np.sqrt(var.sum() + 0.01) for var in group_variances], POOLED_PARTS
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores quality from text alone. `informed` is true if the examples included both classes."""

    space: WordSpace
    scales: np.ndarray
    network: MLPClassifier
    informed: bool

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        max_words: int = 8192,
        hidden: int = 32,
        key: str = "doc_id",
        text: str = "text",
    ) -> QualityClassifier:
        """Train the word vectors and the network on at most `max_examples` labelled documents.

        Texts are processed on the executors. The driver collects only one vector per example and
        one per word, up to `max_words`. Every fifth example of each class is held out for
        temperature scaling.

        Null labels and blank texts are ignored, and duplicates count once. If either class is
        missing, every text gets the smoothed proportion of label 1, or 0.5 with no examples.
        """
        examples = labelled_examples(docs, labels, label, max_examples, key, text)
        space = WordSpace.learn(examples.select("text"), max_words)
        vectors, targets = _embed_examples(examples, space)
        scales = _compute_scale_factors(vectors)
        rank_in_class = np.arange(len(targets)) - np.searchsorted(targets, targets)
        is_holdout = (rank_in_class + 1) % _CALIBRATION_ONE_IN == 0
        network = MLPClassifier.fit(
            vectors[~is_holdout] * scales, targets[~is_holdout], hidden
        )
        network = network.calibrated(vectors[is_holdout] * scales, targets[is_holdout])
        return cls(space, scales, network, informed=len(np.unique(targets)) == 2)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text."""
        return self.network.probabilities(self.space.pool(texts) * self.scales)

    def score(
        self, docs: DataFrame, threshold: float = 0.7, text: str = "text"
    ) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if `score` >= `threshold`, otherwise 0).

        Does not shuffle. Null, empty and blank texts get the score of the zero vector. Duplicate
        rows are each scored, and long texts are not truncated. Empty input produces empty output,
        and output columns overwrite existing columns of the same name.
        """
        broadcast_model = CachedBroadcast(docs.sparkSession, self)
        score = map_texts(
            text,
            lambda texts: [broadcast_model.value.probabilities(texts)],
            "score DOUBLE",
        )
        predicted = (F.col("score") >= threshold).cast("int")
        return with_struct_fields(docs, score).withColumn("predicted", predicted)
