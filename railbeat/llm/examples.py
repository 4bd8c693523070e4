"""Labelled training examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.llm.frames import materialise, to_valid_utf8

MAX_EXAMPLES = 20_000


def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_examples` distinct texts as `example` (text hash), `text` and `label` (0/1).

    Rows are sampled by key hash, so the result does not depend on partitioning or row order. Null
    labels, null keys and blank texts are dropped. Texts with multiple labels are deduplicated by
    majority vote, with ties resolved to 1.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).cast("int").isin(0, 1))
        .groupBy(F.col(key_col).alias("id"))
        .agg(F.avg(F.col(label_col).cast("int")).alias("label"))
        .join(docs.select(F.col(key_col).alias("id")), "id", "semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    positive_votes, negative_votes = (
        F.size(F.collect_set(F.when(F.round("label") == vote, F.col("id"))))
        for vote in (1, 0)
    )
    return materialise(
        docs.select(F.col(key_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .withColumn("text", to_valid_utf8("text"))
        .groupBy(F.xxhash64("text").alias("example"))
        .agg(
            F.first("text").alias("text"),
            (positive_votes >= negative_votes).cast("int").alias("label"),
        )
        .filter(F.col("text").rlike(r"\S"))
    )
