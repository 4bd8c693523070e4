"""Binary classification of gaps as incidents, using staff reports as labels."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import clamp
from railbeat.headways.disruptions import filter_valid_reports
from railbeat.model import CLOSURE_SEC, PAIR_KEY
from railbeat.operators.histograms import histogram
from railbeat.operators.intervals import with_overlap_flag
from railbeat.sources.folders import materialize

# For training, gap lengths are grouped into log-scale bins about 5% wide.
_BINS_PER_LOG_UNIT = 20


def with_labels(features: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `is_incident`: whether the gap contains the midpoint of a report for the same pair."""
    # Gap boundaries are whole seconds, so flooring a midpoint does not change which gap contains it.
    midpoint_ts = F.floor(
        (F.col("start_ts").cast("decimal(20, 0)") + F.col("end_ts")) / 2
    ).cast("long")
    midpoints = filter_valid_reports(reports).withColumns(
        {"start_ts": midpoint_ts, "end_ts": midpoint_ts + 1}
    )
    gaps = features.withColumn("end_ts", F.col("dep_ts"))
    return with_overlap_flag(gaps, midpoints, PAIR_KEY, "is_incident").drop("end_ts")


def _incident_features() -> list[Column]:
    """Return log-scale features for relative and absolute gap length, plus a closure indicator."""
    gap = F.col("gap_sec")
    log_ratio = F.log(gap / F.coalesce("usual_sec", gap))
    return [
        log_ratio,
        clamp(log_ratio, 0.0, 1.5),
        F.log(gap),
        (gap > CLOSURE_SEC).cast("double"),
    ]


@dataclass(frozen=True)
class IncidentModel:
    """A logistic regression classifier. Without weights, it predicts a constant probability."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, labelled: DataFrame) -> IncidentModel:
        """Fit to labelled gaps. If a class is absent, only the smoothed base rate is learned.

        Gaps are pre-aggregated by their binned features, so the solver iterates over weighted
        rows whose number does not grow with the history.
        """
        binned = [
            F.rint(feature * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
            for feature in _incident_features()
        ]
        label = F.col("is_incident").cast("double").alias("label")
        counts = materialize(
            labelled.groupBy(F.array(*binned).alias("evidence"), label).count()
        )
        class_counts = dict(counts.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            return cls(
                (), log((class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1))
            )
        training_df = counts.withColumn("features", array_to_vector(F.col("evidence")))
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=25, tol=1e-4
        )
        model = estimator.fit(training_df)
        return cls(tuple(map(float, model.coefficients)), model.intercept)

    def score(self, features: DataFrame) -> DataFrame:
        """Add `score`, the predicted probability that a gap is an incident."""
        terms = (
            feature * weight
            for feature, weight in zip(_incident_features(), self.weights)
        )
        return features.withColumn(
            "score", 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        )


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts and the ROC AUC (`auc`), counting ties as half.

    Scores are grouped into bins 0.1% wide to keep the sort small; scores in the same bin are tied.
    """
    score_bin = F.rint(F.log(F.greatest("score", F.lit(1e-12))) * 1000)
    label = F.col("is_incident").cast("long")
    binned = scored.select(score_bin.alias("step"), label, (1 - label).alias("weight"))
    negatives_below = F.col("weight_up_to") - F.col("weight") / 2
    positives = F.sum("incidents")
    negatives = F.sum("weight")
    return histogram(binned, [], "step", F.sum("is_incident").alias("incidents")).agg(
        F.zeroifnull(positives).alias("incidents"),
        F.zeroifnull(negatives).alias("other_gaps"),
        F.try_divide(
            F.sum(F.col("incidents") * negatives_below), 1.0 * positives * negatives
        ).alias("auc"),
    )
