"""Adaptive alert limits by pair, hour and day type (weekday or weekend)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.model import PAIR_KEY
from railbeat.operators.histograms import histogram, percentile
from railbeat.parameters import GAP_FACTOR
from railbeat.sources.folders import materialize

# Each hierarchy level adds the next of these columns to its parent's grouping keys.
_HIERARCHY_KEYS = ("start_hour", *reversed(PAIR_KEY), "weekend")

# Prior strength: with this many gaps, a group's quantile and its parent's estimate weigh the same.
_PRIOR_GAPS = 20

# Fallback for the usual gap of a pair with no history.
_DEFAULT_USUAL_SEC = 600

# Gap ratios are grouped into log-scale bins about 1% wide.
_BINS_PER_LOG_UNIT = 100


def _usual_gap_or_default() -> Column:
    return F.coalesce("usual_sec", F.lit(_DEFAULT_USUAL_SEC))


@dataclass(frozen=True)
class GapLimits:
    """Hierarchical quantiles of a gap's ratio to the usual gap, from network level to pair level.

    Each group's quantile is shrunk towards its parent's estimate according to its sample size, so
    unseen pairs and hours with sparse data still get a reliable limit.
    """

    quantiles: DataFrame

    @classmethod
    def fit(cls, features: DataFrame, percent: int = 95) -> GapLimits:
        """Compute the quantile of every group at every hierarchy level."""
        ratio_bin = F.ceil(
            F.log(F.col("gap_sec") / _usual_gap_or_default()) * _BINS_PER_LOG_UNIT
        )
        level = (len(_HIERARCHY_KEYS) - F.bit_count(F.grouping_id())).alias("level")
        grouping_sets = [
            ["step", *_HIERARCHY_KEYS[:depth]]
            for depth in range(len(_HIERARCHY_KEYS) + 1)
        ]
        counts = (
            features.withColumn("step", ratio_bin)
            .groupingSets(grouping_sets, "step", *_HIERARCHY_KEYS)
            .agg(level, F.count("*").alias("weight"))
        )
        group_keys = ["level", *_HIERARCHY_KEYS]
        quantile = (percentile("step", percent) / _BINS_PER_LOG_UNIT).alias(
            "log_multiple"
        )
        grouped = histogram(counts, group_keys, "step").groupBy(group_keys)
        return cls(
            materialize(grouped.agg(quantile, F.sum("weight").alias("evidence")))
        )

    def apply(self, features: DataFrame) -> DataFrame:
        """Add `limit_sec` and `exceeded`. An empty model falls back to the fixed gap factor."""
        network_row = self.quantiles.filter(F.col("level") == 0).first()
        prior = (
            F.lit(network_row.log_multiple)
            if network_row
            else F.log(F.lit(GAP_FACTOR.default))
        )
        df = features.withColumn("estimate", prior)
        group_weight = F.col("evidence") / (F.col("evidence") + _PRIOR_GAPS)
        adjustment = F.zeroifnull(
            group_weight * (F.col("log_multiple") - F.col("estimate"))
        )
        for level in range(1, len(_HIERARCHY_KEYS) + 1):
            join_keys = list(_HIERARCHY_KEYS[:level])
            level_quantiles = self.quantiles.filter(F.col("level") == level)
            df = df.join(
                level_quantiles.select(*join_keys, "log_multiple", "evidence"),
                join_keys,
                "left",
            )
            df = df.select(
                *features.columns, (F.col("estimate") + adjustment).alias("estimate")
            )
        limit = F.exp("estimate") * _usual_gap_or_default()
        output_cols = {"limit_sec": limit, "exceeded": F.col("gap_sec") > limit}
        return df.withColumns(output_cols).drop("estimate")


def limit_quality(predictions: DataFrame, percent: int = 95) -> DataFrame:
    """Return one row with the limit exceedance rate and the mean quantile (pinball) loss."""
    residual = F.col("gap_sec") - F.col("limit_sec")
    quantile = percent / 100
    return predictions.agg(
        F.count("*").alias("gaps"),
        F.avg(F.col("exceeded").cast("int")).alias("exceeded_share"),
        F.avg(F.greatest(quantile * residual, (quantile - 1) * residual)).alias(
            "mean_loss"
        ),
    )
