"""Autoregressive forecasting of a pair's next gap from its recent gaps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.model import ROLLING_WINDOW_SIZE

# Clip gaps at this multiple of the usual gap so overnight closures and holds do not skew the fit.
_MAX_GAP_RATIO = 1.5


def _gap_ratio(gap: Column) -> Column:
    return F.least(
        F.coalesce(gap / F.col("usual_sec"), F.lit(1.0)), F.lit(_MAX_GAP_RATIO)
    )


def _lag_features() -> list[Column]:
    """Return the lagged gaps as clipped ratios to the usual gap, most recent first."""
    return [_gap_ratio(F.get("earlier", lag)) for lag in range(ROLLING_WINDOW_SIZE)]


@dataclass(frozen=True)
class Forecaster:
    """An autoregressive model shared by all pairs. Without weights, it predicts the rolling mean.

    It outperforms that baseline mainly by learning that trains in opposite directions alternate,
    so a gap correlates with the one at lag 2.
    """

    weights: tuple[float, ...] = ()
    intercept: float = 0.0

    @classmethod
    def fit(cls, features: DataFrame) -> Forecaster:
        """Fit a ridge regression, unless no gaps have a history or the label is constant."""
        training_df = features.filter(F.col("usual_sec").isNotNull()).select(
            array_to_vector(F.array(*_lag_features())).alias("features"),
            _gap_ratio(F.col("gap_sec")).alias("label"),
        )
        min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return cls()
        model = LinearRegression(solver="normal", regParam=1e-4).fit(training_df)
        return cls(tuple(map(float, model.coefficients)), model.intercept)

    def predict(self, features: DataFrame) -> DataFrame:
        """Return the gaps that have a history, with `predicted_sec` added."""
        terms = (
            feature * weight for feature, weight in zip(_lag_features(), self.weights)
        )
        ratio = F.greatest(sum(terms, F.lit(self.intercept)), F.lit(0.0))
        predicted = ratio * F.col("usual_sec") if self.weights else F.col("rolling_sec")
        return features.filter(F.col("usual_sec").isNotNull()).withColumn(
            "predicted_sec", predicted
        )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the model and the rolling-mean baseline."""
    gap = F.col("gap_sec")
    return predictions.agg(
        F.count("*").alias("gaps"),
        F.avg(F.abs(gap - F.col("predicted_sec"))).alias("model_error_sec"),
        F.avg(F.abs(gap - F.col("rolling_sec"))).alias("rolling_error_sec"),
    )
