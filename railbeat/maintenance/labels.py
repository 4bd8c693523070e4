"""Correct the station labels of stored departures.

A poller tags every message with its configured station label. A wrong label assigns departures to
another station's series, which shortens that station's headways and leaves gaps at the correct one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.sources.folders import materialize


def infer_stop_stations(departures: DataFrame) -> DataFrame:
    """Map each stop to its most frequent payload station (`owner`), breaking ties by lowest URI."""
    return (
        departures.select("stop_uri", "payload_uri")
        .dropna()
        .groupBy("stop_uri", "payload_uri")
        .count()
        .groupBy("stop_uri")
        .agg(
            F.min_by("payload_uri", F.struct(-F.col("count"), "payload_uri")).alias(
                "owner"
            )
        )
    )


def _with_correct_uri(departures: DataFrame) -> DataFrame:
    """Add `correct_uri` from `payload_uri`, falling back to the station inferred from the stop."""
    missing_uri = F.col("payload_uri").isNull()
    # Materialize the lookup so that adaptive query execution can split skewed stops in the join.
    stop_stations = materialize(infer_stop_stations(departures))
    return (
        departures.filter(~missing_uri)
        .withColumn("owner", F.col("payload_uri"))
        .unionByName(
            departures.filter(missing_uri).join(stop_stations, "stop_uri", "left")
        )
        .withColumnRenamed("owner", "correct_uri")
    )


def correct_station_labels(departures: DataFrame) -> DataFrame:
    """Correct `station_uri`, keeping the existing label when the station cannot be determined."""
    station = F.coalesce("correct_uri", "station_uri")
    return (
        _with_correct_uri(departures)
        .withColumn("station_uri", station)
        .drop("correct_uri")
    )


def label_corrections(departures: DataFrame) -> DataFrame:
    """Return the mislabelled rows with their `correct_uri` and `fault` type."""
    label = F.col("station_uri")
    correct_uri = F.col("correct_uri")
    fault = (
        F.when(label.isNull(), "missing")
        .when(F.lower(F.trim(label)) == F.lower(correct_uri), "misspelled")
        .otherwise("other_station")
    )
    mislabelled = _with_correct_uri(departures).filter(
        correct_uri.isNotNull() & ~label.eqNullSafe(correct_uri)
    )
    return mislabelled.select("row_id", label, correct_uri, fault.alias("fault"))
