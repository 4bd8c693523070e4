"""Rolling headway metrics: trailing mean and standard deviation, z-score and anomaly flag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railbeat.functions.exact import exceeds_threshold
from railbeat.functions.samples import Sample
from railbeat.headways.gaps import lagged_gaps
from railbeat.model import ANOMALY_Z, ROLLING_WINDOW_SIZE, PAIR_KEY
from railbeat.operators.columns import computed_once
from railbeat.operators.series import scan_series, with_preceding_values

MEASURES = ("headway_mins", "roll_mean", "roll_std", "z", "anomaly")


def hundredths(seconds: Column) -> Column:
    """Convert seconds to hundredths of a minute (headway precision) as an integer-valued double."""
    return F.rint(seconds * 5.0 / 3)


@dataclass(frozen=True)
class RollingConfig:
    """Partition keys, window size and anomaly z-score threshold for rolling headway metrics."""

    by: Sequence[str] = PAIR_KEY
    history: int = ROLLING_WINDOW_SIZE
    z_limit: float = ANOMALY_Z

    @property
    def depth(self) -> int:
        """The number of preceding rows needed to compute a row's metrics."""
        return self.history + 1

    def series(self, tiebreaker_col: str) -> WindowSpec:
        """Return an ordered window over a full series, which must fit in a single task."""
        return Window.partitionBy(*self.by).orderBy("dep_ts", tiebreaker_col)

    def add_measures(self, rows: DataFrame, series: WindowSpec) -> DataFrame:
        """Add `headway_sec` and the rolling metrics over the ordered window `series`."""
        headway_sec = F.try_subtract("dep_ts", F.lag("dep_ts").over(series))
        sample = Sample.of_frame("_headway", series.rowsBetween(-self.history, -1))
        return self._scored(
            rows.withColumn("headway_sec", headway_sec)
            .withColumn("_headway", hundredths(F.col("headway_sec")))
            .withColumn("_earlier", sample.packed())
        )

    def measure_times(self, rows: DataFrame) -> DataFrame:
        """Deduplicate times and add `headway_sec` and rolling metrics, for series of any length."""
        headway_sec = F.try_subtract("dep_ts", F.get("earlier", 0))
        headways = [hundredths(gap) for gap in lagged_gaps(self.history)]
        headway_cols = {
            "headway_sec": headway_sec,
            "_headway": hundredths(headway_sec),
            "_latest": headways[0],
        }
        offsets = {
            f"_offset_{lag}": F.coalesce(headway - F.col("_latest"), F.lit(0.0))
            for lag, headway in enumerate(headways)
        }
        sample = Sample.of_offsets(
            F.greatest(F.size("earlier") - 1, F.lit(0)), "_latest", offsets
        )
        return self._scored(
            with_preceding_values(rows, self.by, "dep_ts", self.depth)
            .withColumns(headway_cols)
            .withColumns(offsets)
            .transform(computed_once, _earlier=sample.packed())
            .drop("earlier", "_latest", *offsets)
        )

    def measure_in_blocks(
        self, rows: DataFrame, sums: dict[str, str] | None = None
    ) -> DataFrame:
        """Compute metrics in time blocks, for series of any length.

        Input rows must be distinct, with only a few per departure time.
        """
        return scan_series(
            rows,
            self.by,
            "dep_ts",
            look_back=self.depth,
            compute=self.add_measures,
            sums=sums,
        )

    def _scored(self, rows: DataFrame) -> DataFrame:
        """Derive the metrics from `_headway` and the sample of preceding headways in `_earlier`."""
        sample = Sample.stored("_earlier")
        headway = F.col("_headway")
        z = sample.z(headway)
        metric_cols = {
            "headway_mins": headway / 100,
            "roll_mean": sample.mean(unit=100),
            "roll_std": sample.std(unit=100),
            "z": z,
            "anomaly": exceeds_threshold(F.abs(z), self.z_limit),
        }
        return rows.withColumns(metric_cols).drop("_headway", "_earlier")


PER_PAIR = RollingConfig()

# Process each write independently, matching what a stateless job would see.
PER_WRITE = RollingConfig(by=("ingest_ts", *PAIR_KEY))
