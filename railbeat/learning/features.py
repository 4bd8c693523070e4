"""Point-in-time features available at the start of each gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import is_weekend, local_time
from railbeat.headways.gaps import gaps_with_history
from railbeat.model import PAIR_KEY


def build_gap_features(departures: DataFrame) -> DataFrame:
    """Return each gap with features derived from its start time and the preceding gaps.

    `usual_sec` is the 80th percentile of the preceding gaps. It picks the longer headway where two
    directions alternate, and is robust to a single overnight closure. Models normalise gaps by it
    so that they generalise across high- and low-frequency lines.
    """
    local_start = local_time(F.col("start_ts"))
    p80_index = F.floor((F.size("earlier") - 1) * 4 / 5).cast("int")
    return gaps_with_history(departures).select(
        *PAIR_KEY,
        "start_ts",
        "dep_ts",
        "gap_sec",
        "earlier",
        F.try_divide("earlier_sec", "earlier_count").alias("rolling_sec"),
        F.get(F.sort_array("earlier"), p80_index).alias("usual_sec"),
        F.hour(local_start).alias("start_hour"),
        is_weekend(local_start).alias("weekend"),
    )
