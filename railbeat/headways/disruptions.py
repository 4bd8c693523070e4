"""Group long gaps and anomalies into disruptions, and check them against snapshots and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.model import PAIR_KEY
from railbeat.operators.components import connected_components
from railbeat.operators.intervals import with_chain_start, with_overlap_flag
from railbeat.operators.runs import merge_runs
from railbeat.operators.series import block_index, scan_series
from railbeat.sources.folders import materialize


def group_anomaly_episodes(anomalies: DataFrame, max_gap_sec: int = 7200) -> DataFrame:
    """Sessionize each pair's anomalies into episodes, splitting at gaps over `max_gap_sec`."""
    initial_episodes = anomalies.select(
        *PAIR_KEY,
        F.col("dep_ts").alias("first_dep_ts"),
        F.col("dep_ts").alias("last_dep_ts"),
        F.lit(1).alias("anomalies"),
        F.col("headway_sec").alias("max_headway_sec"),
        F.abs("z").alias("max_abs_z"),
    )
    return merge_runs(
        initial_episodes,
        by=PAIR_KEY,
        order="first_dep_ts",
        continues=lambda window: (
            F.try_subtract("first_dep_ts", F.lag("last_dep_ts").over(window))
            <= max_gap_sec
        ),
        measures={
            "last_dep_ts": F.max("last_dep_ts"),
            "anomalies": F.sum("anomalies"),
            "max_headway_sec": F.max("max_headway_sec"),
            "max_abs_z": F.max("max_abs_z"),
        },
        block=block_index("first_dep_ts"),
    )


def _explode_gap_boundaries(gaps: DataFrame) -> DataFrame:
    """Explode each gap into a start event (`step` 1) and an end event (`step` -1) at `at_ts`."""
    boundaries = F.stack(F.lit(2), "start_ts", F.lit(1), "dep_ts", F.lit(-1))
    return gaps.select("*", boundaries.alias("at_ts", "step"))


def find_route_wide_gaps(long_gaps: DataFrame, min_stations: int = 3) -> DataFrame:
    """Find continuous periods when at least `min_stations` stations on a route had a long gap."""
    deltas = (
        _explode_gap_boundaries(long_gaps)
        .groupBy("route_uri", "at_ts")
        .agg(F.sum("step").alias("step"))
    )
    stations_before = F.col("stations_before")
    stations_after = stations_before + F.col("step")
    events = (
        scan_series(deltas, ["route_uri"], "at_ts", sums={"stations_before": "step"})
        .filter(F.greatest(stations_before, stations_after) >= min_stations)
        .select(
            "route_uri",
            F.col("at_ts").alias("start_ts"),
            F.col("at_ts").alias("end_ts"),
            stations_after.alias("peak_stations"),
            (stations_before >= min_stations).alias("under_way"),
        )
    )
    return merge_runs(
        events,
        by=["route_uri"],
        order="start_ts",
        continues=lambda _: F.col("under_way"),
        measures={
            "end_ts": F.max("end_ts"),
            "peak_stations": F.max("peak_stations"),
            "under_way": F.min("under_way"),
        },
        block=block_index("start_ts"),
    ).drop("under_way")


def disruption_clusters(long_gaps: DataFrame) -> DataFrame:
    """Assign each long gap to a cluster of gaps connected by overlaps on a route or at a station.

    A single sweep finds the chains of overlapping gaps on each route and at each station. Only
    chains at an interchange can connect route chains, so the connected-components graph is much
    smaller than the input.
    """
    long_gaps = materialize(long_gaps)
    locations = F.stack(
        F.lit(2), F.lit("route"), "route_uri", F.lit("station"), "station_uri"
    )
    intervals = (
        long_gaps.select(locations.alias("kind", "place"), "start_ts", "dep_ts")
        .groupBy("kind", "place", "start_ts")
        .agg(F.max("dep_ts").alias("end_ts"))
    )
    chains = materialize(with_chain_start(intervals, ["kind", "place"]))

    def select_chains(kind: str) -> DataFrame:
        chain_id = F.concat_ws(" ", "chain_ts", "place").alias(f"{kind}_chain")
        return chains.filter(F.col("kind") == kind).select(
            "start_ts", F.col("place").alias(f"{kind}_uri"), chain_id
        )

    route_gaps = long_gaps.join(select_chains("route"), ["start_ts", "route_uri"])
    chain_links = (
        route_gaps.join(select_chains("station"), ["start_ts", "station_uri"])
        .select("station_chain", F.col("route_chain").alias("a"))
        .distinct()
    )
    representatives = chain_links.groupBy("station_chain").agg(F.min("a").alias("b"))
    components = connected_components(
        chain_links.join(representatives, "station_chain")
    )

    clustered_gaps = materialize(
        route_gaps.join(
            components, F.col("route_chain") == F.col("node"), "left"
        ).select(
            *PAIR_KEY,
            "dep_ts",
            "gap_sec",
            F.coalesce("component", "route_chain").alias("cluster"),
        )
    )
    root = F.struct(
        *[F.col(name).alias(f"root_{name}") for name in ("dep_ts", *PAIR_KEY)]
    )
    size = F.count("*").alias("cluster_size")
    # Materialize both sides so that adaptive query execution can split skewed join partitions.
    clusters = materialize(
        clustered_gaps.groupBy("cluster").agg(F.min(root).alias("root"), size)
    )
    return clustered_gaps.join(clusters, "cluster").select(
        *PAIR_KEY, "dep_ts", "gap_sec", "root.*", "cluster_size"
    )


def confirm_gaps(long_gaps: DataFrame, departures: DataFrame) -> DataFrame:
    """For each gap, count the snapshots that list both its boundaries and those taken during it.

    If no snapshot lists both boundaries, the gap may be a polling outage, not a service outage.
    """
    gap_keys = [*PAIR_KEY, "dep_ts", "gap_sec"]
    join_keys = ["at_ts", *PAIR_KEY]
    boundaries = _explode_gap_boundaries(materialize(long_gaps))
    listings = departures.select(
        *PAIR_KEY, F.col("dep_ts").alias("at_ts"), "snapshot_ts"
    ).dropna()

    confirmations = (
        listings.distinct()
        .join(boundaries, join_keys)
        .groupBy(*gap_keys, "snapshot_ts")
        .agg((F.count("*") - 1).alias("witnesses"))
    )

    events = (
        listings.select(
            *PAIR_KEY, F.col("snapshot_ts").alias("at_ts"), F.lit(1).alias("snapshots")
        )
        .unionByName(boundaries.select(*join_keys, F.lit(0).alias("snapshots")))
        .groupBy(join_keys)
        .agg(F.max("snapshots").alias("snapshots"))
    )
    running_counts = scan_series(
        events, PAIR_KEY, "at_ts", sums={"before": "snapshots"}
    )
    # Count the snapshots before the gap's end, minus those at or before its start.
    prior_count = F.col("before")
    signed_count = F.when(F.col("step") < 0, prior_count).otherwise(
        -prior_count - F.col("snapshots")
    )
    snapshot_counts = boundaries.join(running_counts, join_keys).select(
        *gap_keys, signed_count.alias("snapshots_during")
    )

    return (
        snapshot_counts.unionByName(confirmations, allowMissingColumns=True)
        .groupBy(gap_keys)
        .agg(
            F.zeroifnull(F.sum("witnesses")).alias("witnesses"),
            F.sum("snapshots_during").alias("snapshots_during"),
        )
        .withColumn("confirmed", F.col("witnesses") > 0)
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the incident reports that have a station, a route and a positive duration."""
    return (
        reports.select(*PAIR_KEY, "start_ts", "end_ts")
        .dropna()
        .filter("end_ts > start_ts")
    )


def evaluate_anomalies(anomalies: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute per-route precision and recall of long-headway anomalies against incident reports."""
    detections = materialize(
        anomalies.filter(F.col("z") > 0).select(
            *PAIR_KEY,
            (F.col("dep_ts") - F.col("headway_sec")).alias("start_ts"),
            F.col("dep_ts").alias("end_ts"),
        )
    )
    reports = filter_valid_reports(reports)
    labelled_detections = with_overlap_flag(
        detections, reports, PAIR_KEY, "flag_matched"
    )
    labelled_reports = with_overlap_flag(
        reports, detections, PAIR_KEY, "report_matched"
    )
    return (
        labelled_detections.unionByName(labelled_reports, allowMissingColumns=True)
        .groupBy("route_uri")
        .agg(
            F.count("flag_matched").alias("flags"),
            F.count_if("flag_matched").alias("matched_flags"),
            F.count("report_matched").alias("reports"),
            F.count_if("report_matched").alias("matched_reports"),
        )
        .withColumn("flag_precision", F.try_divide("matched_flags", "flags"))
        .withColumn("report_recall", F.try_divide("matched_reports", "reports"))
    )
