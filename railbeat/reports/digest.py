"""Summarise the result of a gap check in a single notification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.functions.clock import iso_text
from railbeat.functions.exact import format_one_decimal
from railbeat.model import PAIR_KEY
from railbeat.parameters import DEFAULT_CHECK, GapCheckConfig
from railbeat.reports.notifications import build_notifications


def latest_alerts(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` most recent alerts, oldest first."""
    sort_columns = ["dep_ts", "row_id"]
    return (
        alerts.orderBy(sort_columns, ascending=False).limit(limit).orderBy(sort_columns)
    )


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Return one row with the check's `ok` status and its number of `alerts`."""
    return alerts.agg((F.count("*") == 0).alias("ok"), F.count("*").alias("alerts"))


def format_headline(check: GapCheckConfig = DEFAULT_CHECK) -> Column:
    """Format a headline from the count in the `alerts` column; null if the count is zero."""
    template = f"Abnormal headways in the last {check.lookback_min} minutes: %d"
    return F.when(F.col("alerts") > 0, F.format_string(template, "alerts"))


def digest(
    alerts: DataFrame, check: GapCheckConfig = DEFAULT_CHECK, limit: int = 10
) -> DataFrame:
    """Build the notification lines: a header (line 0), then the latest `limit` alerts."""
    dep_iso = iso_text(F.col("dep_ts"))
    line_text = F.format_string(
        "%s at %s on %s: waited %s min against a usual %s min (z %s)",
        dep_iso,
        *PAIR_KEY,
        *[
            format_one_decimal(F.col(name))
            for name in ("headway_mins", "roll_mean", "z")
        ],
    )
    line = F.struct(
        "dep_ts", "row_id", dep_iso.alias("dep_iso"), line_text.alias("line_text")
    )
    header = F.struct(
        *[F.lit(None).alias(name) for name in ("dep_ts", "row_id", "dep_iso")],
        format_headline(check).alias("line_text"),
    )
    return (
        latest_alerts(alerts, limit)
        .select(line.alias("line"))
        .unionByName(summarize_alerts(alerts), allowMissingColumns=True)
        .agg(
            F.max("ok").alias("ok"),
            F.max("alerts").alias("alerts"),
            F.sort_array(F.collect_list("line")).alias("lines"),
        )
        .select(
            "*",
            F.posexplode(F.concat(F.array(header), "lines")).alias("line_no", "line"),
        )
        .select(
            "line_no", "ok", "alerts", "line.row_id", "line.dep_iso", "line.line_text"
        )
    )


def digest_notification(lines: DataFrame, now: int) -> DataFrame:
    """Convert a digest to one row of the alerts table, or no rows if there were no alerts."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    digest_text = lines.agg(F.array_join(sorted_lines, "\n").alias("text"))
    check_result = digest_text.withColumn("check_ts", F.lit(now).cast("long"))
    return build_notifications(check_result, "gap", F.nullif("text", F.lit("")))
