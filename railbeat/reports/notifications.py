"""Build and append rows for the alerts table, one per operator notification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.sources.tables import AppendTable


def build_notifications(checks: DataFrame, kind: str, message: Column) -> DataFrame:
    """Build an alerts table row for each check with a non-null `message`."""
    notifications = checks.select(
        "check_ts", F.lit(kind).alias("kind"), message.alias("message")
    )
    return notifications.filter(F.col("message").isNotNull())


def append_new_notifications(
    alerts_table: AppendTable, notifications: DataFrame, settings: str
) -> None:
    """Append notifications, skipping any whose `check_ts` and `settings` are already stored."""
    notifications = notifications.withColumn("settings", F.lit(settings))
    if alerts_table.exists():
        existing = alerts_table.read().filter(F.col("settings") == settings)
        notifications = notifications.join(existing, "check_ts", "left_anti")
    alerts_table.append(notifications)
