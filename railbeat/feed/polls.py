"""Process the poll log: publish successful polls and audit failed ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbeat.functions.clock import MINUTE, floor_div
from railbeat.functions.json_objects import get_json_field, with_parsed_json
from railbeat.operators.histograms import histogram, percentile
from railbeat.operators.runs import merge_runs, same_as_previous
from railbeat.operators.series import with_preceding_values
from railbeat.sources.folders import cached
from railbeat.sources.tables import AppendTable

# Maps each poll outcome to the report column that counts it.
_OUTCOME_COUNT_COLUMNS = {
    "timeout": "timeouts",
    "bad_status": "bad_statuses",
    "bad_body": "bad_bodies",
    "published": "published",
}

_PARTITION_MINUTE_KEYS = ["partition_id", "minute"]


def _failure_reason() -> Column:
    status = F.col("status_code")
    return (
        F.when(status == 200, "bad_body")
        .when(status != 200, "bad_status")
        .otherwise("timeout")
    )


def with_outcome(polls: DataFrame) -> DataFrame:
    """Add each poll's `outcome` and `feed_time` (the body's `time` field, if it is an integer)."""
    parsed = with_parsed_json(polls, "body", "time BIGINT", into="feed")
    is_successful = (F.col("status_code") == 200) & F.col("feed").isNotNull()
    return parsed.select(
        *polls.columns,
        F.when(is_successful, "published")
        .otherwise(_failure_reason())
        .alias("outcome"),
        F.when(is_successful, F.col("feed.time")).alias("feed_time"),
    )


def build_snapshot_messages(
    polls: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one keyed message per successful poll, with the verbatim response body as payload.

    The snapshot time is the body's `time` field, falling back to `polled_at` only if that field is
    absent. The result retains and is partitioned by `partition_cols`, whose values must match
    across duplicates of a poll.
    """
    http_ok_polls = polls.filter(F.col("status_code") == 200)
    partitioned = (
        http_ok_polls.repartition(*partition_cols) if partition_cols else http_ok_polls
    )
    deduplicated = partitioned.dropDuplicates([*partition_cols, "poll_id"])
    successful_polls = with_outcome(deduplicated).filter(
        F.col("outcome") == "published"
    )
    time_json = F.coalesce(
        F.col("feed_time").cast("string"),
        get_json_field("body", "time"),
        F.unix_seconds("polled_at").cast("string"),
    )
    envelope = F.concat(
        F.lit('{"snapshot_ts":'),
        "time_json",
        F.lit(',"station_uri":'),
        F.to_json(F.col("station_uri").cast("variant")),
        F.lit(',"payload":'),
        "body",
        F.lit("}"),
    )
    return successful_polls.withColumn("time_json", time_json).select(
        "poll_id",
        F.col("station_uri").alias("msg_key"),
        F.col("time_json").try_cast("long").alias("snapshot_ts"),
        envelope.alias("msg_value"),
        F.col("polled_at").alias("broker_ts"),
        *partition_cols,
    )


def _exclude_existing_polls(polls: DataFrame, table: AppendTable) -> DataFrame:
    if not table.exists():
        return polls
    return polls.join(table.read().select("poll_id"), "poll_id", "left_anti")


def _with_offsets(messages: DataFrame, topic: AppendTable) -> DataFrame:
    """Assign offsets from each topic partition's end offset, numbering each minute separately."""
    bucket_keys = messages.select(_PARTITION_MINUTE_KEYS)
    if topic.exists():
        bucket_keys = bucket_keys.union(
            topic.read().select("partition_id", F.lit(None))
        )
    running_count = F.sum("count").over(
        Window.partitionBy("partition_id").orderBy("minute")
    )
    base_offsets = (
        bucket_keys.groupBy(_PARTITION_MINUTE_KEYS)
        .count()
        .withColumn("first", running_count - F.col("count"))
    )
    relative_offset = (
        F.row_number().over(
            Window.partitionBy(_PARTITION_MINUTE_KEYS).orderBy("broker_ts", "poll_id")
        )
        - 1
    )
    offset = (F.col("first") + relative_offset).alias("msg_offset")
    return (
        messages.join(base_offsets, _PARTITION_MINUTE_KEYS)
        .select(*messages.columns, offset)
        .drop("minute")
    )


def publish(
    polls: DataFrame, topic: AppendTable, skipped: AppendTable, num_partitions: int = 12
) -> None:
    """Append successful polls to `topic`, and failed polls with their reason to `skipped`.

    Records are hash-partitioned by station into `num_partitions` partitions, with consecutive
    offsets in poll order. Polls already written are ignored, so the job is idempotent across
    retries and overlapping logs.
    """
    bucket_cols = {
        "partition_id": F.pmod(F.xxhash64("station_uri"), F.lit(num_partitions)),
        "minute": floor_div(F.unix_seconds("polled_at"), MINUTE),
    }
    with cached(
        build_snapshot_messages(
            _exclude_existing_polls(polls, topic).withColumns(bucket_cols),
            _PARTITION_MINUTE_KEYS,
        )
    ) as new_messages:
        topic.append(_with_offsets(new_messages, topic))
    poll_log = polls.select(
        "poll_id", "station_uri", "polled_at", _failure_reason().alias("reason")
    )
    skipped.append(
        _exclude_existing_polls(
            _exclude_existing_polls(poll_log.distinct(), topic), skipped
        )
    )


def poll_intervals(polls: DataFrame) -> DataFrame:
    """Summarise the intervals between successful polls per station, at one-second resolution."""
    successful_polls = with_outcome(polls).filter(F.col("outcome") == "published")
    poll_times = successful_polls.select(
        "station_uri", F.unix_seconds("polled_at").alias("second")
    )
    intervals = with_preceding_values(poll_times, ["station_uri"], "second", 1).select(
        "station_uri", (F.col("second") - F.get("earlier", 0)).alias("length")
    )
    return (
        histogram(intervals.dropna(), ["station_uri"], "length")
        .groupBy("station_uri")
        .agg(
            F.sum("weight").alias("intervals"),
            percentile("length", 50).alias("p50_sec"),
            percentile("length", 95).alias("p95_sec"),
            F.max("length").alias("max_sec"),
        )
    )


def _deduplicate_and_order_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls, dropping the body and adding `position` as a per-station sort key."""
    position = F.struct("polled_at", "poll_id").alias("position")
    return (
        with_outcome(polls)
        .select("station_uri", position, "outcome", "feed_time")
        .distinct()
    )


def poll_reliability(polls: DataFrame) -> DataFrame:
    """Return poll counts by outcome and the longest run of failures for each station."""
    count_cols = list(_OUTCOME_COUNT_COLUMNS.values())
    outcome_flags = _deduplicate_and_order_polls(polls).select(
        "station_uri",
        "position",
        (F.col("outcome") != "published").alias("failed"),
        F.lit(1).alias("polls"),
        *[
            (F.col("outcome") == outcome).cast("long").alias(name)
            for outcome, name in _OUTCOME_COUNT_COLUMNS.items()
        ],
    )
    sums = {name: F.sum(name) for name in ("polls", *count_cols)}
    runs = merge_runs(
        outcome_flags,
        by=["station_uri"],
        order="position",
        continues=same_as_previous("failed"),
        measures={"failed": F.max("failed"), **sums},
    )
    return runs.groupBy("station_uri").agg(
        *[total.alias(name) for name, total in sums.items()],
        (F.sum("published") / F.sum("polls")).alias("success_rate"),
        F.max(F.col("polls") - F.col("published")).alias("longest_failure_run"),
    )


def find_stale_feed_runs(polls: DataFrame) -> DataFrame:
    """Find runs of two or more successful polls in which a station's `feed_time` is unchanged."""
    timestamped_polls = _deduplicate_and_order_polls(polls).filter(
        F.col("feed_time").isNotNull()
    )
    runs = merge_runs(
        timestamped_polls.withColumns(
            {"polls": F.lit(1), "to_ts": F.unix_seconds("position.polled_at")}
        ),
        by=["station_uri"],
        order="position",
        continues=same_as_previous("feed_time"),
        measures={
            "feed_time": F.max("feed_time"),
            "polls": F.sum("polls"),
            "to_ts": F.max("to_ts"),
        },
    )
    return runs.filter(F.col("polls") > 1).select(
        F.col("position.poll_id").alias("first_poll_id"),
        "station_uri",
        "feed_time",
        "polls",
        F.unix_seconds("position.polled_at").alias("from_ts"),
        "to_ts",
        F.try_subtract("to_ts", "feed_time").alias("stale_sec"),
    )
