"""Topic partition diagnostics: offset gaps, load and key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.model import RECORD_KEY
from railbeat.operators.series import with_previous


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return missing offset ranges per partition, with the broker timestamps on either side."""
    offsets = records.select(*RECORD_KEY, F.unix_seconds("broker_ts").alias("after_ts"))
    lagged_offsets = with_previous(
        offsets,
        ["partition_id"],
        "msg_offset",
        before_offset="msg_offset",
        before_ts="after_ts",
    )
    gap_start = F.try_add("before_offset", F.lit(1))
    gap_end = F.try_subtract("msg_offset", F.lit(1))
    return lagged_offsets.filter(gap_start <= gap_end).select(
        "partition_id",
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        F.try_subtract("msg_offset", gap_start).alias("missing"),
        "before_ts",
        "after_ts",
    )


def summarise_partition_load(records: DataFrame) -> DataFrame:
    """Return record, byte and key counts per partition, and the most frequent key's share.

    Adding partitions does not fix skew from a single hot key. Null counts as a distinct key.
    """
    key = F.make_valid_utf8(F.col("msg_key").cast("string")).alias("key")
    return (
        records.groupBy("partition_id", key)
        .agg(F.count("*").alias("count"), F.sum(F.length("msg_value")).alias("size"))
        .groupBy("partition_id")
        .agg(
            F.sum("count").alias("records"),
            F.zeroifnull(F.sum("size")).alias("value_bytes"),
            F.count("*").alias("key_count"),
            F.min_by("key", F.struct(-F.col("count"), "key")).alias("top_key"),
            (F.max("count") / F.sum("count")).alias("top_key_share"),
        )
    )
