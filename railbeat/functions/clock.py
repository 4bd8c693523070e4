"""Conversions of epoch seconds that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railbeat.model import LOCAL_ZONE

MINUTE = 60
HOUR = 3600
DAY = 86400

# Epoch seconds that fall in the years 1 to 9999 in every zone.
FIRST_SECOND = -62135510400
LAST_SECOND = 253402214399

# A timestamp reaches about this many seconds from the epoch, in either direction.
_MAX_TIMESTAMP_SECONDS = 9_000_000_000_000


def floor_to(value: Column, step: int) -> Column:
    """The greatest multiple of `step` that is not above `value`."""
    return F.try_subtract(value, F.pmod(value, F.lit(step)))


def floor_div(value: Column, step: Column | int) -> Column:
    """Integer division that rounds down, also below zero."""
    return F.call_function("div", value, F.lit(step)) - (value % step < 0).cast("long")


def ceil_div(value: Column, step: int) -> Column:
    """Integer division that rounds up."""
    return F.call_function("div", value, F.lit(step)) + (value % step > 0).cast("long")


def ceil_epoch_second(instant: str) -> Column:
    """The first whole epoch second at which something written at `instant` can be seen."""
    return ceil_div(F.unix_micros(instant), 1_000_000)


def clamp(value: Column, low: float, high: float) -> Column:
    """`value` moved into the range from `low` to `high`; null stays null."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _null_if_out_of_range(seconds: Column) -> Column:
    """Null for numbers that no timestamp can hold, so that a bad feed cannot fail a job."""
    return F.when(
        seconds.between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS), seconds
    )


def _to_local_seconds(seconds: Column, zone: str) -> Column:
    """Seconds since 1970-01-01 00:00 by the wall clock of `zone`."""
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(_null_if_out_of_range(seconds)), zone)
    )


def _to_timestamp_ntz(wall_seconds: Column) -> Column:
    return F.timestamp_add(
        "SECOND", wall_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def local_time(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall time in `zone`."""
    return _to_timestamp_ntz(_to_local_seconds(seconds, zone))


def local_hour(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Clock hour in `zone`; both passes of a repeated hour get the same number."""
    return (F.pmod(_to_local_seconds(seconds, zone), F.lit(DAY)) / HOUR).cast("int")


def local_date(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date in `zone`."""
    return F.date_from_unix_date(F.floor(_to_local_seconds(seconds, zone) / DAY))


def is_weekend(day: Column) -> Column:
    """Whether a date or wall time falls on a Saturday or Sunday."""
    return F.weekday(day) >= 5


def utc_date(seconds: Column) -> Column:
    """UTC date. Numbers beyond the calendar get its first or last day, which keeps their order."""
    return F.date_from_unix_date(
        floor_div(clamp(seconds, FIRST_SECOND, LAST_SECOND), DAY)
    )


def iso_text(seconds: Column) -> Column:
    """UTC time written like 2025-01-31T08:05:00+00:00."""
    text = F.replace(
        _to_timestamp_ntz(_null_if_out_of_range(seconds)).cast("string"),
        F.lit(" "),
        F.lit("T"),
    )
    return F.concat(text, F.lit("+00:00"))
