"""Join helpers for nullable keys, skewed keys and inputs whose size Spark underestimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 4096
_IDS_PER_SALT_BITS = 12


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input with about as many rows as the departures table.

    Spark estimates input size from file size, and departures compress by a factor of 30.
    """
    return df.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the left join keys."""
    right_keys = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_salted(
    left: DataFrame, right: DataFrame, on: Sequence[str], row_id: str
) -> DataFrame:
    """Perform a null-safe left join, salting the left rows by their unique `row_id`.

    Right rows are replicated only for the salts that occur with their key. Neighbouring ids share
    a salt, so most keys have just one.
    """
    salt = F.pmod(
        F.xxhash64(F.shiftright(row_id, _IDS_PER_SALT_BITS)), F.lit(_NUM_SALTS)
    )
    salted_left = left.withColumn("_salt", salt)
    replicated_right = join_null_safe(
        salted_left.select(*on, "_salt").distinct(), right, on
    )
    return join_null_safe(salted_left, replicated_right, [*on, "_salt"], "left").drop(
        "_salt"
    )
