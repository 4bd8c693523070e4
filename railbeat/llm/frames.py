"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from railbeat.llm.texts import iter_chunk_slices
from railbeat.sources.folders import materialize

Value = TypeVar("Value")
Fields = Sequence[pa.Array | np.ndarray | list]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NUM_SALT_BUCKETS = 512


class CachedBroadcast(Generic[Value]):
    """A broadcast variable that each Python worker deserialises once and caches across tasks.

    Unlike a plain broadcast, it also serialises the class, so executors do not need the package.
    """

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """This worker's cached copy, deserialised on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def to_valid_utf8(text: Column | str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], Fields], schema: str
) -> Column:
    """Map each text to a struct. `func` takes a chunk of texts and returns one array per field."""
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def process_chunk(texts: pa.Array) -> pa.Array:
        arrays = [
            pa.array(values, field.type) for values, field in zip(func(texts), fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in every filter on its result.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(
        to_valid_utf8(text)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten `struct` into top-level columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "_fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_group_row_number(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each non-null `group_col` group.

    `id_cols` define a deterministic pseudo-random order. Groups are salted and each salt bucket is
    numbered separately, so no task sorts a whole group. `df` is read twice.
    """
    salt_col = unique_column_name(df, "_lane")
    offset_col = unique_column_name(df, "_first")
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64(*id_cols), F.lit(_NUM_SALT_BUCKETS))
    )
    bucket_sizes = salted.groupBy(group_col, salt_col).agg(
        F.count("*").alias(offset_col)
    )
    bucket_offset = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(salt_col)
    ) - F.col(offset_col)
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(group_col, salt_col).orderBy(*id_cols))
        - 1
    )
    joined = salted.join(
        bucket_sizes.withColumn(offset_col, bucket_offset), [group_col, salt_col]
    )
    return joined.withColumn(output_col, F.col(offset_col) + index_in_bucket).drop(
        salt_col, offset_col
    )
