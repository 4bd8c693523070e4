"""Profile the JSON paths and types in messages to detect schema drift."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from railbeat.model import MESSAGE_SCHEMA

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*"?|[][{}])')

_FIELD_COUNTS_SCHEMA = "json_path STRING, json_type STRING, occurrences BIGINT, records BIGINT, first_seen BIGINT"


def _parse_deeply_nested_json(text: str) -> object:
    """Parse JSON bottom-up with a stack, using NaN as a placeholder for parsed containers."""

    def parse_tokens(tokens: list[str], children: list) -> object:
        child_iter = iter(children)
        return json.loads(
            "".join(tokens), parse_int=float, parse_constant=lambda _: next(child_iter)
        )

    stack = [([], [])]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        elif token[:1] != '"' and ("NaN" in token or "Infinity" in token):
            raise ValueError("not a JSON number")
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            child = parse_tokens(*stack.pop())
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(child)
    return parse_tokens(*stack.pop())


def _parse_json_object(value: bytes | None) -> dict:
    """Parse `value` as a JSON object, returning an empty dict for any other input."""
    try:
        text = bytes(value or b"").decode()
        try:
            # `int` rejects NaN and Infinity, which Python would otherwise accept as valid JSON.
            root = json.loads(text, parse_int=float, parse_constant=int)
        except RecursionError:
            root = _parse_deeply_nested_json(text)
    except ValueError:
        return {}
    return root if isinstance(root, dict) else {}


def _count_json_paths(message: dict) -> Counter[tuple[str, type]]:
    """Count (path, type) pairs breadth-first. Spark has no expression for arbitrary-depth JSON."""
    counts = Counter()
    level = {name: [field_value] for name, field_value in message.items()}
    while level:
        next_level = defaultdict(list)
        for path, values in level.items():
            value_types = list(map(type, values))
            for value_type in set(value_types):
                counts[path, value_type] += value_types.count(value_type)
            for value, value_type in zip(values, value_types):
                if value_type is list:
                    next_level[f"{path}[]"] += value
                elif value_type is dict:
                    for name, field_value in value.items():
                        next_level[f"{path}.{name}"].append(field_value)
        level = next_level
    return counts


def _count_fields_per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield partial aggregates by JSON path and type for each batch of records."""
    for batch in batches:
        totals = {}
        for value, broker_ts in batch.sort_values("second").itertuples(index=False):
            for key, count in _count_json_paths(_parse_json_object(value)).items():
                occurrences, record_count, first_seen = totals.get(
                    key, (0, 0, broker_ts)
                )
                totals[key] = occurrences + count, record_count + 1, first_seen
        if totals:
            yield pd.DataFrame(
                (
                    path.encode(errors="replace").decode(),
                    _JSON_TYPES[value_type],
                    *stats,
                )
                for (path, value_type), stats in totals.items()
            )


def _declared_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if path:
        yield path
    if isinstance(data_type, ArrayType):
        yield from _declared_paths(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _declared_paths(
                field.dataType, f"{path}.{field.name}".lstrip(".")
            )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Return counts and first-seen time per JSON path and type, flagging paths in the schema."""
    schema_paths = list(_declared_paths(DataType.fromDDL(MESSAGE_SCHEMA)))
    return (
        records.select("msg_value", F.unix_seconds("broker_ts").alias("second"))
        .mapInPandas(_count_fields_per_batch, _FIELD_COUNTS_SCHEMA)
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
        )
        .withColumn("declared", F.col("json_path").isin(schema_paths))
    )
