"""Strict parsing of strings that should contain exactly one JSON object.

`from_json` ignores trailing content after the first value and does not distinguish syntax errors
from type mismatches. This module parses the input as an array element between two random
sentinels: the array has exactly those three elements only if the input was a single value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Accept standard JSON only, but lift the limits on string length, number length and nesting depth.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "error",
}
_PARSER_OPTIONS_SQL = (
    f"map({', '.join(repr(part) for pair in _PARSER_OPTIONS.items() for part in pair)})"
)

_SENTINEL = secrets.token_hex(16)

# Every object matches this schema, since any value can be parsed as a string.
_ANY_OBJECT_SCHEMA = "_any STRING"

# `_LONG_NAMES` and `_QUOTED_OBJECTS` match every JSON string, so a match never starts inside one.
# Concatenating their capture groups leaves most strings unchanged, but blanks very long field names
# and string array elements that start with "{", respectively.
_STRING_CONTENT = r'(?:[^"\\]|\\.)*+'
_VALID_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_NAMES = rf'(")(?:{_VALID_CHARACTER}{{10000,}}+(")(?=\s*:)|({_STRING_CONTENT}"?))'
_QUOTED_OBJECTS = rf'((?::\s*+"|"(?!\{{|\\u007[bB])){_STRING_CONTENT}"|"{_STRING_CONTENT}"(?=\s*:))|("){_STRING_CONTENT}(")'


def _blank_matches_sql(json_expr: str, pattern: str) -> str:
    return f"regexp_replace({json_expr}, r'{pattern}', '$1$2$3')"


def _strip_long_names_sql(json_expr: str) -> str:
    """Build SQL that blanks field names too long for the parser or for any schema."""
    return f"if(octet_length({json_expr}) < 50000, {json_expr}, {_blank_matches_sql(json_expr, _LONG_NAMES)})"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_strict_sql(json_expr: str, schema: str) -> str:
    """Build SQL that parses exactly one complete object matching `schema`, or returns null."""
    sentinel_json = f'{{"_seal":"{_SENTINEL}"}}'
    wrapped_json = (
        f"""concat('{{"items":[{sentinel_json},', {json_expr}, ',{sentinel_json}]}}')"""
    )
    wrapper_schema = f"items ARRAY<STRUCT<{schema}, _seal STRING>>, error STRING"
    is_valid = f"""doc.error IS NULL AND size(doc.items) = 3 AND get(doc.items, 1) IS NOT NULL
        AND get(doc.items, 0)._seal = '{_SENTINEL}' AND get(doc.items, 2)._seal = '{_SENTINEL}'"""
    struct_args = (
        f"'{name}', doc.items[1].{name}" for name in DataType.fromDDL(schema).names
    )
    parsed = f"from_json({wrapped_json}, '{wrapper_schema}', {_PARSER_OPTIONS_SQL})"
    return _let_sql(
        "doc", parsed, f"if({is_valid}, named_struct({', '.join(struct_args)}), NULL)"
    )


def _with_string_array_elements(data_type: DataType) -> str:
    """Return the DDL for `data_type` with array element types replaced by STRING."""
    if isinstance(data_type, StructType):
        return f"STRUCT<{', '.join(f'{f.name}: {_with_string_array_elements(f.dataType)}' for f in data_type)}>"
    return (
        "ARRAY<STRING>"
        if isinstance(data_type, ArrayType)
        else data_type.simpleString()
    )


def _parse_array_elements_sql(value: str, data_type: DataType) -> str:
    """Build SQL that individually parses the array elements left as JSON strings in `value`.

    If they were parsed together, one element of the wrong type would invalidate the whole array.
    """
    if isinstance(data_type, ArrayType):
        parsed = f"from_json(e, '{_with_string_array_elements(data_type.elementType)}', {_PARSER_OPTIONS_SQL})"
        element_expr = f"if(startswith(e, '{{'), {parsed}, NULL)"
        nested_expr = _parse_array_elements_sql("e", data_type.elementType)
        return f"transform(transform({value}, e -> {element_expr}), e -> {nested_expr})"
    if isinstance(data_type, StructType):
        field_exprs = {
            f.name: _parse_array_elements_sql(f"{value}.{f.name}", f.dataType)
            for f in data_type
        }
        struct_args = ", ".join(
            f"'{name}', {expr}" for name, expr in field_exprs.items()
        )
        return f"if({value} IS NULL, NULL, named_struct({struct_args}))"
    return value


def with_parsed_json(df: DataFrame, json_col: str, schema: str, into: str) -> DataFrame:
    """Parse `json_col` using `schema`, adding the columns `into` and `mistyped`.

    Both are null unless the input is one complete JSON object. A value of the wrong type becomes
    null and sets `mistyped`, leaving its siblings intact. Valid input is parsed only once.
    """
    data_type = DataType.fromDDL(schema)
    # Blank quoted objects in arrays first: parsed as strings, they would look like real objects.
    top_level_expr = f"from_json({_blank_matches_sql('json', _QUOTED_OBJECTS)}, '{_with_string_array_elements(data_type)}', {_PARSER_OPTIONS_SQL})"
    fallback_expr = _let_sql(
        "top", top_level_expr, _parse_array_elements_sql("top", data_type)
    )
    result_expr = f"""CASE
        WHEN clean IS NOT NULL THEN named_struct('{into}', clean, 'mistyped', false)
        WHEN {_parse_strict_sql("json", _ANY_OBJECT_SCHEMA)} IS NOT NULL
        THEN named_struct('{into}', {fallback_expr}, 'mistyped', true) END"""
    parse_expr = _let_sql(
        "json",
        _strip_long_names_sql(json_col),
        _let_sql("clean", _parse_strict_sql("json", schema), result_expr),
    )
    # Use a generator so that the result is evaluated once, however many filters reference it.
    return df.select("*", F.inline_outer(F.array(F.expr(parse_expr))))


def get_json_field(json_col: str, field_name: str) -> Column:
    """Return a field of the object in `json_col` as JSON text, or null if it is absent."""

    def parse_as(ddl_type: str) -> Column:
        return F.from_json(
            F.expr(_strip_long_names_sql(json_col)),
            f"`{field_name}` {ddl_type}",
            _PARSER_OPTIONS,
        )[field_name]

    # STRING distinguishes 10.0 from 10 but drops the quotes around JSON strings. VARIANT preserves
    # them but is built recursively, so it must not be evaluated on arrays or objects.
    raw_text = parse_as("STRING")
    variant_json = F.to_json(parse_as("VARIANT"))
    is_nested = (
        parse_as("ARRAY<STRING>").isNotNull()
        | parse_as(f"STRUCT<{_ANY_OBJECT_SCHEMA}>").isNotNull()
    )
    return (
        F.when(is_nested, raw_text)
        .when(variant_json.startswith('"'), variant_json)
        .otherwise(F.coalesce(raw_text, variant_json))
    )
