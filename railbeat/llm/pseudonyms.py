"""Format-preserving, keyed pseudonymisation of personally identifiable information (PII).

A card number maps to another number that passes the Luhn check, a date to another valid date in the
same format, and so on. Each mapping is a permutation: equal values stay equal across documents and
runs, distinct values never collide, and no lookup table of original values is needed or stored.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbeat.llm.feistel import FeistelCipher
from railbeat.llm.frames import Fields, map_texts, unique_column_name
from railbeat.llm.identifiers import IDENTIFIER_KINDS

# Spark redacts config entries with "secret" in their name from its logs.
KEY_SETTING = "spark.railbeat.pseudonyms.secret"

_TRIAL_KEY = "public key for trial runs"
_LOG = logging.getLogger(__name__)

_KINDS_BY_NAME = {kind.name: kind for kind in IDENTIFIER_KINDS}
_ALTERNATIVES = "|".join(
    f"{kind.lead}(?P<{kind.name}>{kind.value})" for kind in IDENTIFIER_KINDS
)
_IDENTIFIER = re.compile(rf"(?<![A-Za-z\d])(?:{_ALTERNATIVES})", re.ASCII)

# Every identifier lies within a line containing one of these characters, so others can be skipped.
_IDENTIFIER_PREFILTER = re.compile(r"[0-9@=:]")

_SPAN_FIELDS = ("kind", "start", "end")
_RESULT_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
)


def _iter_replacements(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, pseudonym) for each valid identifier, from left to right."""
    line_end = 0
    while prefilter_match := _IDENTIFIER_PREFILTER.search(text, line_end):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) % (len(text) + 1)
        while match := _IDENTIFIER.search(text, pos, line_end):
            kind = match.lastgroup
            if pseudonym := _KINDS_BY_NAME[kind].pseudonym(cipher, match[kind]):
                yield kind, *match.span(kind), pseudonym
            # An invalid match may overlap a valid one, such as a card number after a year.
            pos = match.end() if pseudonym else match.start() + 1


def replace_identifiers(text: str, cipher: FeistelCipher) -> tuple[str, list[dict]]:
    """Return the text with its valid identifiers replaced, and the spans of the replacements."""
    parts, spans = [], []
    last_end = shift = 0
    for kind, start, end, pseudonym in _iter_replacements(text, cipher):
        parts += text[last_end:start], pseudonym
        spans.append(
            dict(
                zip(_SPAN_FIELDS, (kind, start + shift, start + shift + len(pseudonym)))
            )
        )
        last_end = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[last_end:]]), spans


def _replace_in_batch(cipher: FeistelCipher, texts: pa.Array) -> Fields:
    """Replace identifiers in a batch, returning null for unchanged texts to reduce data transfer."""
    updated_texts = [None] * len(texts)
    spans = [[]] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _IDENTIFIER_PREFILTER.pattern)
    ).to_pylist():
        text, spans[row] = replace_identifiers(texts[row].as_py(), cipher)
        updated_texts[row] = text if spans[row] else None
    return updated_texts, spans


def _replace_in_column(docs: DataFrame, cipher: FeistelCipher, text: str) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    temp_col = unique_column_name(docs, "_replaced")
    result = F.col(temp_col)
    return (
        docs.withColumn(
            temp_col,
            map_texts(text, partial(_replace_in_batch, cipher), _RESULT_SCHEMA),
        )
        .withColumns({text: F.coalesce(result.text, text), "pii_spans": result.spans})
        .drop(temp_col)
    )


def get_session_key(spark: SparkSession) -> bytes:
    """Return the key in the `KEY_SETTING` config, or warn and fall back to a public trial key."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        _LOG.warning("%s is unset: anyone can undo the pseudonyms", KEY_SETTING)
    return (key or _TRIAL_KEY).encode()


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Pseudonymise the `text` column and add `pii_spans`: each pseudonym's kind and character range.

    Card numbers, bank accounts, social security numbers, IPv4 addresses and dates from 1900 to 2099
    are replaced if they pass validation. Phone numbers, e-mail addresses, access keys and assigned
    secrets are detected by pattern. All other text, including names and postal addresses, is
    unchanged.

    Does not shuffle. Null and empty texts are returned unchanged, with no spans. Duplicate rows get
    the same result, and long texts are not truncated. Empty input produces empty output, and an
    existing `pii_spans` column is overwritten.
    """
    return _replace_in_column(docs, FeistelCipher(key), text)


def restore(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Reverse `pseudonymise`, given the same key.

    This can fail if a pseudonym and adjacent digits happen to form another valid number.
    """
    return _replace_in_column(docs, FeistelCipher(key, backwards=True), text)
