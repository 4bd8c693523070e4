"""Synthetic corpus generators and reference helpers for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka lé mi no pu ra se ti vo zü".split()
VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for a in _SYLLABLES for b in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "role",
        "label",
        "node",
        "size",
        "score",
        "spans",
        "n_words",
        "weight",
        "digest",
    ),
    *(
        "row",
        "length",
        "n_tokens",
        "shard",
        "predicted",
        "_fields",
        "_lane",
        "_digest",
        "a.b",
    ),
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    return " ".join(rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short, very long, non-Latin, duplicate and null-ID rows."""
    texts = [
        *(
            None,
            None,
            "",
            " \t\r\n\v\f",
            "one",
            "ONE",
            "É é x \x00 \x1f \U0001f600 漢字",
        ),
        *("x" * 50_000, "again " * 5_000, generate_text(Random(99), 30_000)),
    ]
    duplicate_row = (first_id - 1, "the very same row twice over")
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, "a text without any id"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with each of `CONFLICTING_COLUMNS` set to its own name."""
    docs_df = spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(
        2
    )
    return docs_df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def find_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum ID in each row's connected component, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
