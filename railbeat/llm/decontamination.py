"""Detect benchmark contamination: passages shared by training documents and benchmark items.

Both sides are fingerprinted by winnowing and joined on fingerprint, then matches are extended word
by word. If the benchmark's measured size is small enough it is broadcast, so the corpus is scanned
once with no shuffle. Otherwise a shuffle join is used. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.llm.arrays import RaggedArray
from railbeat.llm.frames import (
    Fields,
    CachedBroadcast,
    map_texts,
    materialise,
    unique_column_name,
    to_valid_utf8,
    with_struct_fields,
)
from railbeat.llm.texts import iter_chunk_slices
from railbeat.llm.winnowing import (
    DOCUMENT_END,
    ITEM_END,
    Fingerprints,
    ItemIndex,
    words_with_end_marker,
)

BROADCAST_BYTES = 16 << 20

_BYTES_PER_ITEM = 32
_SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, item_id: STRING>>"
_FINGERPRINTS_SCHEMA = "n_words BIGINT, prints ARRAY<BIGINT>"


def _to_fingerprint_fields(words: RaggedArray, tiers: Iterable[Fingerprints]) -> Fields:
    tiers = list(tiers)
    positions = np.concatenate(
        [np.empty(0, np.int64), *(tier.places for tier in tiers)]
    )
    hashes = np.concatenate([np.empty(0, np.uint64), *(tier.hashes for tier in tiers)])
    order = np.argsort(positions)
    fingerprints = RaggedArray(
        hashes[order], np.searchsorted(positions[order], words.offsets)
    )
    return words.lengths - 1, fingerprints.to_arrow()


def _fingerprint_items(window: int, texts: pa.Array) -> Fields:
    words = words_with_end_marker(texts, ITEM_END)
    return _to_fingerprint_fields(words, Fingerprints.of_items(words, window))


def _fingerprint_documents(spans: list[int], texts: pa.Array) -> Fields:
    words = words_with_end_marker(texts, DOCUMENT_END)
    return _to_fingerprint_fields(
        words, (Fingerprints.of(words, span) for span in spans)
    )


def _deduplicate_by(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    codes = batch[column].dictionary_encode().indices
    return batch.take(np.unique(codes, return_index=True)[1])


def _extend_pairs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], batch["item_text"]):
            items, docs = (
                _deduplicate_by(batch[chunk], column) for column in ("item", "digest")
            )
            _, spans = ItemIndex(items["item_id"], items["item_text"], window).search(
                docs["text"]
            )
            yield pa.record_batch({"digest": docs["digest"], "spans": spans})


def _search_by_shuffle(
    docs: DataFrame, items: DataFrame, window: int, text: str
) -> DataFrame:
    def explode_fingerprints(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, F.explode(F.array_distinct("prints")).alias("print"))

    items = items.distinct().withColumn("item", F.monotonically_increasing_id())
    item_fingerprints = map_texts(
        "item_text", partial(_fingerprint_items, window), _FINGERPRINTS_SCHEMA
    )
    items = materialise(with_struct_fields(items, item_fingerprints))
    span_lengths = (
        items.filter("n_words > 0").select(F.least("n_words", F.lit(window))).distinct()
    )
    fingerprint_docs = partial(
        _fingerprint_documents, [span for (span,) in span_lengths.collect()]
    )

    clean_text = F.coalesce(to_valid_utf8(text), F.lit(""))
    texts = (
        docs.select(F.sha2(clean_text, 256), clean_text)
        .toDF("digest", "text")
        .dropDuplicates(["digest"])
    )
    texts = materialise(
        with_struct_fields(
            texts, map_texts("text", fingerprint_docs, _FINGERPRINTS_SCHEMA)
        )
    )
    spans = (
        explode_fingerprints(texts, "digest")
        .join(explode_fingerprints(items, "item"), "print")
        .select("digest", "item")
        .distinct()
        .join(items.select("item", "item_id", "item_text"), "item")
        .join(texts.select("digest", "text"), "digest")
        .mapInArrow(
            partial(_extend_pairs, window), f"digest STRING, spans {_SPANS_SCHEMA}"
        )
        .select("digest", F.explode("spans").alias("span"))
        .groupBy("digest")
        .agg(F.collect_set("span").alias("spans"))
    )

    digest_col = unique_column_name(docs, "_digest")
    result_col = unique_column_name(docs, "_found")
    fields = F.struct(
        "n_words", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    )
    results = (
        texts.join(spans, "digest", "left")
        .select("digest", fields)
        .toDF(digest_col, result_col)
    )
    joined = docs.withColumn(digest_col, F.sha2(clean_text, 256)).join(
        materialise(results), digest_col
    )
    return with_struct_fields(joined, F.col(result_col)).drop(digest_col, result_col)


def _search_by_broadcast(
    docs: DataFrame, items: DataFrame, window: int, text: str
) -> DataFrame:
    ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index = CachedBroadcast(docs.sparkSession, ItemIndex(ids, texts, window))
    schema = f"n_words BIGINT, spans {_SPANS_SCHEMA}"
    return with_struct_fields(
        docs, map_texts(text, lambda texts: index.value.search(texts), schema)
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start position."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        return make_state(
            acc.words + max_end - F.greatest(acc.reach, span.start), max_end
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(spans, make_state(zero, zero), merge_span, lambda acc: acc.words)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark`, which has `item_id` and `text`.

    Words are runs of digits, ASCII letters of either case and non-ASCII characters. A word matches
    if it lies in a copy of `window` consecutive words of an item, or of an entire shorter item.
    There are no false negatives. The added columns are `n_words`, `n_hit`, the matched `spans`
    (word ranges [`start`, `end`) per `item_id`), `item_ids` as sorted strings, and `contaminated`,
    which is true if at least one word and at least `min_percent` percent of all words match.

    Null or empty texts on either side have no words and never match. Duplicate documents each get
    a result, and an id shared by several items is listed once. Items with a null id still match
    but are omitted from `item_ids`. An empty benchmark flags no documents. Long texts are not
    truncated, and the output columns overwrite existing columns of the same name.
    """
    if window < 1:
        raise ValueError("window must be positive")
    item_id = F.col("item_id").cast("string")
    items = benchmark.select(item_id, to_valid_utf8("text")).toDF(
        "item_id", "item_text"
    )
    item_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "item_text")) + _BYTES_PER_ITEM
    )
    can_broadcast = (items.agg(F.sum(item_bytes)).first()[0] or 0) <= broadcast_bytes
    search = _search_by_broadcast if can_broadcast else _search_by_shuffle

    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return (
        search(docs, items, window, text)
        .withColumn("spans", F.sort_array(F.array_distinct("spans")))
        .withColumn("n_hit", _count_covered_words(F.col("spans")))
        .withColumn(
            "item_ids", F.sort_array(F.array_compact(F.array_distinct("spans.item_id")))
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
        )
    )
