"""Exact token counts using a two-tier, map-side cache.

The first tier is a broadcast hash table with the token counts of frequent pre-tokens. Misses fall
through to the second, a per-worker cache in front of the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.llm.frames import (
    Fields,
    CachedBroadcast,
    map_texts,
    to_valid_utf8,
    with_struct_fields,
)
from railbeat.llm.hash_table import ABSENT, HashTable
from railbeat.llm.pretokens import CachedTokenizer
from railbeat.llm.texts import iter_chunk_slices

_FREQUENCY_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("hash", "length", "uses")]
)
_COUNTING_TASKS = 8
_COUNT_BUFFER_FACTOR = 4


def _top_pretokens(partial_counts: list[pa.Table], count: int) -> pa.Table:
    combined = pa.concat_tables([_FREQUENCY_SCHEMA.empty_table(), *partial_counts])
    totals = combined.group_by(["hash", "length"], use_threads=False).aggregate(
        [("uses", "sum")]
    )
    ranked = totals.rename_columns({"uses_sum": "uses"}).sort_by(
        [("uses", "descending")]
    )
    return ranked.select(_FREQUENCY_SCHEMA.names)[:count]


def _count_pretokens(
    tokenizer: CachedBroadcast[CachedTokenizer],
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for texts in (
        batch[0][chunk] for batch in batches for chunk in iter_chunk_slices(batch[0])
    ):
        pretokens = tokenizer.value.split(texts)
        hashes = pretokens.hashes.values.view(np.int64)
        hashes, first_indices, frequencies = np.unique(
            hashes, return_index=True, return_counts=True
        )
        lengths = tokenizer.value.lengths(pretokens)[first_indices]
        partial_counts.append(
            pa.table([hashes, lengths, frequencies], schema=_FREQUENCY_SCHEMA)
        )
        if sum(map(len, partial_counts)) > _COUNT_BUFFER_FACTOR * count:
            partial_counts = [_top_pretokens(partial_counts, count)]
    yield from _top_pretokens(partial_counts, count).to_batches()


def build_token_length_cache(
    texts: DataFrame,
    tokenizer: CachedBroadcast[CachedTokenizer],
    max_entries: int,
    probed_rows: int,
) -> HashTable:
    """Build the first-tier cache from the most frequent pre-tokens in about `probed_rows` sampled texts.

    A fixed number of tasks each return at most `max_entries` pre-tokens, which bounds the data
    collected to the driver. The overall top `max_entries` are cached.
    """
    sample_df = texts.sample(min(1.0, probed_rows / max(texts.count(), 1)), seed=0)
    partial_counts = sample_df.repartition(_COUNTING_TASKS).mapInArrow(
        partial(_count_pretokens, tokenizer, max_entries),
        "hash BIGINT, length BIGINT, uses BIGINT",
    )
    frequent = _top_pretokens(
        [partial_counts.toArrow().cast(_FREQUENCY_SCHEMA)], max_entries
    )
    cache = HashTable(len(frequent))
    cache.add(
        frequent["hash"].to_numpy().view(np.uint64), frequent["length"].to_numpy()
    )
    return cache


def _count(
    tokenizer: CachedBroadcast[CachedTokenizer],
    frequent: CachedBroadcast[HashTable],
    texts: pa.Array,
) -> Fields:
    pretokens = tokenizer.value.split(texts)
    lengths = frequent.value.get(pretokens.hashes.values)
    cache_misses = np.flatnonzero(lengths == ABSENT)
    lengths[cache_misses] = tokenizer.value.lengths(pretokens.at(cache_misses))
    return pretokens.hashes.sums(
        pretokens.ends - pretokens.starts
    ), pretokens.hashes.sums(lengths)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 512,
    text: str = "text",
    table_entries: int = 1 << 17,
    probed_rows: int = 8192,
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length), `n_tokens` and `over_limit` (`n_tokens` > `limit`) per text.

    Counts match the `tokenizers` library for `tokenizer_file`, without adding special tokens; a
    special token that appears in a text counts as one. `table_entries` and `probed_rows` set the
    capacity and sample size of the first-tier cache, and affect only performance.

    Null and empty texts have zero bytes and tokens. Duplicate rows are each counted, and long texts
    are not truncated. Empty input produces empty output, and output columns overwrite existing
    columns of the same name.
    """
    spark = docs.sparkSession
    tokenizer = CachedBroadcast(spark, CachedTokenizer(tokenizer_file))
    texts = docs.select(to_valid_utf8(text).alias("text"))
    length_cache = CachedBroadcast(
        spark, build_token_length_cache(texts, tokenizer, table_entries, probed_rows)
    )
    count_batch = partial(_count, tokenizer, length_cache)
    counts_df = with_struct_fields(
        docs, map_texts(text, count_batch, "n_bytes BIGINT, n_tokens BIGINT")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
