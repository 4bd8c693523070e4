"""Pack tokenised documents into fixed-length sequences with almost no padding.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan is
broadcast, and each piece's placement is looked up by its length and its rank within that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.llm.arrays import lengths_to_offsets, concat_ranges
from railbeat.llm.frames import (
    CachedBroadcast,
    with_group_row_number,
    materialise,
    unique_column_name,
    to_valid_utf8,
    with_struct_fields,
)
from railbeat.llm.patterns import PlacementIndex, plan_packing
from railbeat.llm.pretokens import CachedTokenizer
from railbeat.llm.texts import iter_chunk_slices

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, ids BINARY"


def _tokenize_and_split(
    tokenizer: CachedBroadcast[CachedTokenizer],
    limit: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        token_ids = tokenizer.value.encode(rows["text"]).padded(end_id)
        piece_counts = (token_ids.lengths + limit - 1) // limit
        doc_indices = np.repeat(np.arange(len(rows)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_ids.lengths[doc_indices] - piece_indices * limit, limit
        )
        buffers = (4 * lengths_to_offsets(lengths)).astype(
            np.int32
        ), token_ids.values.astype("<u4", copy=False)
        binary_ids = pa.Array.from_buffers(
            pa.binary(), len(doc_indices), [None, *map(pa.py_buffer, buffers)]
        )
        yield pa.record_batch(
            {
                "id": rows["id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * limit,
                "length": lengths,
                "ids": binary_ids,
            }
        )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split it only if it exceeds `sequence_length`.

    Each output row has the document key, a zero-based `piece` index, `start` and `length` in tokens,
    and `ids` as little-endian uint32 values. A null or empty text yields one piece containing only
    `end_id`. Duplicate rows and rows with a null key each get their own pieces. Long texts are never
    truncated, empty input returns no rows, and only the key and text columns are read.
    """
    rows = docs.select(key, to_valid_utf8(text)).toDF("id", "text")
    tokenizer = CachedBroadcast(docs.sparkSession, CachedTokenizer(tokenizer_file))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    pieces = rows.mapInArrow(
        partial(_tokenize_and_split, tokenizer, sequence_length, end_id), schema
    )
    return pieces.withColumnRenamed("id", key)


def pack_pieces(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, key: str = "doc_id"
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based and contiguous.

    Ties between pieces of equal length are broken by the hash of their key and `piece`, so the
    result does not depend on input order or partitioning. Empty input returns no rows. Existing
    `sequence_id` and `offset` columns are overwritten. Raises ValueError if any `length` is null or
    not between 1 and `sequence_length`.
    """
    pieces = materialise(pieces)
    length_bin = F.when(
        F.col("length").between(1, sequence_length), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have 1 to {sequence_length} tokens"
        )
    placement_index = CachedBroadcast(
        pieces.sparkSession, PlacementIndex(plan_packing(histogram))
    )

    @F.arrow_udf("sequence_id BIGINT, offset BIGINT")
    def lookup_placements(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        placements = placement_index.value.place(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    rank_col = unique_column_name(pieces, "_rank")
    ranked = with_group_row_number(pieces, "length", [key, "piece"], rank_col)
    return with_struct_fields(ranked, lookup_placements("length", rank_col)).drop(
        rank_col
    )


def assemble_sequences(packed_pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its `length`, `ids` and `pieces` (offset, key and index)."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", key, "piece", "ids"))
    ).alias("parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
