"""Compute exact corpus-wide counts of the n-gram ending at each token, without a row per token.

Documents are stored as blocks of tokens. For each n-gram order, every block sends its distinct
n-gram hashes and their local counts to the shards that own them. Each shard sums the counts and
responds in request order, so responses need no keys. Pre-aggregation means an n-gram is shuffled
once per block regardless of its frequency, and the number of shards scales with the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from railbeat.llm.arrays import (
    RaggedArray,
    chain,
    lengths_to_offsets,
    compress_uints,
    iter_equal_runs,
    decompress_uints,
)
from railbeat.llm.frames import materialise
from railbeat.llm.texts import iter_chunk_slices, hash_words

# Document roles. KEPT and DELETED both contribute to the counts; KEPT is also counted separately.
UNCOUNTED, KEPT, DELETED = range(3)

BLOCK_TOKENS = 1_500_000

_MAX_TASKS = 1 << 17
_START, _END = 1, 2
_BLOCK_SCHEMA = (
    "role INT, lengths ARRAY<BIGINT>, size BIGINT, vocabulary BINARY, tokens BINARY"
)
_REQUEST_SCHEMA = "shard BIGINT, block BIGINT, role BIGINT, steps BINARY, counts BINARY"
_RESPONSE_SCHEMA = "shard INT, block BIGINT, counted BINARY, kept BINARY, types BIGINT"


def _delta_encode(keys: np.ndarray) -> bytes:
    return compress_uints(np.diff(keys, prepend=np.uint64(0)))


def _delta_decode(deltas: bytes) -> np.ndarray:
    return np.cumsum(decompress_uints(deltas), dtype=np.uint64)


def _block(role: int, parts: list[tuple[pa.Array, RaggedArray]]) -> pa.RecordBatch:
    ids = pa.concat_arrays([ids for ids, _ in parts])
    hashes = np.concatenate([tokens.values for _, tokens in parts])
    vocabulary, tokens = np.unique(hashes, return_inverse=True)
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "role": pa.array([role], pa.int32()),
            "lengths": [np.concatenate([tokens.lengths for _, tokens in parts])],
            "size": [len(hashes)],
            "vocabulary": [_delta_encode(vocabulary)],
            "tokens": [compress_uints(tokens)],
        }
    )


def _blocks(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        for role in rows["role"].unique().to_pylist():
            role_rows = rows.filter(pc.equal(rows["role"], role))
            buffers[role].append(
                (role_rows["id"], hash_words(role_rows["text"]).padded(_END))
            )
            if sum(len(tokens.values) for _, tokens in buffers[role]) >= limit:
                yield _block(role, buffers.pop(role))
    yield from (_block(role, parts) for role, parts in buffers.items())


def _decode_tokens(block: pa.RecordBatch | pa.Table) -> RaggedArray:
    vocabulary = _delta_decode(block["vocabulary"][0].as_py())
    lengths = block["lengths"][0].values.to_numpy()
    return RaggedArray(
        vocabulary[decompress_uints(block["tokens"][0].as_py())],
        lengths_to_offsets(lengths),
    )


def lag_within_document(
    tokens: RaggedArray, values: np.ndarray, fill_value: float
) -> np.ndarray:
    """Lag `values` by one token, using `fill_value` for the first token of each document."""
    shifted = np.roll(values, 1)
    shifted[tokens.offsets[:-1]] = fill_value
    return shifted


def _ngram_keys(tokens: RaggedArray, order: int) -> np.ndarray:
    keys = tokens.values
    for _ in range(order - 1):
        keys = chain(lag_within_document(tokens, keys, _START), tokens.values)
    return keys


def _build_count_requests(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        keys, counts = np.unique(
            _ngram_keys(_decode_tokens(block), order), return_counts=True
        )
        shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        block_metadata = {name: block[name][0].as_py() for name in ("block", "role")}
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": int(shard_ids[shard_slice.start]),
                    **block_metadata,
                    "steps": _delta_encode(keys[shard_slice]),
                    "counts": compress_uints(counts[shard_slice]),
                }
                for shard_slice in iter_equal_runs(shard_ids)
            ]
        )


def _answers(requests: pa.Table) -> pa.Table:
    counts = [
        decompress_uints(compressed) for compressed in requests["counts"].to_pylist()
    ]
    lengths = np.array([len(request_counts) for request_counts in counts])
    keys = np.concatenate(
        [_delta_decode(deltas.as_py()) for deltas in requests["steps"]]
    )
    key_indices = RaggedArray(
        np.unique(keys, return_inverse=True)[1], lengths_to_offsets(lengths)
    )
    roles = requests["role"].to_numpy()

    def sum_counts(request_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            key_indices.values,
            np.concatenate(counts) * np.repeat(request_mask, lengths),
        )

    total_counts = sum_counts(roles != UNCOUNTED)
    kept_counts = sum_counts(roles == KEPT)
    kept_payloads = [
        compress_uints(kept_counts[indices]) if role == DELETED else None
        for indices, role in zip(key_indices, roles)
    ]
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counted": [
                compress_uints(total_counts[indices]) for indices in key_indices
            ],
            "kept": pa.array(kept_payloads, pa.binary()),
            "types": [np.count_nonzero(total_counts)] + [0] * (len(key_indices) - 1),
        }
    )


def _counts_at_tokens(
    tokens: RaggedArray, responses: pa.Table, order: int, column: str
) -> np.ndarray:
    order_responses = responses.filter(pc.equal(responses["order"], order)).sort_by(
        "shard"
    )
    counts = np.concatenate(
        [
            decompress_uints(compressed)
            for compressed in order_responses[column].to_pylist()
        ],
        dtype=float,
    )
    return counts[np.unique(_ngram_keys(tokens, order), return_inverse=True)[1]]


def _assign_contiguous_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Compact the sparse ids from `monotonically_increasing_id`; also return the block count."""
    partition_id = F.shiftright("block", 33)
    row_index = F.col("block") % (1 << 33)
    stride, count = blocks.agg(F.max(row_index) + 1, F.count("*")).first()
    return blocks.withColumn("block", partition_id * (stride or 0) + row_index), count


def _group_round_robin(rows: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by `id_col`. Each group fills a task, so partition round-robin instead of by hash."""
    rows = rows.withColumn(id_col, F.col(id_col).cast("int"))
    return rows.repartitionById(
        min(max(n_groups, 1), _MAX_TASKS), F.col(id_col)
    ).groupBy(id_col)


@dataclass(frozen=True)
class CorpusSize:
    """The number of documents and tokens in a corpus."""

    documents: int
    tokens: int


@dataclass(frozen=True)
class CountedBlock:
    """A block of whole documents. `counts[n - 1]` is the count of the n-gram ending at each token."""

    ids: pa.Array
    tokens: RaggedArray
    counts: list[np.ndarray]
    corpus: CorpusSize


class NgramCounts:
    """N-gram counts of orders 1 to `order` for a DataFrame with `id`, `role` and `text` columns.

    Text is tokenised on ASCII whitespace with A-Z lowercased, and an end token is appended to each
    document. `block_tokens` limits how many tokens a task holds at once, plus one document.
    """

    def __init__(
        self, rows: DataFrame, order: int, block_tokens: int = BLOCK_TOKENS
    ) -> None:
        self.order = order
        self.id_type = rows.schema["id"].dataType.simpleString()
        schema = f"ids ARRAY<{self.id_type}>, {_BLOCK_SCHEMA}"
        blocks = rows.mapInArrow(partial(_blocks, block_tokens), schema)
        blocks = materialise(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        self._blocks, self._block_count = _assign_contiguous_ids(blocks)

        sizes_by_role = blocks.groupBy("role").agg(
            F.sum(F.size("lengths")), F.sum("size")
        )
        self._sizes = {
            role: CorpusSize(*size) for role, *size in sizes_by_role.collect()
        }
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        shards = max(
            parallelism, self.size(UNCOUNTED, KEPT, DELETED).tokens // block_tokens
        )

        responses = [self._exchange(n, shards) for n in range(1, order + 1)]
        self._answers = reduce(DataFrame.union, responses)
        self.vocabulary_size = responses[0].agg(F.sum("types")).first()[0] or 0

    def _exchange(self, order: int, shards: int) -> DataFrame:
        requests = self._blocks.drop("ids").mapInArrow(
            partial(_build_count_requests, order, shards), _REQUEST_SCHEMA
        )
        responses = _group_round_robin(requests, "shard", shards).applyInArrow(
            _answers, _RESPONSE_SCHEMA
        )
        return materialise(responses.withColumn("order", F.lit(order)))

    def size(self, *roles: int) -> CorpusSize:
        """Return the total document and token counts for the given roles."""
        sizes = [size for role, size in self._sizes.items() if role in roles]
        return CorpusSize(
            sum(size.documents for size in sizes), sum(size.tokens for size in sizes)
        )

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to every block, using counts from both KEPT and DELETED documents."""
        return self._map(
            self._blocks, "counted", self.size(KEPT, DELETED), func, schema
        )

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to the DELETED blocks, using counts from KEPT documents only."""
        deleted_blocks = self._blocks.filter(F.col("role") == DELETED)
        return self._map(deleted_blocks, "kept", self.size(KEPT), func, schema)

    def _map(
        self,
        blocks: DataFrame,
        column: str,
        corpus: CorpusSize,
        func: Callable[[CountedBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        orders = range(1, self.order + 1)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = _decode_tokens(block)
            counts = [
                _counts_at_tokens(tokens, responses, order, column) for order in orders
            ]
            return func(CountedBlock(block["ids"][0].values, tokens, counts, corpus))

        responses = self._answers.select("block", "order", "shard", column).dropna()
        grouped_blocks, grouped_responses = (
            _group_round_robin(rows, "block", self._block_count)
            for rows in (blocks, responses)
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, schema
        )
