"""Group near-duplicate embeddings using an exact subspace pigeonhole join.

Identical vectors are deduplicated into one node. Each block of rotated coordinates is shuffled on
its own to grid cells and range-joined within each cell; cells too large for one task are split
into tiles. Full vectors are shuffled for verification only for nodes with a candidate in the tile.
Each pair is assigned to the first block that finds it, so the union of all blocks needs no
deduplication, and tasks emit only counts and spanning edges rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbeat.llm.frames import CachedBroadcast, materialise
from railbeat.llm.groups import with_component_id, with_kept
from railbeat.llm.subspaces import MAX_AXES, Cliques, SubspaceIndex, group_by_dimension
from railbeat.operators.components import connected_components, min_component_labels

_SPACE_KEYS = ("label", "dimensions")
_CELL_KEYS = (*_SPACE_KEYS, "block", "cell")
_TILE_KEYS = (*_CELL_KEYS, "low", "high")
_CELL_ENTRY_SCHEMA = "block BIGINT, point BINARY, cell BIGINT, guest BIGINT"
_LINKS_SCHEMA = "a BIGINT, b BIGINT, links BIGINT"
_PROBED_NODES = 2048
_PROBE_SKEW_THRESHOLD = 8


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _build_nodes(df: DataFrame, min_cosine: float) -> DataFrame:
    """Deduplicate valid rows by label and vector, adding the `copies` count and `clique` id."""
    nodes = materialise(
        df.filter(F.col("label").isNotNull() & _is_finite_nonzero(F.col("vector")))
        .groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "dimensions": F.size("vector")}
        )
    )
    sample = (
        nodes.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(_PROBED_NODES)
        .toArrow()
    )
    cliques = Cliques(
        sample["vector"].combine_chunks(), min_cosine, _PROBE_SKEW_THRESHOLD
    )

    @F.arrow_udf("int")
    def assign_clique(vectors: pa.Array) -> pa.Array:
        return pa.array(cliques.of(vectors))

    return materialise(nodes.withColumn("clique", assign_clique("vector")))


def _assign_cells(
    subspaces: CachedBroadcast[SubspaceIndex],
    axes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for positions, matrix in group_by_dimension(batch["vector"]):
            for block, assignments in enumerate(subspaces.value.cells(matrix, axes)):
                rows, points, cells, replica_mask = assignments
                nodes = batch.drop_columns("vector").take(positions[rows])
                yield pa.record_batch(
                    {
                        **dict(zip(nodes.schema.names, nodes.columns)),
                        "block": np.full(len(rows), block),
                        "point": list(map(bytes, points)),
                        "cell": cells,
                        "guest": replica_mask,
                    }
                )


def _entries(
    nodes: DataFrame, subspaces: CachedBroadcast[SubspaceIndex], tile_rows: int
) -> DataFrame:
    """Assign nodes to grid cells, adding a grid axis each time the largest label group doubles."""
    max_group_size = (
        nodes.groupBy(*_SPACE_KEYS).count().agg(F.max("count")).first()[0] or 0
    )
    axes = min((max_group_size // tile_rows).bit_length(), MAX_AXES)
    node_vectors = nodes.select("node", *_SPACE_KEYS, "clique", "vector")
    schema = f"{node_vectors.drop('vector').schema.toDDL()}, {_CELL_ENTRY_SCHEMA}"
    return materialise(
        node_vectors.mapInArrow(partial(_assign_cells, subspaces, axes), schema)
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cell's entries into buckets and replicate them to their tiles (bucket pairs).

    Buckets of the same clique are not paired. `upper` distinguishes the two sides of a tile.
    """
    bucket_ids = F.sequence(F.lit(0), F.ceil(F.col("count") / tile_rows) - 1)
    buckets = F.transform(
        bucket_ids, lambda bucket_id: F.struct("clique", bucket_id.alias("part"))
    )
    cell_buckets = materialise(
        entries.groupBy(*_CELL_KEYS, "clique")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(
            F.flatten(F.collect_list(buckets)).alias("parts"),
            F.sum("count").alias("count"),
        )
        .filter("count > 1")
    )
    n_buckets = F.size(
        F.filter("parts", lambda bucket: bucket.clique == F.col("clique"))
    )
    own_bucket = F.struct("clique", "part").alias("own")
    return (
        entries.join(cell_buckets, list(_CELL_KEYS))
        .withColumn("part", F.pmod(F.xxhash64("node"), n_buckets))
        .select(
            "node",
            "point",
            "guest",
            *_CELL_KEYS,
            own_bucket,
            F.explode("parts").alias("other"),
        )
        .filter("own.clique = 0 OR own.clique != other.clique")
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .withColumn("upper", F.col("own") == F.col("high"))
        .withColumn("lower", F.col("own") == F.col("low"))
        .drop("own", "other")
    )


def _iter_candidate_pairs(
    subspaces: SubspaceIndex, tile: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the in-range pairs assigned to this tile, in chunks of (rows, columns, pair mask)."""
    points = np.frombuffer(b"".join(tile["point"].to_numpy()), np.float32).reshape(
        len(tile), -1
    )
    lower, upper = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("lower", "upper")
    )
    replica_mask = tile["guest"].to_numpy().astype(np.uint8)
    is_cross_bucket = not np.array_equal(lower, upper)
    dimensions = tile["dimensions"][0].as_py()
    for a, b, pair_mask in subspaces.candidates(points, lower, upper, dimensions):
        pair_mask &= (replica_mask[a, None] & replica_mask[b] == 0) & (
            is_cross_bucket or a[:, None] < b
        )
        row_mask = pair_mask.any(axis=1)
        col_mask = pair_mask.any(axis=0)
        if row_mask.any():
            yield a[row_mask], b[col_mask], pair_mask[np.ix_(row_mask, col_mask)]


def _range_join_tile(subspaces: SubspaceIndex, tile: pa.Table) -> pa.Table:
    """Filter a tile to the entries that have at least one candidate in range."""
    has_candidate = np.zeros(len(tile), bool)
    for a, b, _ in _iter_candidate_pairs(subspaces, tile):
        has_candidate[a] = has_candidate[b] = True
    return tile.filter(has_candidate)


def _verify_tile(subspaces: SubspaceIndex, tile: pa.Table) -> pa.Table:
    """Verify candidates and return each linked node's link count and tile-local component root."""
    nodes, copies = (tile[name].to_numpy() for name in ("node", "copies"))
    ((_, matrix),) = group_by_dimension(tile["vector"].combine_chunks())
    link_counts = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for a, b, pair_mask in _iter_candidate_pairs(subspaces, tile):
        pair_mask &= subspaces.links(matrix[a], matrix[b], tile["block"][0].as_py())
        link_counts[a] += pair_mask @ copies[b]
        link_counts[b] += copies[a] @ pair_mask
        rows, columns = np.nonzero(pair_mask & (root[a, None] != root[b]))
        root = min_component_labels(root[a[rows]], root[b[columns]], len(tile))[root]
    return pa.table({"a": nodes, "b": nodes[root], "links": link_counts}).filter(
        link_counts > 0
    )


def _similarity_join(
    nodes: DataFrame, subspaces: CachedBroadcast[SubspaceIndex], tile_rows: int
) -> DataFrame:
    """Return, per tile, each linked node `a` with its component root `b` and its `links` count."""
    tiles = _assign_tiles(_entries(nodes, subspaces, tile_rows), tile_rows)
    # Repartition explicitly, or Spark would keep all tiles of a cell in the task that produced them.
    candidates = materialise(
        tiles.repartition(*_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _range_join_tile(subspaces.value, tile), tiles.schema
        )
    )
    return materialise(
        candidates.join(nodes.select("node", "copies", "vector"), "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(lambda tile: _verify_tile(subspaces.value, tile), _LINKS_SCHEMA)
    )


def similar_vector_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    block_width: int = 8,
    tile_rows: int = 16_384,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Group near-duplicate vectors and return each row's key, `n_links`, `component_id` and `kept`.

    Rows with the same `label` (or any rows, if `label` is None) are linked if their double-precision
    cosine similarity is at least `min_cosine`. There are no false negatives. `component_id` is the
    minimum key in the connected component, and the row with that key is marked `kept`.
    `block_width` and `tile_rows` affect only performance.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different dimensions are not compared. Duplicate rows are linked
    to each other, and empty input gives empty output. A null key is kept only if its group has no
    other key. No other columns are read.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    df = vectors.select(key, vector, label or F.lit(0)).toDF("id", "vector", "label")
    nodes = _build_nodes(df, min_cosine)
    subspaces = CachedBroadcast(
        vectors.sparkSession, SubspaceIndex(min_cosine, block_width)
    )
    edges = _similarity_join(nodes, subspaces, tile_rows)

    clique_keys = [*_SPACE_KEYS, "clique"]
    clique_aggs = [F.sum("copies").alias("in_clique"), F.min("node").alias("hub")]
    cliques = materialise(
        nodes.filter("clique > 0").groupBy(clique_keys).agg(*clique_aggs)
    )
    members = materialise(
        nodes.join(cliques, clique_keys).select("node", "hub", "in_clique")
    )
    components = connected_components(
        edges.select("a", "b").union(members.select("node", "hub"))
    )

    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("in_clique", "copies") - 1
    vector_results = materialise(
        with_component_id(components, nodes)
        .join(link_counts, "node", "left")
        .join(members, "node", "left")
        .select("label", "vector", "component_id", n_links.alias("n_links"))
    )
    grouped = with_kept(df.join(vector_results, ["label", "vector"], "left")).fillna(
        0, "n_links"
    )
    return grouped.select(F.col("id").alias(key), "n_links", "component_id", "kept")
