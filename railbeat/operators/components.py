"""Connected components by randomised contraction.

Each pass ranks the nodes by a new hash and merges each into the lowest-ranked node known to be
connected to it (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Using direct neighbours alone would remove a constant fraction of the nodes per pass. This version
processes tens of thousands of sorted edges at a time, so it converges in two or three passes when
edges connect nodes that sort close together, such as timestamps. Partitions are coalesced as the
graph shrinks, because a task with only a few edges would merge very few nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.sources.folders import materialize

_EDGES_PER_TASK = 1 << 16
_BATCHES_PER_CHUNK = 8


def min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the lowest node reachable through the edges (a, b)."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _find_local_representatives(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoint_ranks = pd.concat(
            [edges.set_index(end)[f"rank_{end}"] for end in ("a", "b")]
        )
        ranks = endpoint_ranks[~endpoint_ranks.index.duplicated()].sort_values(
            kind="stable"
        )
        nodes = ranks.index
        root = min_component_labels(
            nodes.get_indexer(edges.a), nodes.get_indexer(edges.b), len(nodes)
        )
        yield pd.DataFrame(
            {"node": nodes, "leader": nodes[root], "rank": ranks.to_numpy()[root]}
        )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {f"rank_{end}": F.xxhash64(F.lit(seed), end) for end in ("a", "b")}
        )
        .mapInPandas(
            _find_local_representatives,
            f"node {node_type}, leader {node_type}, rank BIGINT",
        )
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("component"))
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    canonical = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical.distinct().orderBy("a", "b")


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges `(a, b)` with numeric or string node ids.

    Returns `node` and `component`, the id of a representative node in that component. Nodes with
    no edge to another node are omitted.
    """
    mappings = []
    edges = materialize(_canonicalize_edges(edges))
    while num_edges := edges.count():
        edges = edges.coalesce(ceil(num_edges / _EDGES_PER_TASK))
        representatives = materialize(_find_representatives(edges, seed=len(mappings)))
        mappings.append(representatives)
        edges = materialize(
            _canonicalize_edges(
                _relabel(_relabel(edges, "a", representatives), "b", representatives)
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for representatives in reversed(mappings):
        labels = _relabel(representatives, "component", labels)
    return labels.select("node", "component")


def extend_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update a `connected_components` result with new edges `(a, b)`.

    Existing components are contracted to single nodes, so only the new edges are traversed.
    """
    contracted_edges = _relabel(_relabel(edges, "a", components), "b", components)
    merged = materialize(connected_components(contracted_edges))
    new_nodes = merged.join(components, "node", "anti")
    return new_nodes.unionByName(_relabel(components, "component", merged))
