"""Group near-duplicate documents using circulant MinHash LSH and exact Jaccard similarity.

The result is the same as verifying every pair in every LSH bucket, but the pairs within a bucket
are never enumerated:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each bucket member is verified against the bucket's leader, its most central member. This fully
   resolves buckets of two, and connects a cluster of duplicates with about one comparison per node.
3. If a bucket's other members are still in different groups, an exact prefix filter generates
   candidate pairs, which are also verified. Skewed shingles are salted and processed in small
   partitions first, so groups merged early need not be compared in later, larger partitions.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.llm.frames import (
    Fields,
    CachedBroadcast,
    map_texts,
    materialise,
    with_struct_fields,
)
from railbeat.llm.groups import with_component_id, with_kept
from railbeat.llm.minhash import CirculantMinHash, shingle_sets
from railbeat.llm.prefix_filter import (
    find_cross_group_prefixes,
    possible_pairs,
    build_prefixes,
    meets_jaccard_threshold,
)
from railbeat.operators.components import connected_components, extend_components
from railbeat.operators.joins import join_salted

_SKETCH = "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"

# Below this many sets per shingle, extra passes cost more than the comparisons they avoid.
_FIRST_CROWD = 2048
_CROWD_GROWTH = 8


def _compute_sketches(
    minhash: CachedBroadcast[CirculantMinHash], words: int, texts: pa.Array
) -> Fields:
    sets = shingle_sets(texts, words)
    digests = [blake2b(shingles, digest_size=16).digest() for shingles in sets]
    return sets.lengths, digests, minhash.value.buckets(sets).to_arrow()


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct shingle set, with a `source` document to recompute it from."""
    return materialise(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.min(F.struct("id", "text_hash")).alias("source"),
            F.first("n_shingles").alias("size"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return the non-leader members of every shared bucket, each with its bucket's `leader`.

    An original shares more buckets with its edited copies than they share with each other, so the
    leader is the member with the largest total bucket size.
    """
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialise(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    members = materialise(node_buckets.join(shared_buckets, "bucket"))
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    leader = F.max(F.struct("company", "node", "size")).alias("leader")
    leaders = materialise(
        members.join(centrality, "node").groupBy("bucket").agg(leader)
    )
    return materialise(members.join(leaders, "bucket").filter("node != leader.node"))


def _recompute_shingle_sets(
    rows: DataFrame, nodes: DataFrame, candidate_nodes: DataFrame, words: int
) -> DataFrame:
    """Recompute `shingles` for `candidate_nodes` from their source texts."""
    sources = nodes.join(candidate_nodes, "node", "semi").select(
        "node", "size", "source"
    )
    texts = rows.select(F.struct("id", "text_hash").alias("source"), "text")
    source_texts = texts.join(sources, "source").dropDuplicates(["source"])
    shingles = map_texts(
        "text",
        lambda texts: [shingle_sets(texts, words).to_arrow()],
        "shingles ARRAY<BIGINT>",
    )
    return materialise(
        source_texts.select("node", "size", shingles.shingles.alias("shingles"))
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs `(a, b)` whose full sets meet the Jaccard threshold. `b` may be skewed."""
    sets_a, sets_b = (
        sets.select("node", "shingles").toDF(side, f"of_{side}") for side in "ab"
    )
    joined = join_salted(pairs, sets_b, ["b"], row_id="a").join(sets_a, "a")
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    is_similar = meets_jaccard_threshold(
        overlap, F.size("of_a"), F.size("of_b"), min_percent
    )
    return materialise(joined.filter(is_similar).select("a", "b"))


def _with_group(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("group", F.coalesce("component", "node")).drop("component")


def _find_unresolved_nodes(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Return `node` and `group` for followers sharing a bucket with a follower of another group."""
    grouped = _with_group(followers.select("bucket", "node"), components)
    has_multiple_groups = (F.min("group") != F.max("group")).alias("mixed")
    buckets = materialise(
        grouped.groupBy("bucket").agg(has_multiple_groups).filter("mixed")
    )
    return materialise(
        grouped.join(buckets, "bucket").select("node", "group").distinct()
    )


def _resolve_components(
    components: DataFrame, unresolved: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Extend `components` with the remaining similarity edges among the `unresolved` nodes."""
    prefixes = build_prefixes(sets.join(unresolved, "node"), min_percent)
    rows_per_salt = _FIRST_CROWD
    while True:
        cross_group_prefixes = find_cross_group_prefixes(prefixes, rows_per_salt)
        edges = _verify_pairs(
            materialise(possible_pairs(cross_group_prefixes, min_percent)),
            sets,
            min_percent,
        )
        if not edges.isEmpty():
            components = materialise(extend_components(components, edges))
        pending = cross_group_prefixes.filter("salts > 1").drop("largest", "salts")
        if pending.isEmpty():
            return components
        prefixes = _with_group(pending, components)
        rows_per_salt = rows_per_salt * _CROWD_GROWTH


def _build_components(
    rows: DataFrame, nodes: DataFrame, words: int, min_percent: int
) -> DataFrame:
    followers = _bucket_memberships(nodes)
    candidate_nodes = followers.select(
        F.explode(F.array("node", "leader.node")).alias("node")
    ).distinct()
    sets = _recompute_shingle_sets(rows, nodes, candidate_nodes, words)

    size = F.col("size")
    leader_size = F.col("leader.size")
    size_filtered = followers.filter(
        meets_jaccard_threshold(
            F.least(size, leader_size), size, leader_size, min_percent
        )
    )
    leader_pairs = materialise(
        size_filtered.select("node", "leader.node").toDF("a", "b").distinct()
    )
    components = materialise(
        connected_components(_verify_pairs(leader_pairs, sets, min_percent))
    )

    unresolved = _find_unresolved_nodes(followers, components)
    return (
        components
        if unresolved.isEmpty()
        else _resolve_components(components, unresolved, sets, min_percent)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 32,
    band_rows: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates and return each document's key, `n_shingles`, `component_id` and `kept`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Documents are linked if the
    Jaccard similarity of their shingle sets is at least `min_percent`. `component_id` is the minimum
    key in the connected component, and the document with that key is `kept`. Links have no false
    positives. With the default bands, the false negative rate is three in a million for pairs at
    exactly 80 percent similarity, and far lower for more similar pairs.

    Null or blank texts have no shingles and are never linked. Duplicate rows each get the same
    result. A row with a null key is linked like any other, but is kept only if every key in its
    group is null. Empty input returns no rows. Very long texts are compared without truncation.
    Only the key and text columns are read.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and min_percent must be between 1 and 100"
        )
    rows = docs.select(key, text, F.xxhash64(text)).toDF("id", "text", "text_hash")
    sketch_fn = partial(
        _compute_sketches,
        CachedBroadcast(docs.sparkSession, CirculantMinHash(bands, band_rows)),
        shingle_words,
    )
    sketches = materialise(
        with_struct_fields(rows, map_texts("text", sketch_fn, _SKETCH)).drop("text")
    )
    nodes = _deduplicate_shingle_sets(sketches)
    labelled_nodes = with_component_id(
        _build_components(rows, nodes, shingle_words, min_percent), nodes
    )
    grouped = sketches.join(
        materialise(labelled_nodes.select("digest", "component_id")), "digest", "left"
    )
    return with_kept(grouped).select(
        F.col("id").alias(key), "n_shingles", "component_id", "kept"
    )
