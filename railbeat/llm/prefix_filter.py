"""Prefix filtering for set similarity joins (Xiao et al., "PPJoin", 2008).

Generates candidate pairs without a cross join. When each set's shingles are sorted from rarest to
most frequent, two similar sets must share a shingle in their prefixes. Sets that share only
boilerplate overlap outside their prefixes and are never paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbeat.llm.frames import materialise


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check whether the set sizes and overlap give a Jaccard similarity of at least `min_percent`."""
    return (100 + min_percent) * overlap.cast("long") >= min_percent * (
        size.cast("long") + other_size
    )


def build_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the shingles that could be a set's first match with a similar set in another group.

    `sets` has columns `node`, `group`, `size` and `shingles`. The output's `remaining` counts the
    set's cross-group shingles from that position on. It is an upper bound on the overlap, and stays
    valid after groups merge.
    """
    exploded = sets.select(
        "node", "group", "size", F.explode("shingles").alias("shingle")
    )
    cross_group_shingles = materialise(
        exploded.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("group") != F.max("group")).alias("bridges"),
        )
        .filter("bridges")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    return materialise(
        exploded.join(cross_group_shingles, "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("remaining") >= min_percent * F.col("size"))
        .select("shingle", "node", "group", "size", "remaining")
    )


def find_cross_group_prefixes(prefixes: DataFrame, crowd: int) -> DataFrame:
    """Return prefix rows whose shingle spans multiple groups, with that shingle's `largest` group.

    `salts` is the number of salt values needed to split the rows outside the largest group into
    partitions of at most about `crowd` rows each.
    """
    other_groups_size = F.sum("count") - F.max("count")
    shingle_stats = (
        prefixes.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("group", F.struct("count", "group")).alias("largest"),
            F.ceil(other_groups_size / crowd).alias("salts"),
        )
    )
    return materialise(
        prefixes.join(materialise(shingle_stats.filter("salts > 0")), "shingle")
    )


def possible_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return cross-group candidate pairs `(a, b)` that share a shingle and salt.

    `prefixes` is the output of `find_cross_group_prefixes`. No candidate is missed for a shingle with
    a single salt. Members of a shingle's largest group are joined only with other groups, which
    avoids self-joining a large cluster of duplicates.
    """
    prefixes = prefixes.withColumn(
        "salt", F.pmod(F.xxhash64("node", "shingle"), F.col("salts"))
    )
    size = F.col("size")
    outside_largest = F.col("group") != F.col("largest")
    # The smaller set in a pair needs at least the overlap it would need with a set of equal size.
    smaller_side = prefixes.filter(
        meets_jaccard_threshold(F.col("remaining"), size, size, min_percent)
    )

    def join_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
        max_overlap = F.least("a.remaining", "b.remaining")
        return (
            left.alias("a")
            .join(right.alias("b"), ["shingle", "salt"])
            .filter("a.group != b.group AND (a.size, a.node) < (b.size, b.node)")
            .filter(
                meets_jaccard_threshold(
                    max_overlap, F.col("a.size"), F.col("b.size"), min_percent
                )
            )
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        )

    other_group_pairs = join_candidates(smaller_side.filter(outside_largest), prefixes)
    return other_group_pairs.union(
        join_candidates(
            smaller_side.filter(~outside_largest), prefixes.filter(outside_largest)
        )
    ).distinct()
