"""Label connected components by their smallest member ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbeat.llm.frames import materialise


def with_component_id(components: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add `component_id`: the minimum `first_id` in each node's component, or its own if isolated."""
    linked_nodes = materialise(
        components.join(nodes.select("node", "first_id"), "node")
    )
    component_ids = materialise(
        linked_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    node_labels = linked_nodes.join(component_ids, "component").select(
        "node", "component_id"
    )
    labelled_nodes = nodes.join(node_labels, "node", "left")
    return labelled_nodes.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def with_kept(df: DataFrame) -> DataFrame:
    """Fill null `component_id` values with `id`, and flag rows where the two match as `kept`."""
    df = df.withColumn("component_id", F.coalesce("component_id", "id"))
    return df.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
