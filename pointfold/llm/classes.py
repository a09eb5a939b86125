"""Connected component labeling for deduplicated records, shared by both similarity joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.operators.components import connected_components
from pointfold.operators.layout import salted_join
from pointfold.workspace import materialize


def with_component_id(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes`` (node, first_id, ...): the minimum ``first_id`` in each connected component."""
    components = connected_components(links)
    grouped = components.join(nodes.select("node", "first_id"), "node").groupBy(
        "component"
    )
    component_ids = materialize(
        grouped.agg(F.min("first_id").alias("component_id"), F.count("*").alias("size"))
    )
    labels = salted_join(components, component_ids, ["component"], count="size").select(
        "node", "component_id"
    )
    return nodes.join(labels, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
