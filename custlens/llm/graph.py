"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its least node.

    Each round takes over the least label among the neighbours and then the
    label of that label, so distances halve. Labels are written to the shared
    folder after every round. An empty table has no components.
    """
    pairs = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(
        pairs.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels"
    )
    while True:
        near = (
            pairs.join(labels, pairs["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        labels = materialize(
            lower.join(jump, "next").select("node", "before", F.least("next", "beyond").alias("component")), "labels"
        )
        if labels.where("component < before").isEmpty():
            return labels.select("node", "component")
