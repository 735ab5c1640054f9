"""Connected components of a link table, by spreading the smallest id and jumping along it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a and b); a component is named by its smallest node.

    Each step takes the smallest label among a node's neighbours, then the label of that label, so long
    chains shrink by half at a time.  Every step is checkpointed; only a count comes to the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
            .join(labels.withColumnRenamed("component", "old"), "node")
            .select("node", "old", F.least("near", "old").alias("near"))
        )
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        step = near.join(jump, "near").select("node", "old", F.least("near", "far").alias("component")).checkpoint()
        labels = step.select("node", "component")
        if not step.where("component < old").limit(1).count():
            return labels
