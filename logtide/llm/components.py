"""Connected components of a graph that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.scratch import settle


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Each round a node takes the smallest label among its neighbours, then the
    label which that one had, so labels travel twice as far every time.
    Every round is a stored table.  Keep the links of any one node few:
    chains or trees instead of stars.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        nearest = (
            labels.select("node", "component", F.col("component").alias("before"))
            .unionByName(near.withColumn("before", F.lit(None).cast("long")))
            .groupBy("node")
            .agg(F.min("component").alias("component"), F.max("before").alias("before"))
        )
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = settle(
            nearest.join(further, "component").select("node", F.least("component", "further").alias("component"), "before"), "labels"
        )
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels
