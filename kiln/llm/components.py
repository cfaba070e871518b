"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.text import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of a link ``a, b``; the component is its smallest node.

    Each round gives every node the smallest label among its neighbours and then that
    label's own label, so long chains shorten quickly.  Labels are written to the shared
    checkpoint folder after each round.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    edges = scratch_table(spark, both, "component_links")
    nearest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = scratch_table(spark, nearest.select("node", F.least("node", "near").alias("component")), "component_labels")
    while True:
        reached = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(reached, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("before")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = lower.join(jump, "next").select("node", F.least("next", "beyond").alias("component"), "before")
        written = scratch_table(spark, moved, "component_labels")
        labels = written.select("node", "component")
        if written.where("component <> before").isEmpty():
            return labels
