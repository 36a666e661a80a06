"""Connected components of a link table, by spreading minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.anchors import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a`` and ``b``), as ``node, component``.

    Each round points every node at the smallest label next to it and then
    at that label's own label, so long chains shrink by half or more.
    Rounds end when no label changes.  Each one is written to the shared
    checkpoint folder; a node with very many links is combined map-side.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.col("a").alias("old"), F.least("a", "b").alias("component"))
    while True:
        labels = stored(labels, "labels")
        if labels.where("component <> old").isEmpty():
            return labels.select("node", "component")
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("next"))
        labels = (labels.join(near, "node").select("node", "component", F.least("component", "near").alias("near"))
                  .join(jump, "near").select("node", F.col("component").alias("old"), F.least("near", "next").alias("component")))
