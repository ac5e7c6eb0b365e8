"""Connected components of an edge table, without bringing edges to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchkin.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges (a, b)`` with the smallest node that it is connected to: ``node, component``.

    Each round gives a node the smallest label around it and then that label's
    own label, so path lengths at least halve. Ends when a round changes nothing.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select(F.col("b"), F.col("a"))).distinct()
    both = cut_lineage(both)
    labels = cut_lineage(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")))
    while True:
        around = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        lower = labels.join(around, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        nearer = cut_lineage(lower.join(jump, "component", "left").select("node", "old", F.least("component", F.coalesce("further", "component")).alias("component")))
        labels = nearer.select("node", "component")
        if nearer.filter("component < old").isEmpty():
            return labels
