"""Connected components of a table of links, by spreading the smallest node number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import written


def connected(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of the links ``a, b``: the smallest node it reaches.

    Each round takes the smallest label among the neighbours and then follows that label to
    its own, so the number of rounds grows with the logarithm of a chain's length. Every
    round is written, which also cuts its lineage. No links give no rows.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "component-links")
    labels = written(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.first("a"), F.min("b")).alias("component"), F.lit(True).alias("moved")),
                     "component-labels")
    while labels.filter("moved").limit(1).count():
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        met = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("component").alias("onward"))
        labels = written(met.join(onward, "label").select(
            "node", F.least("label", "onward").alias("component"),
            (F.least("label", "onward") != F.col("old")).alias("moved")), "component-labels")
    return labels.select("node", "component")
