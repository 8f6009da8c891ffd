"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.session import materialize, materialize_round


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the least node of its component: (node, component).

    Each round a node takes the least label around it, then the label of
    that label, so that long chains shorten quickly.  Runs until no label
    changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where("a is not null and b is not null").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b")
        near = near.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        new = labels.join(near, "node").select("node", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        new = materialize(new)
        jump = new.select(F.col("node").alias("next"), F.col("next").alias("component"))
        labels = materialize_round(new.join(jump, "next").select("node", "component", "old"))
        if not labels.where("component != old").limit(1).count():
            return labels.select("node", "component")
