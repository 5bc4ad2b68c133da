"""Groups of rows connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.sources.tables import stage_table


def connected(links: DataFrame, folder: str) -> DataFrame:
    """node, label of every node in ``links`` (``a, b``): nodes connected by
    links, over any number of others, share the lowest node as their label.

    In each step a node takes the lowest label among its neighbours, and then
    that label's own label, so labels travel twice as far every time.  Each
    step's labels are kept as a table under ``folder``."""
    edges = links.select("a", "b").union(links.select("b", "a"))
    lowest = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label"))
    labels = stage_table(lowest, f"{folder}/0")
    step, changed = 0, True
    while changed:
        step += 1
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("low"))
        target = labels.select(F.col("node").alias("low"), F.col("label").alias("jump"))
        moved = lower.join(target, "low", "left").select("node", F.least("low", "jump").alias("label"), "old")
        labels = stage_table(moved, f"{folder}/{step}")
        changed = not labels.where("label < old").isEmpty()
        labels = labels.select("node", "label")
    return labels
