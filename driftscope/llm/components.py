"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftscope.session import materialize


def top_labels(labels: DataFrame) -> DataFrame:
    """``labels`` (node, component), followed from label to label up to nodes that are their own."""
    while True:
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = materialize(labels.join(onward, "component").select(
            "node", F.col("further").alias("component"), (F.col("further") < F.col("component")).alias("moved")))
        labels = jumped.select("node", "component")
        if jumped.where("moved").isEmpty():
            return labels


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that a link (a, b) names.

    ``component`` is the smallest node that links reach.  Each turn merges a
    node with the smallest of its neighbours.  Only links between nodes that
    are still apart go on to the next turn, once each, so a dense group costs
    one pass over its links.  Only one number a turn comes to the caller.
    Null ends are ignored, and repeated links and loops change nothing.
    """
    links = materialize(links.where("a IS NOT NULL AND b IS NOT NULL").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    while True:
        ends = links.select("a", F.col("a").alias("node")).union(links.select("a", "b"))
        labels = top_labels(materialize(ends.groupBy("node").agg(F.min("a").alias("component"))))
        a, b = (labels.select(F.col("node").alias(end), F.col("component").alias(f"top_{end}")) for end in "ab")
        links = materialize(links.join(a, "a").join(b, "b").where("top_a <> top_b").select(
            F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b")).distinct())
        found = labels if found is None else relabelled(found, labels)
        if links.isEmpty():
            return found


def relabelled(components: DataFrame, merged: DataFrame) -> DataFrame:
    """``components`` (node, component) after some of them were ``merged`` (node, component)."""
    merged = merged.select(F.col("node").alias("old"), F.col("component").alias("new"))
    return materialize(components.join(merged, F.col("component") == F.col("old"), "left")
                       .select("node", F.coalesce("new", "component").alias("component")))
