"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    of ``edges`` (``a``, ``b``).

    Each pass gives a node the smallest label among its neighbours and then the
    label that this label's own node has, which halves the way to the smallest.
    Passes end when no label changes; each is cut off by a checkpoint.  A node is
    its own neighbour as well, so that one join tells both its old label and the
    new one: every shuffle costs memory on the driver for a while.  Labels are never
    broadcast, as the driver would hold them all.
    """
    ends = F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("near")) for x, y in ("ab", "ba", "aa", "bb")])
    both = edges.select(F.inline(ends)).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("near").alias("component")).checkpoint()
    while True:
        near = labels.select(F.col("node").alias("near"), "component")
        reached = both.join(near.hint("merge"), "near").groupBy("node").agg(
            F.min("component").alias("__new"), F.min(F.when(F.col("node") == F.col("near"), F.col("component"))).alias("__old"))
        jump = labels.select(F.col("node").alias("__new"), F.col("component").alias("__jump"))
        stepped = reached.join(jump.hint("merge"), "__new").select(
            "node", "__old", F.least("__new", "__jump").alias("component")).checkpoint()
        labels = stepped.drop("__old")
        if stepped.where(F.col("component") != F.col("__old")).isEmpty():
            return labels
