"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a, b``): the smallest id reachable from it.

    Every round hangs each tree of the forest below the smallest tree that an
    edge leads to and then shortens the paths, so a few rounds suffice even for
    long chains. Rounds are kept in the shared folder.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a <> b").distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    while True:
        labels = stored(labels, "components")
        root = labels.select(F.col("id").alias("component"), F.col("component").alias("above"))
        far = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        seen = labels.join(far, labels["id"] == far["a"]).select("id", "component", F.least("component", "near").alias("near"))
        # The tree's own root learns the smallest label that any of its nodes has seen.
        hooks = seen.groupBy("component").agg(F.min("near").alias("hook")).join(root, "component").select("component", F.least("hook", "above").alias("hook"))
        moved = labels.join(hooks, "component").select("id", "component", "hook")
        if moved.filter("hook < component").isEmpty():
            return labels
        labels = moved.select("id", F.col("hook").alias("component"))
