"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattline.llm.staging import in_few_files, staged


def connected(links: DataFrame) -> DataFrame:
    """Label every node of the ``links`` (columns ``a`` and ``b``) with its component.

    Returns ``node`` and ``component``, the smallest node that links reach.  Every round gives
    each node, and the node it is labelled with, the smallest label around it, and then follows
    that label's own label.  So long chains of links need few rounds too.  Rounds are written to
    shared storage.  The links are read twice, first to count them.
    """
    size = 2 * links.count()
    both = staged(in_few_files(links.select("a", "b").union(links.select("b", "a")).distinct(), size), "links")
    labels = staged(in_few_files(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), size), "labels")
    while True:
        around = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        nearer = labels.join(around, "node").select("node", "component", F.least("component", "near").alias("near"))
        told = F.array(
            F.struct("node", F.col("component").alias("was"), "near"),
            F.struct(F.col("component").alias("node"), F.when(F.lit(False), F.col("component")).alias("was"), "near"),
        )
        nearest = nearer.select(F.explode(told).alias("told")).select("told.*").groupBy("node").agg(F.max("was").alias("was"), F.min("near").alias("near"))
        ahead = labels.select(F.col("node").alias("near"), F.col("component").alias("ahead"))
        moved = staged(in_few_files(nearest.join(ahead, "near").select("node", "was", F.least("near", "ahead").alias("component")), size), "labels")
        labels = moved.select("node", "component")
        if not moved.where("was <> component").limit(1).count():
            return labels
