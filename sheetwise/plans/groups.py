"""Groups of things that are connected by pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sheetwise.session import materialize


def connected(pairs: DataFrame) -> DataFrame:
    """Each ``node`` of the pairs (``a``, ``b``) with its ``group``: the smallest node that it is connected to.

    Every node takes the smallest group among its neighbours, then the group of that group's own node, until nothing
    changes. The second step halves the distances, so long chains take few turns. The minimum is combined before the shuffle,
    so a node with very many neighbours isn't gathered anywhere.
    """
    links = materialize(pairs.select("a", "b").unionAll(pairs.select("b", "a")).distinct())
    groups = materialize(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("group")))
    while True:
        near = links.join(groups, links["b"] == groups["node"]).groupBy("a").agg(F.min("group").alias("near"))
        lower = (groups.join(near, groups["node"] == near["a"])
                 .select("node", F.col("group").alias("old"), F.least("group", "near").alias("group")))
        tops = groups.select(F.col("node").alias("group"), F.col("group").alias("top"))
        turned = materialize(lower.join(tops, "group").select("node", "old", F.least("group", "top").alias("group")))
        groups = turned.select("node", "group")
        if turned.filter(F.col("group") != F.col("old")).isEmpty():
            return groups
