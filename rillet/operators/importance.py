"""Importance of the nodes of a directed graph: the share of time a random walk spends at each.

The walk follows a random lane out of its node, or, with the chance ``1 - follow`` and wherever no
lane leaves, goes on from any node. Every round sends the shares along all lanes at once and is
written to the shared folder, so neither lineage nor plan grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.scratch import discard, saved


def node_importance(
    lanes: DataFrame, src: str = "src", dst: str = "dst", follow: float = 0.85, max_error: float = 3e-4
) -> DataFrame:
    """``(node, importance)`` for every node at an end of a lane; the importances sum to 1.

    Repeated lanes count once; lanes with a NULL end and lanes of a node to itself are ignored.
    ``max_error`` is the relative error that a node may be left with.
    """
    spark = lanes.sparkSession
    once = lanes.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src != dst").distinct()
    once, _ = saved(once, "lanes")
    leaving = once.groupBy("src").agg((1 / F.count("*")).alias("part"))
    lanes, _ = saved(once.join(leaving, "src"), "lanes")
    nodes, folder = saved(
        once.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("arrived", F.lit(0.0)), "shares"
    )
    count = nodes.count()
    if not count:
        return nodes.select("node", F.col("arrived").alias("importance"))
    share, last = F.lit(1.0 / count), None
    while True:
        sent = (
            nodes.select(F.col("node").alias("src"), share.alias("share"))
            .join(lanes, "src")
            .select(F.col("dst").alias("node"), (F.col("share") * F.col("part")).alias("arrived"), F.lit(0.0).alias("before"))
        )
        kept = nodes.select("node", F.lit(0.0).alias("arrived"), F.col("arrived").alias("before"))
        stepped, new_folder = saved(
            sent.unionByName(kept).groupBy("node").agg(F.sum("arrived").alias("arrived"), F.sum("before").alias("before")),
            "shares",
        )
        discard(spark, folder)
        nodes, folder = stepped, new_folder
        total, change = nodes.agg(F.sum("arrived"), F.max(F.abs(F.col("arrived") - F.col("before")))).first()
        # What did not follow a lane is dealt to all nodes alike.
        share = F.col("arrived") * follow + (1 - follow * total) / count
        # Changes go on shrinking at least as fast as now; no importance is below (1 - follow) / count.
        shrinks = min(change / last, follow) if last else follow
        if follow * change * shrinks / (1 - shrinks) <= max_error * (1 - follow) / count:
            return nodes.select("node", share.alias("importance"))
        last = change
