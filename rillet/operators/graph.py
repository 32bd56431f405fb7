"""Connected components of an undirected graph held as an edge table.

Alternating stars: every round first links each node's larger neighbours to the smallest
node it knows, then does the same with its smaller neighbours. Components shrink into
stars around their smallest node, in a number of rounds that grows with the square of
the logarithm of the longest chain at most, in any order of ids. Each round is written
to the shared folder and read back, so neither the lineage nor Spark's size estimate
grows from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.scratch import discard, saved


def connected_components(
    edges: DataFrame,
    nodes: DataFrame,
    src: str = "src",
    dst: str = "dst",
    node: str = "node",
    component: str = "component_id",
) -> DataFrame:
    """Label every row of ``nodes`` with the smallest node id of its component.

    ``edges`` holds node ids in ``src`` and ``dst`` (either direction); ``nodes`` holds
    the distinct node ids in ``node``. A node without edges is its own component.
    """
    labels, _ = component_labels(edges, src, dst)
    return nodes.join(
        labels.select(F.col("node").alias(node), F.col("label").alias("_label")), node, "left"
    ).select(node, F.coalesce(F.col("_label"), F.col(node)).alias(component))


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> tuple[DataFrame, int]:
    """``(node, label)`` for every linked node but each component's smallest; and the rounds taken.

    ``label`` is the smallest node of the component. Links with a NULL end and links of a
    node to itself are ignored.
    """
    spark = edges.sparkSession
    a, b = F.col(src), F.col(dst)
    links, folder = saved(
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label"))
        .distinct(),
        "components",
    )
    rounds, before, now = 0, None, _fingerprint(links)
    while now != before and now[0]:
        stepped, new_folder = saved(_small_stars(_large_stars(links)), "components")
        discard(spark, folder)
        links, folder, before, now = stepped, new_folder, now, _fingerprint(stepped)
        rounds += 1
    return links, rounds


def _large_stars(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
    smallest = both.groupBy("node").agg(F.least(F.min("label"), F.col("node")).alias("root"))
    return (
        both.where(F.col("label") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("label").alias("node"), F.col("root").alias("label"))
        .distinct()
    )


def _small_stars(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("label").alias("root"))
    moved = (
        links.join(smallest, "node")
        .where(F.col("label") != F.col("root"))
        .select(F.col("label").alias("node"), F.col("root").alias("label"))
    )
    return moved.unionByName(smallest.withColumnRenamed("root", "label")).distinct()


def _fingerprint(links: DataFrame) -> tuple[int, int | None]:
    """Row count and combined hash: equal for two rounds only when no link has moved."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first())
