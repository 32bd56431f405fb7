"""Cheapest routes from one node over a table of priced one-way lanes.

Each round carries the routes that got cheaper in the round before one lane further and
keeps the best route per node, so a node's row travels again only when it improved. The
number of rounds is the number of lanes of the longest cheapest route. Every round is
written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.scratch import discard, saved

ROUTE_COST = "decimal(18,2)"


def cheapest_routes(lanes: DataFrame, origin: str) -> DataFrame:
    """Per node that ``origin`` reaches: ``node``, ``total_cost``, ``legs`` and ``previous``.

    ``lanes`` holds one row per (``departure``, ``arrival``) with a ``cost`` of zero or
    more. Among the cheapest routes those with the fewest lanes count, and ``previous``
    is the smallest node that comes last but one on any of them. The origin has no row.
    """
    spark = lanes.sparkSession
    lanes, _ = saved(lanes.select("departure", "arrival", F.col("cost").cast(ROUTE_COST)), "lanes")
    start = F.struct(F.lit(0).cast(ROUTE_COST).alias("cost"), F.lit(0).alias("legs"))
    reached = spark.range(1).select(F.lit(origin).alias("node"), start.alias("best"), F.lit(True).alias("improved"))
    folder = None
    while True:
        reached, new_folder = saved(_one_lane_further(reached, lanes), "routes")
        if folder:
            discard(spark, folder)
        folder = new_folder
        if reached.where("improved").isEmpty():
            return _with_previous(reached, lanes).where(F.col("node") != F.lit(origin))


def _one_lane_further(reached: DataFrame, lanes: DataFrame) -> DataFrame:
    extended = F.struct(
        (F.col("best.cost") + F.col("cost")).cast(ROUTE_COST).alias("cost"), (F.col("best.legs") + 1).alias("legs")
    )
    further = (
        reached.where("improved")
        .join(lanes, F.col("node") == F.col("departure"))
        .select(F.col("arrival").alias("node"), extended.alias("best"), F.lit(False).alias("_known"))
    )
    before = F.min(F.when(F.col("_known"), F.col("best")))
    return (
        reached.select("node", "best", F.lit(True).alias("_known"))
        .unionByName(further)
        .groupBy("node")
        .agg(F.min("best").alias("best"), before.alias("_before"))
        .select("node", "best", (F.col("_before").isNull() | (F.col("best") < F.col("_before"))).alias("improved"))
    )


def _with_previous(reached: DataFrame, lanes: DataFrame) -> DataFrame:
    ends = reached.select("node", F.col("best.cost").alias("total_cost"), F.col("best.legs").alias("legs"))
    stops = reached.select(
        F.col("node").alias("departure"), F.col("best.cost").alias("_cost"), F.col("best.legs").alias("_legs")
    )
    return (
        lanes.join(stops, "departure")
        .join(ends, F.col("arrival") == F.col("node"))
        .where((F.col("_cost") + F.col("cost") == F.col("total_cost")) & (F.col("_legs") + 1 == F.col("legs")))
        .groupBy("node", "total_cost", "legs")
        .agg(F.min("departure").alias("previous"))
    )
