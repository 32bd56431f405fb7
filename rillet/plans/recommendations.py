"""Items to recommend to customers, judged by one purchase of each that is kept hidden.

A customer's market is everybody linked to them through shared items, over any number of steps. The
customer is recommended what sells best in that market and they lack. Closer kinship, by shared
items weighted in several ways, found hardly more hidden purchases and takes all pairs of a basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.graph import component_labels
from rillet.operators.ranking import global_positions, top_k_per_group
from rillet.scratch import saved
from rillet.sources.files import read_table

#: Items recommended to a customer.
PLACES = 10
#: Stands for all markets together; other markets are named by a customer or item.
EVERYWHERE = ""
#: The best sellers up to this rank are joined without a shuffle, in markets with more than this share of customers.
COMMON_RANKS, COMMON_SHARE = 100, 0.001


def without_hidden(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(cust_id, item_id)`` pairs without one hidden pair per customer, and the hidden ones.

    The pair with the smallest MD5 is hidden; customers with a single item keep it.
    """
    pairs = lines.select("cust_id", "item_id").where("cust_id IS NOT NULL AND item_id IS NOT NULL").distinct()
    pairs, _ = saved(pairs.withColumn("_mark", F.md5(F.concat_ws("|", "cust_id", "item_id"))), "purchases")
    hidden = pairs.groupBy("cust_id").agg(F.min("_mark").alias("_mark"), F.count("*").alias("_items")).where("_items > 1")
    hidden, _ = saved(pairs.join(hidden.select("cust_id", "_mark"), ["cust_id", "_mark"]), "purchases")
    return pairs.join(hidden.select("cust_id", "_mark"), ["cust_id", "_mark"], "left_anti").drop("_mark"), hidden.drop("_mark")


def recommended_items(pairs: DataFrame, customers: DataFrame, places: int = PLACES) -> DataFrame:
    """``(cust_id, place, item_id)``: the best items of ``pairs`` that each of ``customers`` lacks.

    A customer with ``n`` items lacks at least ``places`` of the market's first ``n + places``, so no more are
    looked at. Where a market has too few, the best sellers of all markets follow.
    """
    pairs, _ = saved(pairs, "purchases")
    ends = pairs.select(F.concat(F.lit("c"), "cust_id").alias("src"), F.concat(F.lit("i"), "item_id").alias("dst"))
    labels, _ = component_labels(ends)
    market = F.coalesce("label", F.concat(F.lit("c"), "cust_id"))  # the smallest node has no label of its own
    owners = pairs.groupBy("cust_id").agg(F.count("*").alias("owned")).join(customers.select("cust_id"), "cust_id")
    owners = owners.join(labels, F.concat(F.lit("c"), "cust_id") == F.col("node"), "left").select("cust_id", "owned", market.alias("market"))
    sold = pairs.groupBy("item_id").agg(F.count("*").alias("buyers"))
    sold = sold.join(labels, F.concat(F.lit("i"), "item_id") == F.col("node")).select(F.col("label").alias("market"), "item_id", "buyers")
    sold = sold.unionByName(sold.withColumn("market", F.lit(EVERYWHERE)))
    best_first = [F.desc("buyers"), F.asc("item_id")]
    placed = global_positions(sold, [F.asc("market"), *best_first], "row")
    markets, _ = saved(placed.groupBy("market").agg(F.min("row").alias("first"), F.count("*").alias("offered")), "markets")
    ranked, _ = saved(placed.join(markets, "market").withColumn("rank", F.col("row") - F.col("first") + 1), "best-sellers")
    owners, _ = saved(owners.join(markets, "market"), "customers")

    lists = F.when(F.col("offered") - F.col("owned") < places, F.array("market", F.lit(EVERYWHERE))).otherwise(F.array("market"))
    wanted = owners.select("cust_id", "owned", F.explode(lists).alias("market")).select(
        "cust_id", "market", F.explode(F.sequence(F.lit(1).cast("long"), F.col("owned") + places)).alias("rank")
    )
    large = owners.groupBy("market").count().where(F.col("count") > COMMON_SHARE * owners.count()).select("market")
    large = large.unionByName(markets.where(F.col("market") == EVERYWHERE).select("market"))
    ranked = ranked.select("market", "rank", "item_id", "buyers")
    common = F.broadcast(ranked.where(F.col("rank") <= COMMON_RANKS).join(large, "market", "left_semi"))
    rest = wanted.join(common, ["market", "rank"], "left_anti").join(ranked, ["market", "rank"])
    candidates = wanted.join(common, ["market", "rank"]).unionByName(rest).groupBy("cust_id", "item_id")
    candidates = candidates.agg(F.min(F.col("market") == EVERYWHERE).alias("elsewhere"), F.max("buyers").alias("buyers"))
    lacking = candidates.join(pairs, ["cust_id", "item_id"], "left_anti")
    order = [F.asc("elsewhere"), *best_first]
    return top_k_per_group(lacking, ["cust_id"], order, places, "place").select("cust_id", "place", "item_id")


def customer_item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items for each customer with two or more, one of which is hidden to test the choice."""
    return recommended_items(*without_hidden(read_table(spark, tables_dir, "customer_orders")))
