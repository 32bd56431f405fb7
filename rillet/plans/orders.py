"""Purchase lines: spend per customer, revenue per item, rankings and quantiles.

Customer and item ids are text compared as stored (' 42' and '0042' are not '42');
a NULL id is a group of its own. Amounts are 32-bit floats: sums and means widen
to 64-bit doubles, the maximum keeps the 32-bit type, NULL amounts are ignored and
negative or zero amounts count like any other. A hot customer is absorbed by
partial aggregation on the map side of every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ranking import dense_rank, numbered_top_k, running_total
from rillet.scratch import checkpoint_root, saved
from rillet.sources.files import PURCHASE_LINES_SCHEMA, read_headerless_csv, read_table




def total_spend(df: DataFrame) -> DataFrame:
    """64-bit total of ``amount_spent`` per customer, as a named aggregate."""
    return df.groupBy("cust_id").agg(F.sum(F.col("amount_spent").cast("double")).alias("total_spent"))


def total_spend_renamed(df: DataFrame) -> DataFrame:
    """The same totals written as ``sum`` followed by a rename of its default column."""
    return df.groupBy("cust_id").sum("amount_spent").withColumnRenamed(
        "sum(amount_spent)", "total_spent"
    )


def spend_stats(df: DataFrame) -> DataFrame:
    """Total, largest and mean amount per customer in one aggregation."""
    return df.groupBy("cust_id").agg(
        F.sum(F.col("amount_spent").cast("double")).alias("total_spent"),
        F.max(F.col("amount_spent")).alias("max_spent"),
        F.avg(F.col("amount_spent").cast("double")).alias("avg_spent"),
    )


SPEND_STATS_SQL = """
SELECT cust_id,
       SUM(amount_spent) AS total_spent,
       MAX(amount_spent) AS max_spent,
       AVG(amount_spent) AS avg_spent
FROM {view}
GROUP BY cust_id
"""


def spend_stats_sql(spark: SparkSession, lines: DataFrame, view: str = "customer_orders") -> DataFrame:
    """``spend_stats`` as SQL over ``lines`` registered as a temporary view."""
    lines.createOrReplaceTempView(view)
    return spark.sql(SPEND_STATS_SQL.format(view=view))


def top_spenders(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest non-NULL totals, ties by ``cust_id`` ascending with NULL first."""
    totals = total_spend(df).where(F.col("total_spent").isNotNull())
    order = [F.col("total_spent").desc(), F.col("cust_id").asc_nulls_first()]
    return numbered_top_k(totals, k, order, "rank").select(
        F.col("rank").cast("int"), "cust_id", "total_spent"
    )


def spend_ranks(df: DataFrame) -> DataFrame:
    """Every customer's total with its dense rank, largest first; NULL total, NULL rank."""
    # The totals are read twice (ranking and lookup), so they are saved once.
    checkpoint_root(df.sparkSession)
    totals = total_spend(df).checkpoint()
    return dense_rank(totals, "total_spent", "spend_rank", descending=True).select(
        "cust_id", "total_spent", "spend_rank"
    )


def item_revenue(df: DataFrame) -> DataFrame:
    """Lines and 64-bit revenue per item."""
    return df.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("amount_spent").cast("double")).alias("revenue")
    )


def distinct_items(df: DataFrame) -> DataFrame:
    """Exact number of different non-NULL items per customer."""
    return df.groupBy("cust_id").agg(F.count_distinct("item_id").alias("distinct_items"))


def median_spend(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact line count and approximate median amount per customer."""
    return (
        df.where(F.col("amount_spent").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col("amount_spent"), 0.5, accuracy).cast("float").alias("median_spent"),
        )
    )


def repeat_buyers(df: DataFrame) -> DataFrame:
    """Per item: customers who bought it, those who bought it on two or more lines, and
    their share. Lines without a customer do not count; ids are compared as stored.
    """
    per_customer = (
        df.where(F.col("cust_id").isNotNull())
        .groupBy("item_id", "cust_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        per_customer.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_lines") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_share", F.col("repeat_buyers").cast("double") / F.col("buyers"))
    )


def read_purchase_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless purchase-lines file read with its declared schema."""
    return read_headerless_csv(spark, path, PURCHASE_LINES_SCHEMA)


def bought_together(df: DataFrame, min_share_percent: int = 1) -> DataFrame:
    """Pairs of frequent items and the number of customers who bought both.

    An item is frequent if at least ``min_share_percent`` of the customers with any item
    bought it. Baskets are cut to their frequent items before pairs are formed, so the
    rows of the largest basket are bounded by the number of frequent items, not by the
    customer's purchase lines.
    """
    baskets, _ = saved(
        df.where(F.col("cust_id").isNotNull() & F.col("item_id").isNotNull()).select("cust_id", "item_id").distinct(),
        "baskets",
    )
    customers = baskets.agg(F.count_distinct("cust_id").alias("_customers"))  # one row
    frequent = (
        baskets.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("_buyers"))
        .join(F.broadcast(customers), F.col("_buyers") * 100 >= F.col("_customers") * min_share_percent)
        .select("item_id")
    )
    kept = baskets.join(frequent, "item_id", "left_semi")
    first = kept.select("cust_id", F.col("item_id").alias("item_a"))
    second = kept.select("cust_id", F.col("item_id").alias("item_b"))
    return (
        first.join(second, "cust_id")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def revenue_classes(df: DataFrame) -> DataFrame:
    """Items in class A, B or C by the share of revenue that better-selling items bring in.

    Class A starts below 80% and B below 95% of all positive revenue. Amounts are rounded
    to cents first (halves away from zero), so sums and classes are exact; amounts that are
    NULL, NaN or infinite are left out.
    """
    cents = F.col("amount_spent").cast("double").try_cast("decimal(28,2)")
    revenue = (
        df.where(F.col("item_id").isNotNull())
        .select("item_id", cents.alias("_cents"))
        .where(F.col("_cents").isNotNull())
        .groupBy("item_id")
        .agg(F.sum("_cents").cast("decimal(28,2)").alias("revenue"))
        .withColumn("_earned", F.greatest(F.col("revenue"), F.lit(0).cast("decimal(28,2)")))
    )
    order = [F.col("revenue").desc(), F.col("item_id").asc()]
    before, total = F.col("_before"), F.col("_total")
    return running_total(revenue, order, "_earned", "_before", "_total").select(
        "item_id",
        "revenue",
        F.when(total > 0, before.cast("double") / total.cast("double")).alias("share_before"),
        F.when(before * 100 < total * 80, "A").when(before * 100 < total * 95, "B").otherwise("C").alias("revenue_class"),
    )


# ---- reports over a folder of tables --------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_orders")


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per customer over the purchase-lines table, as a named aggregate."""
    return total_spend(_lines(spark, tables_dir))


def customer_total_spend_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per customer, built by ``sum`` and a rename of its default column."""
    return total_spend_renamed(_lines(spark, tables_dir))


def customer_spend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, largest and mean line amount per customer."""
    return spend_stats(_lines(spark, tables_dir))


def customer_spend_stats_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, largest and mean line amount per customer, as SQL over a temporary view."""
    return spend_stats_sql(spark, _lines(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the largest total spend, numbered 1 to 10."""
    return top_spenders(_lines(spark, tables_dir), 10)


def customer_spend_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's total spend with its dense rank, largest first."""
    return spend_ranks(_lines(spark, tables_dir))


def item_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and total amount per item."""
    return item_revenue(_lines(spark, tables_dir))


def customer_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of different items per customer."""
    return distinct_items(_lines(spark, tables_dir))


def item_repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, repeat buyers and their share per item."""
    return repeat_buyers(_lines(spark, tables_dir))


def customer_spend_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line count and approximate median line amount per customer."""
    return median_spend(_lines(spark, tables_dir))


def customer_basket_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of frequently bought items with the number of customers who bought both."""
    return bought_together(_lines(spark, tables_dir))


def item_revenue_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per item and its class A, B or C."""
    return revenue_classes(_lines(spark, tables_dir))


# ---- DuckDB statements that state the same results, used by the tests ------------

TOTAL_SPEND_PER_CUSTOMER_DUCKDB = """
SELECT cust_id, SUM(CAST(amount_spent AS DOUBLE)) AS total_spent
FROM customer_orders GROUP BY cust_id
"""

SPEND_STATS_PER_CUSTOMER_DUCKDB = """
SELECT cust_id,
       SUM(CAST(amount_spent AS DOUBLE)) AS total_spent,
       MAX(amount_spent) AS max_spent,
       AVG(CAST(amount_spent AS DOUBLE)) AS avg_spent
FROM customer_orders GROUP BY cust_id
"""

TEN_LARGEST_SPENDERS_DUCKDB = """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, cust_id ASC NULLS FIRST) AS INTEGER) AS rank,
       cust_id, total_spent
FROM (SELECT cust_id, SUM(CAST(amount_spent AS DOUBLE)) AS total_spent
      FROM customer_orders GROUP BY cust_id) t
WHERE total_spent IS NOT NULL
ORDER BY total_spent DESC, cust_id ASC NULLS FIRST
LIMIT 10
"""

SPEND_DENSE_RANK_DUCKDB = """
SELECT cust_id, total_spent,
       CAST(CASE WHEN total_spent IS NOT NULL
                 THEN dense_rank() OVER (PARTITION BY total_spent IS NULL ORDER BY total_spent DESC)
            END AS INTEGER) AS spend_rank
FROM (SELECT cust_id, SUM(CAST(amount_spent AS DOUBLE)) AS total_spent
      FROM customer_orders GROUP BY cust_id) t
"""

ITEM_LINES_AND_REVENUE_DUCKDB = """
SELECT item_id, COUNT(*) AS lines, SUM(CAST(amount_spent AS DOUBLE)) AS revenue
FROM customer_orders GROUP BY item_id
"""

DISTINCT_ITEMS_PER_CUSTOMER_DUCKDB = """
SELECT cust_id, COUNT(DISTINCT item_id) AS distinct_items
FROM customer_orders GROUP BY cust_id
"""

REPEAT_BUYERS_PER_ITEM_DUCKDB = """
SELECT item_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS repeat_share
FROM (SELECT item_id, cust_id, COUNT(*) AS n FROM customer_orders
      WHERE cust_id IS NOT NULL GROUP BY item_id, cust_id) c
GROUP BY item_id
"""

ITEMS_BOUGHT_TOGETHER_DUCKDB = """
WITH baskets AS (SELECT DISTINCT cust_id, item_id FROM customer_orders
                 WHERE cust_id IS NOT NULL AND item_id IS NOT NULL),
frequent AS (SELECT item_id FROM baskets GROUP BY item_id
             HAVING 100 * COUNT(*) >= (SELECT COUNT(DISTINCT cust_id) FROM baskets)),
kept AS (SELECT * FROM baskets WHERE item_id IN (SELECT item_id FROM frequent))
SELECT a.item_id AS item_a, b.item_id AS item_b, COUNT(*) AS customers
FROM kept a JOIN kept b ON a.cust_id = b.cust_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
"""

ITEM_REVENUE_CLASSES_DUCKDB = """
WITH items AS (
  SELECT item_id, CAST(SUM(CAST(ROUND(CAST(amount_spent AS DOUBLE), 2) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
  FROM customer_orders
  WHERE item_id IS NOT NULL AND amount_spent IS NOT NULL AND NOT isnan(amount_spent) GROUP BY item_id),
placed AS (
  SELECT *, COALESCE(SUM(GREATEST(revenue, 0)) OVER (ORDER BY revenue DESC, item_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier,
         SUM(GREATEST(revenue, 0)) OVER () AS total FROM items)
SELECT item_id, revenue, CASE WHEN total > 0 THEN CAST(earlier AS DOUBLE) / CAST(total AS DOUBLE) END AS share_before,
       CASE WHEN earlier * 100 < total * 80 THEN 'A' WHEN earlier * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM placed
"""
