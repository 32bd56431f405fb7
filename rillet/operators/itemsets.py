"""Co-occurrence counts and frequent itemsets over token baskets.

Baskets that are exactly alike are counted once with a weight before any pair is
formed, so repeated answers cost one expansion instead of one per copy. Pairs are
formed inside one basket only and are summed with map-side partial aggregation.
Frequent itemsets use Spark's parallel FP-growth, which partitions the work by item.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import unordered_pairs


def pair_counts(baskets: DataFrame, items: str, weight: str | None = None) -> DataFrame:
    """Count every unordered pair of different tokens sharing a basket.

    ``items`` must hold distinct tokens sorted ascending; the result has
    ``lang_a < lang_b`` and a ``rows`` count (weighted by ``weight`` when given).
    """
    w = F.col(weight) if weight else F.lit(1)
    shapes = baskets.groupBy(items).agg(F.sum(w).cast("long").alias("_copies"))
    return (
        shapes.select(F.explode(unordered_pairs(items)).alias("p"), "_copies")
        .groupBy(F.col("p.lang_a").alias("lang_a"), F.col("p.lang_b").alias("lang_b"))
        .agg(F.sum("_copies").cast("long").alias("rows"))
    )


def cross_pairs(
    baskets: DataFrame, left: str, right: str, left_name: str, right_name: str, weight: str
) -> DataFrame:
    """Count ``(x, y)`` for every ``x`` of array ``left`` and ``y`` of array ``right`` in a basket."""
    shapes = baskets.groupBy(left, right).agg(F.sum(weight).cast("long").alias("_copies"))
    return (
        shapes.select(F.explode(left).alias(left_name), right, "_copies")
        .select(left_name, F.explode(right).alias(right_name), "_copies")
        .groupBy(left_name, right_name)
        .agg(F.sum("_copies").cast("long").alias("respondents"))
    )


def frequent_itemsets(baskets: DataFrame, items: str, min_support: float) -> DataFrame:
    """Every itemset contained in at least ``min_support`` of the baskets, of any size.

    ``items`` must hold distinct tokens per basket. Returns ``items`` sorted ascending
    and ``freq``, the number of baskets containing them all.
    """
    model = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0).fit(
        baskets.select(items)
    )
    return model.freqItemsets.select(
        F.array_sort(F.col("items")).alias("items"), F.col("freq").cast("long").alias("freq")
    )
