"""Top-k and ranking without sending a whole table through one task.

``top_k`` keeps the sort and limit adjacent so Spark plans ``TakeOrderedAndProject``:
each task keeps its own k best rows and only k rows per task are merged.
``top_k_per_group`` lets Spark push the rank limit below the shuffle (a window group
limit), so at most k rows per group and task cross the network.
``global_positions`` numbers every row of a table in a given order across the cluster:
rows are range-partitioned and sorted, each slice counts its rows, and a running
offset per slice (one row per slice) turns local positions into global ones.
``dense_rank`` is the position of a value among the distinct values.
``running_total`` adds up all earlier rows in the same way, slice by slice, and
``group_medians`` finds exact medians with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.scratch import checkpoint_root, saved

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (all rows if fewer)."""
    return df.orderBy(*order).limit(k)


def numbered_top_k(df: DataFrame, k: int, order: Sequence[Column], position: str) -> DataFrame:
    """``top_k`` plus a 1-based ``position`` column following ``order``.

    The numbering window sees at most ``k`` rows, so a single task is bounded by ``k``.
    """
    best = top_k(df, k, order)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k in ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    position: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``position``: the 1-based place of each row in ``order`` over the whole table.

    Rows are range-partitioned on ``order`` and sorted inside each slice; each slice
    counts its rows, and a running sum over those counts (one row per slice) gives the
    offset of every slice. Equal sort keys get distinct, adjacent positions. The result
    is checkpointed, so the positions stay fixed however often it is read.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .select(
            *columns,
            F.shiftright(F.col("_row_id"), _POSITION_BITS).alias("_slice"),
            F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
        )
        .checkpoint()
    )
    offsets = (
        numbered.groupBy("_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_slice", "_offset")
    )
    return numbered.join(F.broadcast(offsets), "_slice").select(
        *columns, (F.col("_offset") + F.col("_pos") + 1).alias(position)
    )


def dense_rank(
    df: DataFrame,
    value: str,
    rank: str,
    descending: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add ``rank``: the dense rank of ``value`` over the whole table, NULL for NULL values.

    Equal values share a rank and the next distinct value gets the next integer: the
    rank of a value is its position among the distinct values.
    """
    key = F.col(value).desc() if descending else F.col(value).asc()
    distinct_values = df.select(value).where(F.col(value).isNotNull()).distinct()
    ranks = global_positions(distinct_values, [key], "_position", slices).select(
        value, F.col("_position").cast("int").alias(rank)
    )
    # Rows without a value stay out of the join, where they would all meet in one task.
    ranked = df.join(ranks, value)
    unranked = df.where(F.col(value).isNull()).withColumn(rank, F.lit(None).cast("int"))
    return ranked.unionByName(unranked)


def group_medians(df: DataFrame, group: Sequence[str], value: str, median: str) -> DataFrame:
    """The exact lower median of ``value`` per group: of ``n`` values in order, the one at ``n / 2``, rounded up.

    NULL values don't count; NULL is a group like any other. Equal values are counted first, and the
    counts added up across the whole table in group order, so no group is gathered in one task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_n"))
    order = [F.asc(c) for c in (*group, value)]
    summed, _ = saved(running_total(counts, order, "_n", "_before", "_total"), "medians")
    groups = summed.groupBy(*(F.col(c).alias(f"_{c}") for c in group)).agg(
        F.min("_before").alias("_start"), F.sum("_n").alias("_size")
    )
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group), F.lit(True))
    middle = F.col("_start") + F.floor((F.col("_size") + 1) / 2)
    return (
        summed.join(groups, same)
        .where((F.col("_before") < middle) & (F.col("_before") + F.col("_n") >= middle))
        .select(*group, F.col(value).alias(median))
    )


def running_total(df: DataFrame, order: Sequence[Column], value: str, before: str, total: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all earlier rows, and ``total``, over all rows.

    ``order`` must tell any two rows apart, so that slices come out even and sums are
    fixed. Rows are range-partitioned and saved; each slice is summed inside one task and
    moved up by the sum of the slices before it (one row per slice).
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed, _ = saved(
        df.repartitionByRange(slices, *order).withColumn("_slice", F.spark_partition_id()), "running-total"
    )
    earlier = (Window.unboundedPreceding, -1)
    sums = placed.groupBy("_slice").agg(F.sum(value).alias("_sum"))
    offsets = sums.select(
        "_slice",
        F.sum("_sum").over(Window.orderBy("_slice").rowsBetween(*earlier)).alias("_offset"),
        F.sum("_sum").over(Window.partitionBy()).alias(total),
    )
    inside = F.sum(value).over(Window.partitionBy("_slice").orderBy(*order).rowsBetween(*earlier))
    return placed.join(F.broadcast(offsets), "_slice").select(
        *df.columns, (F.coalesce("_offset", F.lit(0)) + F.coalesce(inside, F.lit(0))).alias(before), total
    )
