"""For each row, the latest earlier row of the same key that is of another kind.

A window per key would sort all rows of a busy key in one task. Here the rows are range-partitioned
by key and order, so that a busy key spreads over many slices; every slice is answered on its own,
and what a slice needs from those before it (one row per slice) is carried over afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.scratch import saved


def latest_of_other_kind(df: DataFrame, key: str, kind: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: a struct of ``order`` and ``kind`` of the latest earlier row with another ``kind``.

    Rows are in the ``order`` of these columns, then of ``kind``; NULL is a kind like any other. Rows with
    a NULL ``key`` or a NULL in the first column of ``order`` have no place: they get NULL and are
    nobody's earlier row. So does a row before which its key has one kind only.
    """
    has_place = F.col(key).isNotNull() & F.col(order[0]).isNotNull()
    sort, own = [key, *order, kind], F.struct(key, *order, kind)
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed, _ = saved(
        df.where(has_place).repartitionByRange(slices, *sort).withColumn("_slice", F.spark_partition_id()), "slices"
    )
    in_order = Window.orderBy("_slice")
    ends = placed.groupBy("_slice").agg(F.max(own).alias("_end"))
    ends = ends.select("_slice", F.lag("_end").over(in_order).alias("_end_before"))

    before = F.coalesce(F.lag(own).over(Window.partitionBy("_slice").orderBy(*sort)), F.col("_end_before"))
    changed = (F.col("_before")[key] == F.col(key)) & ~F.col("_before")[kind].eqNullSafe(F.col(kind))
    so_far = Window.partitionBy("_slice", key).orderBy(*order, kind).rowsBetween(Window.unboundedPreceding, 0)
    found, _ = saved(
        placed.join(F.broadcast(ends), "_slice")
        .withColumn("_before", before)
        .withColumn("_found", F.last(F.when(changed, F.col("_before")), ignorenulls=True).over(so_far))
        .drop("_before", "_end_before"),
        "slices",
    )
    # A key that goes on from slice to slice is the last one of each slice before.
    last = found.groupBy("_slice").agg(F.max(key).alias("_key"), F.max_by("_found", own).alias("_last"))
    of_key = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    carried = last.withColumn("_last", F.last("_last", ignorenulls=True).over(of_key)).select(
        "_slice", F.lag("_key").over(in_order).alias("_key"), F.lag("_last").over(in_order).alias("_last")
    )
    answer = F.coalesce("_found", F.when(F.col("_key") == F.col(key), F.col("_last")))
    answered = found.join(F.broadcast(carried), "_slice").withColumn("_found", answer)
    result = F.when(F.col("_found").isNotNull(), F.struct(*(F.col("_found")[c].alias(c) for c in (*order, kind))))
    answered = answered.select(*df.columns, result.alias(name))
    return answered.unionByName(df.where(~has_place).withColumn(name, F.lit(None).cast(answered.schema[name].dataType)))
