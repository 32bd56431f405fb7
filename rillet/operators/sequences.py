"""Gaps between consecutive rows of the same key, in time order.

A window partitioned by the key would put all rows of one key into one task, and a
single key may hold a large share of the table. Instead every row gets its global
position in (key, time) order (see ``ranking.global_positions``): a hot key's rows
spread over several contiguous slices. Each row is then joined to the row one
position earlier; when both have the same key, that is one gap. The join is on a
unique position, so it cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ranking import global_positions


def consecutive_gaps(df: DataFrame, key: str, ts: str, gap: str = "gap_seconds") -> DataFrame:
    """One row per consecutive pair of rows of a key: ``key`` and the gap in seconds.

    Rows with a NULL key or time are left out; equal times give a gap of 0.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts)
    placed = global_positions(rows, [F.col(key).asc(), F.col(ts).asc()], "_position")
    before = placed.select(
        (F.col("_position") + 1).alias("_position"),
        F.col(key).alias("_prev_key"),
        F.col(ts).alias("_prev_ts"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("_prev_ts"), F.col(ts))
    return (
        placed.join(before, "_position")
        .where(F.col(key) == F.col("_prev_key"))
        .select(key, (micros / F.lit(1_000_000.0)).alias(gap))
    )
