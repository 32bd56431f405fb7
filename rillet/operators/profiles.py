"""Exact value profile of every column of a table.

All columns are counted in one pass: each row contributes one entry per column, equal
values are merged on each task before the shuffle, and a column dominated by one value
costs one row per task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``rows``, ``nulls``, ``distinct_values``, ``top_rows``.

    ``top_rows`` is the number of rows with the most frequent non-NULL value, 0 if there is
    none. NaN equals NaN and 0.0 equals -0.0; text is compared as stored. A table without
    rows still gives one row per column.
    """
    columns = df.columns
    has_value = reduce(or_, [F.col(c).isNotNull() for c in columns])
    counted = df.groupingSets([[c] for c in columns], *columns).agg(
        F.count(F.lit(1)).alias("_rows"),
        # In the grouping set of a column only that column can hold a value.
        *[(F.grouping(c) == 0).alias(f"_is_{i}") for i, c in enumerate(columns)],
    )
    values = counted.select("_rows", has_value.alias("_has_value"), *[f"_is_{i}" for i in range(len(columns))])
    n, full = F.col("_rows"), F.col("_has_value")
    profiles = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.sum(F.when(F.col(f"_is_{i}"), n)), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col(f"_is_{i}") & ~full, n)), F.lit(0)).alias("nulls"),
            F.count_if(F.col(f"_is_{i}") & full).alias("distinct_values"),
            F.coalesce(F.max(F.when(F.col(f"_is_{i}") & full, n)), F.lit(0)).alias("top_rows"),
        ).alias(f"_{i}")
        for i, c in enumerate(columns)
    ]
    return values.agg(*profiles).select(F.inline(F.array(*[f"_{i}" for i in range(len(columns))])))
