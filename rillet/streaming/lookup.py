"""A static table written once, bucketed by its join key, for stream-static joins.

Each micro-batch of a stream-static join would otherwise shuffle the whole static
table again. The static table is written once when the job starts, bucketed by the
join key, and its size on disk is measured. A lookup below Spark's broadcast
threshold is broadcast to every batch. A larger one is joined with a shuffled hash
join: the batch's own rows are shuffled and hashed (their size is bounded by the
files per batch), and the lookup is scanned bucket by bucket with no shuffle and no
sort. The lookup is a snapshot: later changes to the static table are seen after a
restart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bucketed_lookup(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    folder: str,
    buckets: int | None = None,
) -> tuple[DataFrame, int]:
    """Write ``df`` under ``folder`` bucketed and sorted by ``key``.

    Returns the table and its size in bytes as the catalog measures it.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"lookup_{uuid.uuid4().hex[:12]}"
    # Hash-partitioning on the key first gives one file per bucket.
    (
        df.repartition(n, key)
        .write.bucketBy(n, key)
        .sortBy(key)
        .option("path", folder)
        .mode("errorifexists")
        .saveAsTable(name)
    )
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    return spark.table(name), _size_bytes(spark, name)


def _size_bytes(spark: SparkSession, name: str) -> int:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Statistics").collect()
    if not rows:
        return -1
    return int(rows[0]["data_type"].split()[0])


def join_lookup(spark: SparkSession, stream: DataFrame, lookup: DataFrame, size: int, key: str) -> DataFrame:
    """Join a stream to a lookup, broadcasting the lookup only when its size allows."""
    limit = _bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10m"))
    if 0 <= size <= limit:
        return stream.join(F.broadcast(lookup), key)
    return stream.hint("shuffle_hash").join(lookup, key)


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def _bytes(text: str) -> int:
    """A Spark size setting such as ``10485760b``, ``10m`` or ``-1`` in bytes."""
    t = text.strip().lower()
    digits = t.lstrip("-0123456789")
    number = t[: len(t) - len(digits)]
    return int(number) * _UNITS.get(digits, 1)
