"""Result tables kept current by streaming queries, committed once per batch.

Spark's checkpoint makes the streaming state exactly-once: after a stop, the query
resumes from its last committed offsets and replays at most the unfinished batch.
The sinks here make that replay harmless. Each batch writes into a new folder, then
appends ``(batch_id, folder)`` to a small commit log; a batch already in the log is
skipped, and a folder left by a crashed attempt is simply never committed.

``snapshot_writer`` commits a whole result per batch, for results with few rows (one
row per channel, month or token). ``keyed_delta_writer`` commits only the keys a batch
changed and folds them into a new snapshot every few batches, for results keyed by
something that grows with the data (stations, customers); readers merge the newest
snapshot with the deltas after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), False), T.StructField("path", T.StringType(), False)]
)


def _log_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/_commits"


def _committed(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(_log_path(folder))
    except Exception as err:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def latest_snapshot_path(spark: SparkSession, folder: str) -> str | None:
    """Folder of the newest committed snapshot, or None before the first batch."""
    log = _committed(spark, folder)
    if log is None:
        return None
    newest = log.orderBy(F.col("batch_id").desc()).select("path").first()
    return newest["path"] if newest else None


def read_current(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The result table as of the newest committed batch (empty before the first)."""
    path = latest_snapshot_path(spark, folder)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def snapshot_writer(
    folder: str,
    build: Callable[[DataFrame, DataFrame | None, SparkSession], DataFrame],
    needs_previous: bool = True,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that commits ``build(batch, previous, spark)`` per batch.

    ``previous`` is the last committed snapshot (None for the first batch), for sinks
    that fold each batch's increments into a running result; with ``needs_previous``
    off it is always None and never opened.
    """

    # The newest commit, read from the log once per run and then kept up to date here.
    last: dict[str, object] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not last:
            log = _committed(spark, folder)
            newest = None
            if log is not None:
                newest = log.orderBy(F.col("batch_id").desc()).first()
            last.update(batch_id=newest["batch_id"] if newest else -1, path=newest["path"] if newest else None)
        if batch_id <= last["batch_id"]:
            return
        previous = spark.read.parquet(last["path"]) if needs_previous and last["path"] else None
        path = f"{folder.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        build(batch, previous, spark).write.mode("errorifexists").parquet(path)
        entry = spark.createDataFrame([(int(batch_id), path)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(_log_path(folder))
        last.update(batch_id=batch_id, path=path)

    return write


# ---- keyed results kept as a snapshot plus the batches changed since ----------------

_KEYED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
    ]
)


def _keyed_log(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(_KEYED_LOG_SCHEMA).parquet(_log_path(folder))
    except Exception as err:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _since_snapshot(spark: SparkSession, folder: str) -> tuple[tuple[int, str] | None, list[tuple[int, str]], int]:
    """The newest snapshot, the deltas committed after it and the newest batch id.

    Only entries after the newest snapshot are fetched, at most one compaction interval.
    """
    log = _keyed_log(spark, folder)
    if log is None:
        return None, [], -1
    snap = log.where(F.col("kind") == "snapshot").orderBy(F.col("batch_id").desc()).first()
    after = -1 if snap is None else snap["batch_id"]
    deltas = (
        log.where((F.col("kind") == "delta") & (F.col("batch_id") > after)).orderBy("batch_id").collect()
    )
    newest = max([after] + [r["batch_id"] for r in deltas])
    base = None if snap is None else (snap["batch_id"], snap["path"])
    return base, [(r["batch_id"], r["path"]) for r in deltas], newest


def _merge(
    spark: SparkSession,
    schema: T.StructType,
    keys: list[str],
    base: tuple[int, str] | None,
    deltas: list[tuple[int, str]],
) -> DataFrame:
    """Latest row per key over a snapshot and the deltas after it."""
    parts = [spark.read.schema(schema).parquet(p).withColumn("_batch", F.lit(b)) for b, p in ([base] if base else []) + deltas]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), "_batch").alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def keyed_delta_writer(
    folder: str, schema: T.StructType, keys: list[str], compact_every: int = 8
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for update-mode aggregations keyed by ``keys``.

    Each batch writes only the keys it changed. Every ``compact_every`` batches the
    newest snapshot and the deltas since are folded into a new snapshot, so a batch
    costs the rows it changed plus a share of one rewrite per interval.
    """
    state: dict[str, object] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not state:
            base, deltas, newest = _since_snapshot(spark, folder)
            state.update(base=base, deltas=deltas, newest=newest)
        if batch_id <= state["newest"]:
            return
        path = f"{folder.rstrip('/')}/delta-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(path)
        _append(spark, folder, batch_id, path, "delta")
        deltas = state["deltas"] + [(batch_id, path)]
        base = state["base"]
        if len(deltas) >= compact_every:
            snap = f"{folder.rstrip('/')}/snapshot-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
            _merge(spark, schema, keys, base, deltas).write.mode("errorifexists").parquet(snap)
            _append(spark, folder, batch_id, snap, "snapshot")
            base, deltas = (batch_id, snap), []
        state.update(base=base, deltas=deltas, newest=batch_id)

    return write


def _append(spark: SparkSession, folder: str, batch_id: int, path: str, kind: str) -> None:
    entry = spark.createDataFrame([(int(batch_id), path, kind)], _KEYED_LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_log_path(folder))


def read_current_keyed(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The keyed result as of the newest committed batch."""
    base, deltas, _ = _since_snapshot(spark, folder)
    return _merge(spark, schema, keys, base, deltas)
