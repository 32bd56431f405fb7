"""Stream sinks: replayed batches are skipped and compaction keeps the newest value per key."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from rillet.streaming.snapshots import keyed_delta_writer, read_current_keyed

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _current(spark, folder):
    return {r["k"]: r["v"] for r in read_current_keyed(spark, folder, SCHEMA, ["k"]).collect()}


def test_keyed_deltas_compact_and_skip_replays(spark):
    folder = tempfile.mkdtemp(prefix="run-keyed-", dir="/tmp") + "/result"
    sink = keyed_delta_writer(folder, SCHEMA, ["k"], compact_every=2)
    batches = [
        [("a", 1), (None, 7)],
        [("a", 2), ("b", 5)],
        [("b", 6)],
        [("c", 1), (None, 8)],
        [("a", 9)],
    ]
    expected = {}
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, SCHEMA), i)
        expected.update(dict(rows))
        assert _current(spark, folder) == expected
    # A batch replayed after a restart is skipped, by the same sink and by a new one.
    sink(spark.createDataFrame([("a", 100)], SCHEMA), 4)
    restarted = keyed_delta_writer(folder, SCHEMA, ["k"], compact_every=2)
    restarted(spark.createDataFrame([("a", 100)], SCHEMA), 3)
    assert _current(spark, folder) == expected
    restarted(spark.createDataFrame([("d", 4)], SCHEMA), 5)
    expected["d"] = 4
    assert _current(spark, folder) == expected


def test_empty_result_before_first_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-keyed-", dir="/tmp") + "/result"
    assert read_current_keyed(spark, folder, SCHEMA, ["k"]).count() == 0


def test_folder_of_a_crashed_attempt_is_never_read(spark):
    folder = tempfile.mkdtemp(prefix="run-keyed-", dir="/tmp") + "/result"
    sink = keyed_delta_writer(folder, SCHEMA, ["k"], compact_every=3)
    sink(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    # An attempt at batch 1 that wrote its rows but died before committing them.
    spark.createDataFrame([("a", 999), ("z", 999)], SCHEMA).write.parquet(f"{folder}/delta-000000000001-crashed")
    restarted = keyed_delta_writer(folder, SCHEMA, ["k"], compact_every=3)
    restarted(spark.createDataFrame([("b", 2)], SCHEMA), 1)
    assert _current(spark, folder) == {"a": 1, "b": 2}
