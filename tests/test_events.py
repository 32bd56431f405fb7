"""Each event's earlier event of another type, against a sorted scan and against DuckDB."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from rillet.operators.asof import latest_of_other_kind
from rillet.plans import events
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("slices", [1, 40])
def test_earlier_rows_match_a_sorted_scan(spark, slices):
    """One busy key spreads over most slices; in half of its rows nothing changes."""
    rng = random.Random(slices)
    rows = [(1, t, i, "a" if 300 < t < 900 else rng.choice("abc")) for i, t in enumerate(rng.choices(range(1200), k=1000))]
    rows += [(rng.choice([0, 2, 3, None]), rng.choice([None, *range(20)]), i, rng.choice(["a", "b", None])) for i in range(200)]
    rows += rows[:50]
    want, history = Counter(), {}
    for key, at, i, kind in sorted(rows, key=lambda r: tuple((x is not None, x or 0) for x in r[:3]) + (r[3] is not None, r[3] or "")):
        if key is None or at is None:
            want[key, at, i, kind, None] += 1
            continue
        earlier = history.setdefault(key, [])
        found = next((row for row in reversed(earlier) if row[2] != kind), None)
        want[key, at, i, kind, found] += 1
        earlier.append((at, i, kind))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", slices)
    try:
        table = spark.createDataFrame(rows, "key int, at int, id int, kind string").repartition(3)
        got = latest_of_other_kind(table, "key", "kind", ["at", "id"], "earlier").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter((*r[:4], r["earlier"] and tuple(r["earlier"])) for r in got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_events_match_duckdb(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{data_root()}/{folder}/events.parquet')")
    assert_same_rows(events.event_previous_type(spark, f"{data_root()}/{folder}"), con, events.PREVIOUS_OTHER_TYPE_DUCKDB)
