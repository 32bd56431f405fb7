"""Routes against Dijkstra's algorithm, column profiles against plain counts, running totals, named folders."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rillet.operators.profiles import column_profile
from rillet.operators.ranking import running_total
from rillet.operators.routes import cheapest_routes
from rillet.plans import freight, orders, profiles, sessions, survey
from tests.conftest import data_root, duck


def _dijkstra(lanes, origin):
    """``node -> (cost, legs, previous)``, smallest previous node on ties."""
    out = defaultdict(list)
    for a, b, cost in lanes:
        out[a].append((b, cost))
    best, heap = {}, [(Decimal(0), 0, "", origin)]
    while heap:
        cost, legs, previous, node = heapq.heappop(heap)
        if node in best:
            continue
        best[node] = (cost, legs, previous)
        for other, price in out[node]:
            heapq.heappush(heap, (cost + price, legs + 1, node, other))
    del best[origin]
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routes_match_dijkstra(spark, folder):
    tables_dir = f"{data_root()}/{folder}"
    got = freight.origin_cheapest_routes(spark, tables_dir).collect()
    lanes = [tuple(r) for r in freight.cheapest_lanes(freight.transfer_cost_amounts(spark, tables_dir)).collect()]
    reach = Counter(a for a, _, _ in lanes)
    origin = min(reach, key=lambda z: (-reach[z], z))
    assert {r["departure_zipcode"] for r in got} == {origin}
    assert {r["arrival_zipcode"]: (r["total_cost"], r["legs"], r["previous_zipcode"]) for r in got} == _dijkstra(lanes, origin)


def test_routes_with_detours_ties_and_free_lanes(spark):
    lanes = [("a", "b", 9), ("a", "c", 2), ("c", "b", 3), ("b", "d", 0), ("a", "e", 5), ("e", "d", 0), ("d", "a", 1), ("x", "y", 1)]
    table = spark.createDataFrame(lanes, "departure string, arrival string, cost int")
    got = {r["node"]: (int(r["total_cost"]), r["legs"], r["previous"]) for r in cheapest_routes(table, "a").collect()}
    assert got == {"c": (2, 1, "a"), "b": (5, 2, "c"), "e": (5, 1, "a"), "d": (5, 2, "e")}


def test_no_lanes_no_routes(spark):
    empty = spark.createDataFrame([], "departure string, arrival string, cost decimal(12,2)")
    assert freight.routes_from(empty).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_plain_counts(spark, folder):
    tables_dir = f"{data_root()}/{folder}"
    con = duck(tables_dir)
    want = {}
    for table in profiles.RAW_TABLES:
        for column, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            counts = dict(con.execute(f'SELECT "{column}", COUNT(*) FROM {table} GROUP BY 1').fetchall())
            nulls = counts.pop(None, 0)
            want[table, column] = (nulls + sum(counts.values()), nulls, len(counts), max(counts.values(), default=0))
    got = {(r[0], r[1]): tuple(r)[2:] for r in profiles.input_column_profile(spark, tables_dir).collect()}
    assert got == want


def test_profile_of_odd_values_and_of_no_rows(spark):
    nan = float("nan")
    rows = [(0.0, "a"), (-0.0, "a "), (nan, None), (nan, ""), (nan, ""), (None, "")]
    table = spark.createDataFrame(rows, "number double, word string")
    assert {tuple(r) for r in column_profile(table).collect()} == {("number", 6, 1, 2, 3), ("word", 6, 1, 3, 3)}
    assert {tuple(r) for r in column_profile(table.where("false")).collect()} == {("number", 0, 0, 0, 0), ("word", 0, 0, 0, 0)}


def test_running_total_over_many_slices(spark):
    numbers = spark.range(1000).select("id", (F.col("id") % 7).alias("v"))
    rows = running_total(numbers, [F.col("id").desc()], "v", "before", "total").collect()
    values = {i: i % 7 for i in range(1000)}
    suffix, want = 0, {}
    for i in reversed(range(1000)):
        want[i] = suffix
        suffix += values[i]
    assert {r["id"]: r["before"] for r in rows} == want
    assert {r["total"] for r in rows} == {suffix}


def test_revenue_classes_without_income(spark):
    lines = spark.createDataFrame([("x", -1.0), ("y", 0.0), (None, 5.0), ("z", None)], "item_id string, amount_spent float")
    got = {tuple(r)[0]: tuple(r)[2:] for r in orders.revenue_classes(lines).collect()}
    assert got == {"x": (None, "C"), "y": (None, "C")}


def test_a_rerun_replaces_the_named_folder(spark, tables_dir, small_tables_dir, tmp_path):
    folder = str(tmp_path / "sessions")
    sessions.session_table_load(spark, tables_dir, folder)
    again = sessions.session_table_load(spark, small_tables_dir, folder, mode="overwrite")
    assert again.count() == sessions.checked_sessions(*sessions._tables(spark, small_tables_dir)).count()
    assert spark.read.parquet(f"{folder}/outcome=accepted").where("reject_reason IS NOT NULL").isEmpty()

    ranking = str(tmp_path / "languages")
    survey.top_languages_used(spark, tables_dir, ranking)
    second = survey.top_languages_used(spark, small_tables_dir, ranking, mode="overwrite")
    assert spark.read.csv(ranking).count() == second.count()
