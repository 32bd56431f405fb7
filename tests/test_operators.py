"""Operators checked against brute-force answers on small tables built here, odd rows included."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from rillet.operators.graph import component_labels, connected_components
from rillet.operators.itemsets import frequent_itemsets, pair_counts
from rillet.operators.ranking import dense_rank, numbered_top_k, top_k_per_group


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 400))
    # A long chain (many rounds of propagation), a hub and random sparse links.
    edges = [(i, i + 1) for i in range(100, 180)] + [(1, n) for n in range(300, 340)]
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)]
    edges += [(5, 5), (7, 6)]
    e = spark.createDataFrame(edges + [(None, 3)], "src long, dst long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r["node"]: r["component_id"] for r in connected_components(e, n).collect()}
    assert got == _union_find(nodes, [(a, b) for a, b in edges])


def test_components_of_long_chains_take_few_rounds(spark):
    n = 1000
    falling = [0, *range(n, 0, -1)]  # the smallest id at one end, the rest falling
    shuffled = list(range(n + 1))
    random.Random(11).shuffle(shuffled)
    for chain in (falling, shuffled):
        links = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
        labels, rounds = component_labels(links)
        assert {r["node"]: r["label"] for r in labels.collect()} == {i: 0 for i in range(1, n + 1)}
        assert rounds <= 2 * math.log2(n)


def test_dense_rank_matches_brute_force(spark):
    rng = random.Random(3)
    values = [float(rng.randint(-20, 20)) for _ in range(500)] + [None, None, -0.0, 0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v double")
    got = {r["k"]: r["r"] for r in dense_rank(df, "v", "r", descending=True, slices=5).collect()}
    order = sorted({v for v in values if v is not None}, reverse=True)
    want = {i: (None if v is None else order.index(v) + 1) for i, v in enumerate(values)}
    assert got == want


def test_numbered_top_k_orders_and_numbers(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "g long, v long")
    rows = numbered_top_k(df, 5, [F.col("v").desc()], "pos").collect()
    assert [(r["pos"], r["v"]) for r in rows] == [(1, 49), (2, 48), (3, 47), (4, 46), (5, 45)]


def test_top_k_per_group_keeps_k_with_ties_by_order(spark):
    df = spark.createDataFrame(
        [("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 1), (None, "q", 9)],
        "g string, t string, n long",
    )
    rows = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("t").asc()], 2).collect()
    got = sorted((r["g"] or "", r["rank"], r["t"]) for r in rows)
    assert got == [("", 1, "q"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]


def test_pair_counts_brute_force(spark):
    baskets = [["a", "b", "c"], ["a", "b", "c"], ["b", "c"], [], ["d"], ["a", "d"]]
    df = spark.createDataFrame([Row(items=b) for b in baskets], "items array<string>")
    got = {(r["lang_a"], r["lang_b"]): r["rows"] for r in pair_counts(df, "items").collect()}
    want = {}
    for b in baskets:
        for p in itertools.combinations(sorted(b), 2):
            want[p] = want.get(p, 0) + 1
    assert got == want


def test_frequent_itemsets_brute_force(spark):
    rng = random.Random(11)
    vocab = list("abcdefg")
    baskets = [sorted(set(rng.sample(vocab, rng.randint(0, 5)))) for _ in range(200)]
    df = spark.createDataFrame([Row(items=b) for b in baskets], "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(df, "items", 0.2).collect()}
    want = {}
    for size in range(1, len(vocab) + 1):
        for combo in itertools.combinations(vocab, size):
            freq = sum(1 for b in baskets if set(combo) <= set(b))
            if freq >= math.ceil(0.2 * len(baskets) - 1e-9) and freq >= 0.2 * len(baskets):
                want[combo] = freq
    assert got == want


def test_consecutive_gaps_with_a_hot_key_across_slices(spark):
    import datetime as dt

    from rillet.operators.sequences import consecutive_gaps

    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    # Key 1 holds most rows, so its rows span several range slices.
    rows = [(1, base + dt.timedelta(seconds=rng.randint(0, 10_000))) for _ in range(400)]
    rows += [(k, base + dt.timedelta(seconds=rng.randint(0, 10_000))) for k in range(2, 40) for _ in range(3)]
    rows += [(1, rows[0][1]), (None, base), (7, None)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz")
    got = sorted((r["k"], round(r["gap_seconds"], 6)) for r in consecutive_gaps(df, "k", "ts").collect())
    want = []
    by_key = {}
    for k, t in rows:
        if k is not None and t is not None:
            by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        want += [(k, round((b - a).total_seconds(), 6)) for a, b in zip(ts, ts[1:])]
    assert got == sorted(want)
