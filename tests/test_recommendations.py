"""Recommendations reach as many hidden purchases as best-seller lists, and stay within a customer's market."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from rillet.plans import recommendations
from tests.conftest import data_root, duck


def _plain(pairs):
    """Hidden items, the rest, and the plain top ten of best sellers that each customer lacks."""
    own = defaultdict(set)
    for customer, item in pairs:
        own[customer].add(item)
    mark = lambda customer, item: hashlib.md5(f"{customer}|{item}".encode()).hexdigest()
    hidden = {c: min(items, key=lambda item: mark(c, item)) for c, items in own.items() if len(items) > 1}
    for customer, item in hidden.items():
        own[customer].discard(item)
    buyers = Counter(item for items in own.values() for item in items)
    best = sorted(buyers, key=lambda item: (-buyers[item], item.encode()))
    top = {c: [item for item in best if item not in own[c]][:10] for c in hidden}
    return hidden, own, top


def _lists(rows):
    lists = defaultdict(dict)
    for r in rows:
        lists[r["cust_id"]][r["place"]] = r["item_id"]
    assert all(sorted(places) == list(range(1, len(places) + 1)) for places in lists.values())
    return {customer: [places[i] for i in sorted(places)] for customer, places in lists.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hidden_purchases_are_found(spark, folder):
    tables_dir = f"{data_root()}/{folder}"
    sql = "SELECT DISTINCT cust_id, item_id FROM customer_orders WHERE cust_id IS NOT NULL AND item_id IS NOT NULL"
    hidden, own, top = _plain(duck(tables_dir).execute(sql).fetchall())
    got = _lists(recommendations.customer_item_recommendations(spark, tables_dir).collect())
    assert {c: len(items) for c, items in got.items()} == {c: len(items) for c, items in top.items() if items}
    assert all(len(set(items)) == len(items) and not own[c] & set(items) for c, items in got.items())
    hits = lambda lists: sum(hidden[c] in items for c, items in lists.items())
    assert hits(got) >= 0.9 * hits(top)


def test_small_markets_are_filled_up_from_all(spark):
    """One large market, one of three items, and a customer with a single item, who gets no list."""
    pairs = [(f"c{i}", f"i{(i * 7 + k) % 30}") for i in range(60) for k in range(8)]
    pairs += [(f"d{i}", f"j{k}") for i in range(5) for k in range(3)] + [("e", "i0"), (None, "i1"), ("f", None)]
    hidden, own, top = _plain([pair for pair in pairs if None not in pair])
    lines = spark.createDataFrame([*pairs, *pairs[:40]], "cust_id string, item_id string")
    got = _lists(recommendations.recommended_items(*recommendations.without_hidden(lines)).collect())
    assert set(got) == set(hidden) and all(len(items) == 10 for items in got.values())
    for customer, items in got.items():
        if customer[0] == "c":
            assert all(item[0] == "i" for item in items)
        else:
            near = [item for item in items if item[0] == "j"]
            assert items[: len(near)] == near and not own[customer] & set(items)
    assert recommendations.recommended_items(*recommendations.without_hidden(lines.limit(0))).collect() == []
