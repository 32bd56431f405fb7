"""Return scores, sketches of active users, temperature trends, price dates and network importance against plain answers."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from rillet.functions.dates import quote_date
from rillet.operators.importance import node_importance
from rillet.operators.ranking import group_medians
from rillet.plans import audience, freight, weather
from tests.conftest import data_root, duck


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def _users_by_month(folder):
    rows = duck(folder).execute(
        "SELECT DISTINCT strftime(ts, '%Y-%m'), userid FROM user_session_channel JOIN session_timestamp USING (sessionid) "
        "WHERE userid IS NOT NULL AND ts IS NOT NULL"
    )
    months = defaultdict(set)
    for month, user in rows.fetchall():
        months[month].add(user)
    return months


def test_spans_of_stored_days_are_close_to_exact_counts(spark, folder):
    months = _users_by_month(folder)
    got = {(r["first_month"], r["last_month"]): r["active_users"] for r in audience.active_users_any_span(spark, folder).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), estimate in got.items():
        exact = len(set().union(*(users for month, users in months.items() if first <= month <= last)))
        assert abs(estimate - exact) <= (5 if exact < 50 else 0.1 * exact)


def test_any_days_can_be_asked_for(spark):
    rows = [(user, datetime.datetime(2024, 1, day, 5)) for day in range(1, 31) for user in range(day, day + 10)]
    joined = spark.createDataFrame([*rows, (None, rows[0][1]), (1, None)], "userid long, ts timestamp_ntz")
    summaries = audience.daily_summaries(joined)
    assert summaries.count() == 30
    assert abs(audience.active_users_between(summaries, "2024-01-03", "2024-01-20") - 27) <= 1
    assert audience.active_users_between(summaries, "2025-01-01", "2025-02-01") == 0


def test_scores_beat_the_average_user(spark, folder):
    months = _users_by_month(folder)
    rows = audience.user_return_scores(spark, folder).collect()
    known = set().union(*(users for month, users in months.items() if month < "2024-12"))
    assert {r["userid"]: r["returned"] for r in rows} == {user: user in months["2024-12"] for user in known} and len(rows) == len(known)
    share = sum(r["returned"] for r in rows) / len(rows)
    error = sum((r["return_probability"] - r["returned"]) ** 2 for r in rows) / len(rows)
    assert error <= 0.85 * share * (1 - share)


def test_scores_ignore_the_scored_month_and_later(spark):
    rng = random.Random(2)
    start = lambda month: datetime.datetime(2024, month, rng.randint(1, 28))
    rows = [(user, f"{user}-{month}", start(month)) for user in range(80) for month in range(1, 9) if rng.random() < user / 80]
    later = [(user, f"{user}-late", start(rng.randint(9, 12))) for user in range(0, 80, 3)]
    schema = "userid long, sessionid string, ts timestamp_ntz"
    scores = lambda data: {r["userid"]: r["return_probability"] for r in audience.return_scores(spark.createDataFrame(data, schema), "2024-09").collect()}
    without, with_later = scores(rows), scores(rows + later)
    assert set(without) == set(with_later) and all(abs(p - with_later[user]) < 1e-3 for user, p in without.items())
    mean = lambda users: sum(without[user] for user in users) / len(users)
    assert mean(sorted(without)[-20:]) > mean(sorted(without)[:20]) + 0.3  # who came more often is likelier to return
    first = audience.return_scores(spark.createDataFrame(rows, schema), "2024-02").collect()
    assert first and {r["return_probability"] for r in first} == {0.5}


def test_trends_match_least_squares(spark, folder):
    readings = defaultdict(dict)
    rows = duck(folder).execute(
        "SELECT stationID, TRY_STRPTIME(date::VARCHAR, '%Y%m%d')::DATE AS day, MIN(temperature) FROM weather "
        "WHERE measure_type = 'TMIN' AND isfinite(temperature) AND temperature != -9999 AND day IS NOT NULL GROUP BY ALL"
    )
    for station, day, temperature in rows.fetchall():
        readings[station][day] = temperature
    got = {r["stationID"]: r for r in weather.station_temperature_trend(spark, folder).collect()}
    assert {station: r["days"] for station, r in got.items()} == {station: len(days) for station, days in readings.items()}
    checked = 0
    for station, days in readings.items():
        own = got[station][2:]
        if len(days) < 365:
            assert own == (None, None, None)
            continue
        t = np.array([(day - datetime.date(2000, 1, 1)).days / 365.25 for day in days])
        y = np.array(list(days.values()))
        terms = np.column_stack([np.ones_like(t), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)])
        fit = np.linalg.lstsq(terms, y)[0]
        want = fit[1], 2 * math.hypot(fit[2], fit[3]), math.sqrt(np.mean((y - terms @ fit) ** 2))
        assert own == pytest.approx(want, abs=1e-3)
        checked += 1
    assert checked


def test_dates_of_quotes(spark):
    want = {
        "2021-01-04": "2021-01-04", "2021-01-06": "2021-01-06", "2021-02-30": None, "W01-2022": "2022-01-03", "W1-2022": "2022-01-03",
        "W53-2020": "2020-12-28", "W53-2021": None, "W0-2022": None, "W99-2022": None, "week10": None, "W101-2022": None, "": None,
    }
    rows = spark.createDataFrame([(week,) for week in want], "week string").select("week", quote_date("week").alias("day"))
    assert {r["week"]: r["day"] and str(r["day"]) for r in rows.collect()} == want


def _importance(lanes):
    """Plain power iteration."""
    lanes = {(a, b) for a, b in lanes if a is not None and b is not None and a != b}
    nodes = sorted({node for lane in lanes for node in lane})
    out = defaultdict(list)
    for a, b in lanes:
        out[a].append(b)
    shares = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        loose = sum(share for node, share in shares.items() if not out[node])
        following = dict.fromkeys(nodes, 0.15 / len(nodes) + 0.85 * loose / len(nodes))
        for node, ends in out.items():
            for end in ends:
                following[end] += 0.85 * shares[node] / len(ends)
        shares = following
    return shares


def test_importance_of_rings_stars_and_chains(spark):
    ring = [(f"r{i}", f"r{(i + 1) % 7}") for i in range(7)] + [("r0", "r3")]
    star = [(f"s{i}", "hub") for i in range(20)] + [("hub", "s0")]
    chain = [(f"c{i}", f"c{i + 1}") for i in range(12)]
    lanes = [*ring, *star, *chain, *star, ("hub", "hub"), (None, "x"), ("y", None)]
    got = {r["node"]: r["importance"] for r in node_importance(spark.createDataFrame(lanes, "src string, dst string")).collect()}
    want = _importance(lanes)
    assert set(got) == set(want) and sum(got.values()) == pytest.approx(1)
    assert all(got[node] == pytest.approx(share, rel=1e-3) for node, share in want.items())
    assert node_importance(spark.createDataFrame([("a", "a")], "src string, dst string")).collect() == []


def test_importance_of_freight_hubs(spark):
    folder = f"{data_root()}/sf0.001"
    quotes = freight.quote_fields_of_lines(spark, folder).where("week != ''").collect()
    want = _importance([(r["departure_zipcode"], r["arrival_zipcode"]) for r in quotes])
    got = {r["zipcode"]: r["importance"] for r in freight.freight_hub_importance(spark, folder).collect()}
    assert set(got) == set(want) and all(got[zipcode] == pytest.approx(share, rel=1e-3) for zipcode, share in want.items())


def test_exact_medians_of_groups(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None, "NA"]), rng.choice([None, *range(9)])) for _ in range(300)] + [("none", None), ("one", 5)]
    table = spark.createDataFrame(rows, "key string, value int")
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    want = {key: sorted(values)[(len(values) + 1) // 2 - 1] for key, values in groups.items()}
    assert {r["key"]: r["m"] for r in group_medians(table, ["key"], "value", "m").collect()} == want
    everything = sorted(value for values in groups.values() for value in values)
    assert [r["m"] for r in group_medians(table, [], "value", "m").collect()] == [everything[(len(everything) + 1) // 2 - 1]]
