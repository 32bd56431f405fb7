"""Reports with no exact SQL statement, checked against brute-force answers over whole tables."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest

from rillet.plans import freight, orders, sessions, survey, weather
from tests.conftest import duck

FOLDERS = ["sf0.01", "odd"]


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (5 if exact < 50 else 0.1 * exact)


@pytest.fixture(params=FOLDERS)
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_monthly_active_users_approx_within_bound(spark, folder):
    got = {r["month"]: r["mau_approx"] for r in sessions.monthly_active_users_approx(spark, folder).collect()}
    exact = {r["month"]: r["mau"] for r in sessions.monthly_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[m], exact[m]) for m in exact)


def test_language_respondents_approx_within_bound(spark, folder):
    got = {r["language"]: r["respondents_approx"] for r in survey.language_respondent_counts_approx(spark, folder).collect()}
    exact = {r["language"]: r["respondents"] for r in survey.language_respondent_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def _rank_ok(values: list[float], q: float, answer: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_tmin_quantiles_rank_error(spark, folder):
    con = duck(folder)
    rows = con.execute(
        "SELECT stationID, temperature FROM weather WHERE measure_type = 'TMIN' "
        "AND temperature IS NOT NULL AND NOT isnan(temperature)"
    ).fetchall()
    by_station = defaultdict(list)
    for s, t in rows:
        by_station[s].append(t)
    got = weather.station_temperature_quantiles_approx(spark, folder).collect()
    assert {r["stationID"] for r in got} == set(by_station)
    for r in got:
        vals = by_station[r["stationID"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.9, r["p90"])


def test_median_spend_rank_error(spark, folder):
    con = duck(folder)
    rows = con.execute("SELECT cust_id, amount_spent FROM customer_orders WHERE amount_spent IS NOT NULL").fetchall()
    by_cust = defaultdict(list)
    for c, a in rows:
        by_cust[c].append(a)
    got = orders.customer_spend_median_approx(spark, folder).collect()
    assert {r["cust_id"] for r in got} == set(by_cust)
    for r in got:
        assert r["n"] == len(by_cust[r["cust_id"]])
        assert _rank_ok(by_cust[r["cust_id"]], 0.5, r["median_spent"])


def test_frequent_language_sets_brute_force(spark, folder):
    con = duck(folder)
    answers = con.execute(
        "SELECT ResponseId, any_value(LanguageHaveWorkedWith) FROM survey_responses "
        "WHERE LanguageHaveWorkedWith IS NOT NULL GROUP BY ResponseId"
    ).fetchall()
    baskets = [frozenset(t for t in a.strip(" ").split(";") if t != "") for _, a in answers]
    need = 0.05 * len(baskets)
    counts = defaultdict(int)
    for b in baskets:
        counts_b = sorted(b)
        for t in counts_b:
            counts[(t,)] += 1
    want = {k: v for k, v in counts.items() if v >= need}
    level = list(want)
    size = 1
    while level:
        size += 1
        items = sorted({t for k in level for t in k})
        candidates = [c for c in itertools.combinations(items, size) if all(s in want for s in itertools.combinations(c, size - 1))]
        level = []
        for c in candidates:
            f = sum(1 for b in baskets if b.issuperset(c))
            if f >= need:
                want[c] = f
                level.append(c)
    got = {tuple(r["items"]): r["freq"] for r in survey.language_frequent_itemsets(spark, folder).collect()}
    assert got == want


def test_identity_components_brute_force(spark, folder):
    con = duck(folder)
    pairs = con.execute(
        "SELECT DISTINCT sessionid, userid FROM user_session_channel WHERE userid IS NOT NULL"
    ).fetchall()
    users = sorted({u for _, u in pairs})
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_session = defaultdict(list)
    for s, u in pairs:
        by_session[s].append(u)
    for members in by_session.values():
        for u in members[1:]:
            a, b = find(members[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in users:
        groups[find(u)].append(u)
    want = {u: min(g) for g in groups.values() for u in g}
    got = {r["userid"]: r["component_id"] for r in sessions.user_identity_components(spark, folder).collect()}
    assert got == want


def test_median_pay_per_language_rank_error(spark, folder):
    con = duck(folder)
    rows = con.execute(
        "SELECT ResponseId, any_value(LanguageHaveWorkedWith), any_value(ConvertedCompYearly) "
        "FROM survey_responses GROUP BY ResponseId"
    ).fetchall()
    pays = defaultdict(list)
    for _, have, pay in rows:
        if have is None or pay is None or not pay.strip(" ").isdigit() or not pay.strip(" ").isascii():
            continue
        for token in {t for t in have.strip(" ").split(";") if t != ""}:
            pays[token].append(int(pay.strip(" ")))
    got = survey.language_median_compensation(spark, folder).collect()
    assert {r["language"] for r in got} == set(pays)
    for r in got:
        assert r["respondents"] == len(pays[r["language"]])
        assert _rank_ok(pays[r["language"]], 0.5, r["median_pay"])


def test_dedup_keeps_exactly_one_row_per_response(spark, folder):
    con = duck(folder)
    ids = con.execute("SELECT COUNT(DISTINCT ResponseId) FROM survey_responses").fetchall()[0][0]
    out = survey.survey_responses_dedup(spark, folder)
    assert out.count() == ids == out.select("ResponseId").distinct().count()


def test_session_intervals_brute_force(spark, folder):
    con = duck(folder)
    rows = con.execute(
        "SELECT c.userid, s.start FROM (SELECT DISTINCT userid, sessionid FROM user_session_channel "
        "WHERE userid IS NOT NULL) c JOIN (SELECT sessionid, MIN(ts) AS start FROM session_timestamp "
        "WHERE ts IS NOT NULL GROUP BY sessionid) s USING (sessionid)"
    ).fetchall()
    starts = defaultdict(list)
    for u, t in rows:
        starts[u].append(t)
    got = {r["userid"]: r for r in sessions.user_session_intervals(spark, folder).collect()}
    assert set(got) == set(starts)
    for u, ts in starts.items():
        ts.sort()
        gaps = [(b - a).total_seconds() for a, b in zip(ts, ts[1:])]
        assert got[u]["sessions"] == len(ts)
        if not gaps:
            assert got[u]["median_gap_seconds"] is None
        else:
            assert _rank_ok(gaps, 0.5, got[u]["median_gap_seconds"])


def test_vendor_quarter_median_rank_error(spark, folder):
    quotes = freight.transfer_cost_amounts(spark, folder)
    rows = (
        quotes.where("cost_usd IS NOT NULL")
        .select("vendor", freight.quote_week_start("week").alias("w"), "cost_usd")
        .collect()
    )
    groups = defaultdict(list)
    for r in rows:
        q = None if r["w"] is None else f"{r['w'].year}-Q{(r['w'].month - 1) // 3 + 1}"
        groups[(r["vendor"], q)].append(r["cost_usd"])
    got = freight.vendor_quarterly_prices(spark, folder).collect()
    assert {(r["vendor"], r["quarter"]) for r in got} == set(groups)
    for r in got:
        values = groups[(r["vendor"], r["quarter"])]
        assert r["quotes"] == len(values)
        assert _rank_ok(values, 0.5, r["median_cost"])


def test_anomalous_readings_brute_force(spark, folder):
    import datetime as dt

    con = duck(folder)
    rows = con.execute(
        "SELECT stationID, measure_type, date, temperature FROM weather "
        "WHERE measure_type IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)"
    ).fetchall()
    groups = defaultdict(list)
    for s, m, d, t in rows:
        try:
            dt.datetime.strptime(str(d), "%Y%m%d")
        except ValueError:
            continue
        if not 10000101 <= d <= 99991231:
            continue
        groups[(s, m, d // 100 % 100)].append((d, float(t)))
    want, unsure = set(), set()
    for key, items in groups.items():
        values = [t for _, t in items]
        mean = math.fsum(values) / len(values)
        sd = math.sqrt(math.fsum((v - mean) ** 2 for v in values) / len(values))
        if sd <= 0:
            continue
        for d, t in items:
            z = (t - mean) / sd
            row = (key[0], key[1], d, round(t, 3))
            if abs(abs(z) - 3) < 1e-9:
                unsure.add(row)
            elif abs(z) > 3:
                want.add(row)
    got = {(r["stationID"], r["measure_type"], r["date"], round(r["temperature"], 3))
           for r in weather.station_anomaly_days(spark, folder).collect()}
    assert got - unsure == want - unsure


def _band(answer):
    if answer is None:
        return None
    text = answer.strip(" ")
    if text == "Less than 1 year":
        return "<1"
    if text == "More than 50 years":
        return ">20"
    if not (text.isascii() and text.isdigit() and len(text) <= 3):
        return None
    years = int(text)
    if years < 1:
        return "<1"
    return "1-5" if years <= 5 else "6-10" if years <= 10 else "11-20" if years <= 20 else ">20"


def test_median_pay_per_experience_rank_error(spark, folder):
    con = duck(folder)
    rows = con.execute(
        "SELECT ResponseId, any_value(YearsCode), any_value(ConvertedCompYearly) FROM survey_responses GROUP BY ResponseId"
    ).fetchall()
    pays = defaultdict(list)
    for _, years, pay in rows:
        if pay is None or not pay.strip(" ").isascii() or not pay.strip(" ").isdigit() or len(pay.strip(" ")) > 18:
            continue
        pays[_band(years)].append(int(pay.strip(" ")))
    got = survey.survey_pay_by_experience(spark, folder).collect()
    assert {r["experience_band"] for r in got} == set(pays)
    for r in got:
        assert r["respondents"] == len(pays[r["experience_band"]])
        assert _rank_ok(pays[r["experience_band"]], 0.5, r["median_pay"])
