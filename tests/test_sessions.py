"""Session joins and per-user reports on small tables built here, with repeated and NULL keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.plans import sessions

CHANNELS = "userid bigint, sessionid string, channel string"
STARTS = "sessionid string, ts timestamp_ntz"


@pytest.fixture
def small(spark):
    channels = spark.createDataFrame([(10, "1", "Email"), (20, "2", "Search"), (30, None, "Video")], CHANNELS)
    t = dt.datetime(2024, 1, 1)
    starts = spark.createDataFrame([("1", t), ("1", t), ("3", t), (None, t)], STARTS)
    return channels, starts


@pytest.mark.parametrize(
    "how,rows",
    [("inner", 2), ("left", 4), ("right", 4), ("full_outer", 6), ("left_semi", 1), ("left_anti", 2)],
)
def test_join_types_on_repeated_and_null_keys(small, how, rows):
    assert sessions.session_rows(*small, how).count() == rows


def test_full_outer_keeps_the_key_of_either_side(small):
    keys = sorted((r["sessionid"] or "-") for r in sessions.session_rows(*small, "full_outer").collect())
    assert keys == ["-", "-", "1", "1", "2", "3"]


def test_channel_counts_multiply_repeated_starts(small):
    channels, starts = small
    got = {r["channel"]: r["count"] for r in sessions.sessions_per_channel(channels, starts).collect()}
    assert got == {"Email": 2}


def test_case_difference_is_no_match(spark):
    channels = spark.createDataFrame([(1, "ab", "Email")], CHANNELS)
    starts = spark.createDataFrame([("AB", dt.datetime(2024, 1, 1))], STARTS)
    assert sessions.session_rows(channels, starts).count() == 0
    assert sessions.session_rows(channels, starts, "left_anti").count() == 1


def test_first_touch_prefers_a_named_channel_at_the_first_time(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    joined = spark.createDataFrame(
        [(1, "a", None, t0), (1, "b", "Video", t0), (1, "c", "Email", t1), (2, "d", None, t0), (None, "e", "X", t0)],
        "userid bigint, sessionid string, channel string, ts timestamp_ntz",
    )
    got = {r["userid"]: (r["first_ts"], r["channel"]) for r in sessions.first_touch(joined).collect()}
    assert got == {1: (t0, "Video"), 2: (t0, None)}


def test_rolling_window_counts_each_user_once(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 20)] + [dt.datetime(2024, 2, 15)]
    rows = [(1, f"s{i}", "Email", t) for i, t in enumerate(days)] + [(2, "x", "Email", dt.datetime(2024, 1, 28))]
    joined = spark.createDataFrame(rows, "userid bigint, sessionid string, channel string, ts timestamp_ntz")
    got = {r["day"]: r["active_28d"] for r in sessions.rolling_active(joined).collect()}
    assert got == {
        dt.date(2024, 1, 1): 1,
        dt.date(2024, 1, 2): 1,
        dt.date(2024, 1, 20): 1,
        dt.date(2024, 1, 28): 2,
        dt.date(2024, 2, 15): 2,
    }


def test_conflicts_count_null_as_a_value(spark):
    channels = spark.createDataFrame(
        [(1, "s", "Email"), (1, "s", None), (1, "t", "Email"), (1, "t", "Email"), (None, "u", "A"), (2, "u", "A")],
        CHANNELS,
    )
    got = {tuple(r) for r in sessions.conflicting_sessions(channels).collect()}
    assert got == {("s", 2, 1, 1), ("u", 2, 1, 1)}


def test_repeats_on_both_sides_are_removed_before_the_join(spark):
    # One session sent a thousand times by both sources, made up for this test.
    channels = spark.createDataFrame([(1, "s", "Search")] * 1000, "userid long, sessionid string, channel string")
    starts = spark.createDataFrame([("s", "2024-05-01 10:00:00")] * 1000, "sessionid string, ts string").select(
        "sessionid", F.col("ts").cast("timestamp_ntz").alias("ts")
    )
    joined = sessions.distinct_session_rows(channels, starts)
    assert joined.count() == 1
    assert [tuple(r) for r in sessions.monthly_active(joined).collect()] == [("2024-05", 1)]
    assert [tuple(r) for r in sessions.monthly_active_by_sql(spark, channels, starts).collect()] == [("2024-05", 1)]
    assert [tuple(r) for r in sessions.channel_unique_users_by_sql(spark, channels, starts).collect()] == [("Search", 1)]
