"""Column expressions on small inputs built here, with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rillet.functions.dates import is_calendar_day, month_prefix, month_text, week_monday, yyyymm
from rillet.functions.text import dollar_amount, quote_fields, split_answer


def test_quote_fields_on_sample_sentences(spark):
    # Quote lines made up for the test; some are deliberately malformed.
    lines = [
        ("On 2021-01-04 the cost per ton from 85001 to 85002 is $28.32 at ABC Hauling",),
        ("On week10 the cost per ton from 98001 to 29403 is $175.00 at BlueLine Logistics",),
        ("Quote: On W07-2022 the cost per ton from 00501 to 99950 is $1,234.56 at Ünited  at Sea ",),
        ("on 2021-01-04 the cost per ton from 1 to 2 is $1 at lower case",),
        ("",),
        (None,),
    ]
    df = spark.createDataFrame(lines, "text string")
    rows = [tuple(r) for r in df.select(*quote_fields("text")).collect()]
    assert rows == [
        ("2021-01-04", "85001", "85002", "$28.32", "ABC Hauling"),
        ("week10", "98001", "29403", "$175.00", "BlueLine Logistics"),
        ("W07-2022", "00501", "99950", "$1,234.56", "Ünited  at Sea "),
        ("", "", "", "", ""),
        ("", "", "", "", ""),
        (None, None, None, None, None),
    ]


def test_dollar_amount_spellings(spark):
    costs = ["$28.32", "$1,234.50", "$175", "N/A", "USD123", "$1,23", "$12.3", "$", None, "$99999999999.99"]
    df = spark.createDataFrame([(c,) for c in costs], "cost string")
    got = [r[0] for r in df.select(dollar_amount("cost")).collect()]
    assert got == [Decimal("28.32"), Decimal("1234.50"), Decimal("175.00"), None, None, None, None, None, None, None]


def test_split_answer_trims_cell_ends_only(spark):
    cells = [" a; b;;a; ", "NA", "", None, "\ta;b", "Café;K#"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(split_answer("c")).collect()]
    assert got == [["a", " b", "", "a", ""], ["NA"], [""], None, ["\ta", "b"], ["Café", "K#"]]


def test_calendar_checks(spark):
    days = [20190231, 20200229, 20190229, 20231231, 20230001, 20231301, 990101, -20200101, None, 21000229, 20000229]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(is_calendar_day("d")).collect()]
    assert got == [False, True, False, True, False, False, False, False, None, False, True]
    months = [r[0] for r in df.select(yyyymm("d")).collect()]
    assert months[0] == 201902 and months[8] is None


def test_month_and_week_of_wall_clock_time(spark):
    ts = [dt.datetime(2024, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1), dt.datetime(2024, 1, 7, 12), None]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    got = df.select(month_text("ts"), month_prefix("ts"), week_monday("ts")).collect()
    assert [tuple(r) for r in got] == [
        ("2024-12", "2024-12", dt.date(2024, 12, 30)),
        ("1970-01", "1970-01", dt.date(1969, 12, 29)),
        ("2024-01", "2024-01", dt.date(2024, 1, 1)),
        (None, None, None),
    ]


def test_month_of_zoned_time_follows_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        df = spark.sql("SELECT TIMESTAMP '2020-01-31 20:00:00 UTC' AS ts")
        assert df.select(month_text("ts")).first()[0] == "2020-02"
        ntz = spark.sql("SELECT TIMESTAMP_NTZ '2020-01-31 20:00:00' AS ts")
        assert ntz.select(month_text(F.col("ts"))).first()[0] == "2020-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quote_week_start_spellings(spark):
    from rillet.functions.dates import quote_week_start

    weeks = ["2021-01-04", "2021-01-06", "W01-2022", "W53-2020", "W53-2021", "week10", "W00-2022", "2021-02-30", None]
    df = spark.createDataFrame([(w,) for w in weeks], "w string")
    got = [r[0] for r in df.select(quote_week_start("w")).collect()]
    assert got == [
        dt.date(2021, 1, 4),
        dt.date(2021, 1, 4),
        dt.date(2022, 1, 3),
        dt.date(2020, 12, 28),
        None,
        None,
        None,
        None,
        None,
    ]
