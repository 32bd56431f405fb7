"""Readers and writers: exact round trips through files the tests write themselves."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.plans import freight, orders, survey, weather
from rillet.sources.files import (
    PURCHASE_LINES_SCHEMA,
    READINGS_SCHEMA,
    read_csv_with_header,
    read_headerless_csv,
    read_text_lines,
)
from rillet.sources.jdbc import hash_slice_predicates
from rillet.sources.sinks import write_csv, write_json_lines


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-sources-", dir="/tmp")


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_headerless_csv_bad_fields_become_null_and_extra_fields_are_ignored(spark):
    # Readings made up for the test, with deliberately broken fields.
    path = _write(
        f"{_folder()}/readings.csv",
        "ZQM1,20180101,TMIN,-78,E,,a,0800\n"
        "ZQM1 ,2019023x,TMIN,oops\n"
        "zqm2,20180102,TMAX\n"
        "ZQM3,20180103,TMIN,NaN,,,,\n",
    )
    rows = [tuple(r) for r in read_headerless_csv(spark, path, READINGS_SCHEMA).collect()]
    assert rows[0] == ("ZQM1", 20180101, "TMIN", -78.0)
    assert rows[1] == ("ZQM1 ", None, "TMIN", None)
    assert rows[2] == ("zqm2", 20180102, "TMAX", None)
    assert rows[3][3] != rows[3][3]  # NaN


def test_float_amount_widens_to_double(spark):
    path = _write(f"{_folder()}/lines.csv", "7,1,28.32\n")
    total = orders.total_spend(read_headerless_csv(spark, path, PURCHASE_LINES_SCHEMA)).first()
    assert total["total_spent"] == 28.31999969482422


def test_csv_with_header_keeps_text_and_padding(spark):
    # Survey answers made up for the test, including a quoted comma and doubled quotes.
    path = _write(
        f"{_folder()}/survey.csv",
        'ResponseId,Country,LanguageHaveWorkedWith,LanguageWantToWorkWith\n'
        '1,NA, a;b ,\n'
        '2,"Land, East","say ""hi""",x\n',
    )
    rows = read_csv_with_header(spark, path, ["ResponseId", "LanguageHaveWorkedWith", "LanguageWantToWorkWith"], escape='"').collect()
    assert [tuple(r) for r in rows] == [("1", " a;b ", None), ("2", 'say "hi"', "x")]
    arrays = survey.language_arrays(read_csv_with_header(spark, path, escape='"')).collect()
    assert arrays[0]["language_have"] == ["a", "b"]


def test_text_lines_keep_blank_lines_and_drop_line_endings(spark):
    # Lines made up for the test, with Windows line endings and a blank line.
    path = _write(f"{_folder()}/quotes.txt", "On a line\r\n\r\nsecond\n")
    rows = [r["text"] for r in read_text_lines(spark, path).collect()]
    assert rows == ["On a line", "", "second"]


def test_csv_sink_round_trip_and_overwrite_replaces(spark):
    base = _folder()
    df = spark.createDataFrame([(" padded ", 1), ("", 2), (None, 3)], "t string, n long")
    write_csv(df, f"{base}/out", mode="errorifexists")
    write_csv(df.where("n = 1"), f"{base}/out", mode="overwrite")
    back = spark.read.schema("t string, n long").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(f"{base}/out")
    assert [tuple(r) for r in back.collect()] == [(" padded ", 1)]


def test_json_sink_leaves_out_null_fields(spark):
    base = _folder()
    df = spark.createDataFrame([("a", None)], "x string, y string")
    write_json_lines(df, f"{base}/json")
    text = spark.read.text(f"{base}/json").first()[0]
    assert text == '{"x":"a"}'


def test_parse_and_save_writes_csv_and_json_of_every_line(spark):
    base = _folder()
    path = _write(
        f"{base}/quotes.txt",
        "On 2021-01-04 the cost per ton from 85001 to 85002 is $28.32 at ABC Hauling\nheader,line\n",
    )
    parsed = freight.parse_and_save(spark, path, f"{base}/csv", f"{base}/json")
    assert parsed.count() == 2
    fields = ",".join(f"{c} string" for c in freight.QUOTE_FIELDS)
    back_json = spark.read.schema(fields).json(f"{base}/json")
    assert sorted(tuple(r) for r in back_json.collect()) == sorted(tuple(r) for r in parsed.collect())
    assert spark.read.schema(fields).csv(f"{base}/csv").count() == 2


def test_readings_sql_view_equals_dataframe(spark):
    df = spark.createDataFrame(
        [("A", 1, "TMIN", 3.0), ("A", 1, "TMIN", float("nan")), ("B", 1, "TMIN", None), (None, 1, "TMIN", -1.0), ("A", 1, "tmin", -50.0)],
        READINGS_SCHEMA,
    )
    a = {tuple(r) for r in weather.lowest_per_station(df).collect()}
    b = {tuple(r) for r in weather.lowest_tmin_sql(spark, df).collect()}
    assert a == b == {("A", 3.0), ("B", None), (None, -1.0)}


@pytest.mark.parametrize("slices", [1, 5, 40])
def test_hash_slices_cover_every_key_once(spark, slices):
    keys = [f"{n * 0x10101:08x}{n:024x}" for n in range(0, 65536, 257)] + ["", "Zz'x", "~", "é", "ffffffff", None]
    df = spark.createDataFrame([(k,) for k in keys], "sessionid string")
    predicates = hash_slice_predicates("sessionid", slices)
    assert len(predicates) == slices
    hits = df.select(sum((F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in predicates), F.lit(0)).alias("n"))
    assert {r["n"] for r in hits.collect()} == {1}


def test_staged_totals_equal_both_spellings(spark):
    df = spark.createDataFrame([("1", "9", 1.5), ("1", None, None), (None, "2", 2.0), ("2", "2", None)], PURCHASE_LINES_SCHEMA)
    a = {tuple(r) for r in orders.total_spend(df).collect()}
    b = {tuple(r) for r in orders.total_spend_renamed(df).collect()}
    assert a == b == {("1", 1.5), (None, 2.0), ("2", None)}


def test_csv_keeps_empty_null_and_padding_apart(spark):
    base = _folder()
    df = spark.createDataFrame([("", 1), (None, 2), ("  padded ", 3), ('say "hi", ok', 4)], "t string, n long")
    write_csv(df, f"{base}/out")
    back = read_headerless_csv(spark, f"{base}/out", "t string, n long").collect()
    assert sorted((r["n"], r["t"]) for r in back) == [(1, ""), (2, None), (3, "  padded "), (4, 'say "hi", ok')]
