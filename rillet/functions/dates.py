"""Calendar expressions over timestamps and integer ``yyyyMMdd`` dates.

Timestamps are treated as wall-clock values: for ``timestamp_ntz`` columns no
session time zone is applied, so a month or day is the one written in the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text(ts: str | Column) -> Column:
    """``'yyyy-MM'`` of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_prefix(ts: str | Column) -> Column:
    """First seven characters of the timestamp written as text (``'yyyy-MM'``)."""
    return F.left(_col(ts).cast("string"), F.lit(7))


def calendar_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def week_monday(ts: str | Column) -> Column:
    """The Monday on or before the calendar date of a timestamp."""
    return F.to_date(F.date_trunc("week", _col(ts)))


def month_index(ts: str | Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), for whole-month differences."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def yyyymm(date_int: str | Column) -> Column:
    """``yyyyMM`` of an integer ``yyyyMMdd`` date, by floor division; NULL stays NULL."""
    return F.floor(_col(date_int) / F.lit(100)).cast("int")


def yyyy(date_int: str | Column) -> Column:
    """Year of an integer ``yyyyMMdd`` date, by floor division; NULL stays NULL."""
    return F.floor(_col(date_int) / F.lit(10000)).cast("int")


def is_calendar_day(date_int: str | Column) -> Column:
    """True when an integer is a real day written as eight digits ``yyyyMMdd``.

    Pure arithmetic, so impossible days such as 20190231 give False instead of an
    error under ANSI mode. NULL gives NULL.
    """
    d = _col(date_int)
    year = F.floor(d / F.lit(10000))
    month = F.pmod(F.floor(d / F.lit(100)), F.lit(100))
    day = F.pmod(d, F.lit(100))
    leap = ((F.pmod(year, F.lit(4)) == 0) & (F.pmod(year, F.lit(100)) != 0)) | (
        F.pmod(year, F.lit(400)) == 0
    )
    month_length = (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .otherwise(F.lit(0))
    )
    return (d >= F.lit(10000101)) & (d <= F.lit(99991231)) & (day >= 1) & (day <= month_length)


def quote_date(week: str | Column) -> Column:
    """The date of a quote: ``yyyy-MM-dd`` as written, ``WN-yyyy`` or ``WNN-yyyy`` as that ISO week's Monday.

    NULL if there is no such day or week, and for spellings without a year, such as ``week10``.
    """
    w = _col(week)
    iso_form = r"^W(\d{1,2})-(\d{4})$"
    number = F.regexp_extract(w, iso_form, 1).try_cast("int")
    fourth = F.make_date(F.regexp_extract(w, iso_form, 2).try_cast("int"), F.lit(1), F.lit(4))  # always in week 1
    monday = F.date_add(F.date_sub(fourth, F.weekday(fourth)), (number - 1) * 7)
    return F.when(w.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(w, "yyyy-MM-dd")).when(
        F.weekofyear(monday) == number, monday
    )


def quote_week_start(week: str | Column) -> Column:
    """Monday of a quote week written ``yyyy-MM-dd`` or ``WNN-yyyy`` (ISO week NN of yyyy).

    A date gives the Monday on or before it; ``WNN-yyyy`` gives the Monday of that ISO
    week (week 1 holds January 4), or NULL when that year has no such week. Spellings
    without a year, such as ``week10``, and anything else give NULL.
    """
    w = _col(week)
    as_date = F.try_to_date(w, "yyyy-MM-dd")
    iso_form = r"^W(\d{2})-([1-9]\d{3})$"
    iso = F.regexp_extract(w, iso_form, 0) != ""
    num = F.regexp_extract(w, iso_form, 1).cast("int")
    year = F.regexp_extract(w, iso_form, 2).cast("int")
    jan4 = F.make_date(F.when(iso, year), F.lit(1), F.lit(4))
    iso_monday = F.date_sub(jan4, F.pmod(F.dayofweek(jan4) + 5, F.lit(7)))
    from_iso = F.date_add(iso_monday, (num - 1) * 7)
    from_date = F.date_sub(as_date, F.pmod(F.dayofweek(as_date) + 5, F.lit(7)))
    return (
        F.when(w.rlike(r"^\d{4}-\d{2}-\d{2}$") & as_date.isNotNull(), from_date)
        .when(iso & (num >= 1) & (num <= 53) & (F.weekofyear(from_iso) == num), from_iso)
        .otherwise(F.lit(None).cast("date"))
    )
