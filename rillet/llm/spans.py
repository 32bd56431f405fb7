"""Spans of text found by patterns, and how to bring later findings back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A span's kind is its place in the caller's list of kinds; start and end are code points.
SPAN = "struct<kind:int,start:long,end:long>"


def spans_text(spans: Column, kinds: tuple[str, ...], by_start: bool = False) -> Column:
    """``kind:start:end`` of all spans, comma-joined; by kind and start, or by start and kind."""
    names = F.array(*map(F.lit, kinds))
    if by_start:
        order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    else:
        order = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    return F.array_join(
        F.transform(order, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def with_added_spans(found: DataFrame, added: DataFrame, row: str = "row") -> DataFrame:
    """``found`` with the ``spans`` of ``added`` (columns ``row`` and ``span``) appended to each row's own."""
    extra = added.groupBy(row).agg(F.collect_set("span").alias("added"))
    return (
        found.join(extra, row, "left")
        .withColumn("spans", F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
        .drop("added")
    )
