"""Column expressions over text: quote sentences, delimited answers and money strings.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Freight quote sentence and the names of its five capture groups, in group order.
QUOTE_PATTERN = r"On (\S+) the cost per ton from (\d+) to (\d+) is (\S+) at (.*)"
QUOTE_FIELDS = ("week", "departure_zipcode", "arrival_zipcode", "cost", "vendor")

# A cost written in dollars: '$' then digits, optionally grouped by commas in threes,
# optionally followed by '.' and two digits ('$28.32', '$1,234.50', '$175').
DOLLAR_AMOUNT_PATTERN = r"^\$(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_groups(text: str | Column, pattern: str, names: tuple[str, ...]) -> list[Column]:
    """One column per capture group of the first, unanchored match of ``pattern``.

    A line without a match gives '' in every column; a NULL line gives NULL.
    """
    source = _col(text)
    return [F.regexp_extract(source, pattern, i + 1).alias(n) for i, n in enumerate(names)]


def quote_fields(text: str | Column = "text") -> list[Column]:
    """The five quote fields of a freight sentence, all as unchanged text."""
    return regex_groups(text, QUOTE_PATTERN, QUOTE_FIELDS)


def matches_quote(text: str | Column = "text") -> Column:
    """True where the quote pattern occurs anywhere in the line."""
    return _col(text).rlike(QUOTE_PATTERN)


def dollar_amount(cost: str | Column) -> Column:
    """``decimal(12,2)`` value of a dollar cost string, NULL for any other spelling."""
    c = _col(cost)
    digits = F.regexp_replace(c, r"[$,]", "")
    return F.when(c.rlike(DOLLAR_AMOUNT_PATTERN), digits.try_cast("decimal(12,2)")).otherwise(
        F.lit(None).cast("decimal(12,2)")
    )


def split_answer(cell: str | Column, delimiter: str = ";") -> Column:
    """Array of tokens of a delimited multi-value cell.

    Spaces are stripped from the two ends of the whole cell only (not from each token),
    then the cell is split at every delimiter, keeping empty tokens. A NULL cell gives a
    NULL array. The delimiter is taken literally.
    """
    return F.split(F.trim(_col(cell)), re.escape(delimiter), -1)


def distinct_tokens(tokens: str | Column, drop_empty: bool = False) -> Column:
    """The distinct tokens of an array, sorted ascending in binary string order."""
    arr = _col(tokens)
    if drop_empty:
        arr = F.filter(arr, lambda x: x != F.lit(""))
    return F.array_sort(F.array_distinct(arr))


def unordered_pairs(sorted_tokens: str | Column) -> Column:
    """Every pair ``(a, b)`` with ``a`` before ``b`` in a sorted array of distinct tokens."""
    arr = _col(sorted_tokens)
    return F.flatten(
        F.transform(
            arr,
            lambda a, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("lang_a"), b.alias("lang_b")),
            ),
        )
    )
