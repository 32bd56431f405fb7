"""Column expressions shared by the reports."""

from rillet.functions.dates import (
    calendar_day,
    is_calendar_day,
    month_index,
    month_prefix,
    month_text,
    week_monday,
    yyyy,
    yyyymm,
)
from rillet.functions.text import (
    DOLLAR_AMOUNT_PATTERN,
    QUOTE_FIELDS,
    QUOTE_PATTERN,
    distinct_tokens,
    dollar_amount,
    matches_quote,
    quote_fields,
    regex_groups,
    split_answer,
    unordered_pairs,
)

__all__ = [
    "DOLLAR_AMOUNT_PATTERN",
    "QUOTE_FIELDS",
    "QUOTE_PATTERN",
    "calendar_day",
    "distinct_tokens",
    "dollar_amount",
    "is_calendar_day",
    "matches_quote",
    "month_index",
    "month_prefix",
    "month_text",
    "quote_fields",
    "regex_groups",
    "split_answer",
    "unordered_pairs",
    "week_monday",
    "yyyy",
    "yyyymm",
]
