"""Readers and writers for the raw inputs and the report folders."""

from rillet.sources.files import (
    PURCHASE_LINES_SCHEMA,
    QUOTE_LINES_SCHEMA,
    READINGS_SCHEMA,
    read_csv_with_header,
    read_headerless_csv,
    read_table,
    read_text_lines,
)
from rillet.sources.jdbc import hash_slice_predicates, read_jdbc_table
from rillet.sources.sinks import write_csv, write_json_lines, write_parquet

__all__ = [
    "PURCHASE_LINES_SCHEMA",
    "QUOTE_LINES_SCHEMA",
    "READINGS_SCHEMA",
    "hash_slice_predicates",
    "read_csv_with_header",
    "read_headerless_csv",
    "read_jdbc_table",
    "read_table",
    "read_text_lines",
    "write_csv",
    "write_json_lines",
    "write_parquet",
]
