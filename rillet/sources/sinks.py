"""Writers for report folders: headerless CSV, JSON Lines and Parquet tables.

``mode`` is passed straight to Spark's writer. Jobs default to ``errorifexists`` so
that nothing already on disk is replaced unless the caller asks for ``overwrite``.
CSV keeps leading and trailing blanks of text values; Spark would strip them by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = False) -> None:
    """Write ``df`` as CSV part files under ``path`` (no header line by default)."""
    (
        df.write.mode(mode)
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row; NULL fields are left out of the object."""
    df.write.mode(mode).json(path)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write a Parquet table, optionally one sub-folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
