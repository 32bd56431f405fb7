"""Profile of the raw tables, as a first look before any report is trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.profiles import column_profile
from rillet.sources.files import read_table

RAW_TABLES = (
    "weather",
    "customer_orders",
    "transfer_cost",
    "survey_responses",
    "user_session_channel",
    "session_timestamp",
)


def input_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, different values and rows with the most frequent value, per table and column."""
    profiles = [
        column_profile(read_table(spark, tables_dir, table)).select(F.lit(table).alias("table_name"), "*")
        for table in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)
