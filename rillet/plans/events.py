"""User events: what each user did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.asof import latest_of_other_kind
from rillet.sources.files import read_table


def with_previous_type(events: DataFrame) -> DataFrame:
    """Each event with its user's latest earlier event of another type, and the seconds between them.

    Events at one time are in the order of ``event_id``. Repeated events change nothing but the number
    of rows. Events without a user or time are kept, with nothing before them.
    """
    rows = events.select("event_id", "user_id", "event_type", "ts")
    before = F.col("_earlier")
    return latest_of_other_kind(rows, "user_id", "event_type", ["ts", "event_id"], "_earlier").select(
        "event_id",
        "user_id",
        "event_type",
        "ts",
        before["event_id"].alias("previous_event_id"),
        before["event_type"].alias("previous_type"),
        F.timestamp_diff("SECOND", before["ts"], F.col("ts")).alias("seconds_since"),
    )


def event_previous_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with what its user did before it that was of another type."""
    return with_previous_type(read_table(spark, tables_dir, "events"))


PREVIOUS_OTHER_TYPE_DUCKDB = """
WITH ordered AS (
  SELECT *, LAG({'id': event_id, 'type': event_type, 'ts': ts}) OVER by_user AS before
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW by_user AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
), found AS (
  SELECT *, LAST_VALUE(CASE WHEN before IS NOT NULL AND before.type IS DISTINCT FROM event_type THEN before END IGNORE NULLS) OVER (
    PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST ROWS UNBOUNDED PRECEDING) AS other
  FROM ordered
)
SELECT event_id, user_id, event_type, ts, other.id AS previous_event_id, other.type AS previous_type,
  CAST(floor(epoch_us(ts - other.ts) / 1000000) AS BIGINT) AS seconds_since
FROM found
UNION ALL
SELECT event_id, user_id, event_type, ts, NULL, NULL, NULL FROM events WHERE user_id IS NULL OR ts IS NULL
"""
