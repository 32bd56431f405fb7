"""Incremental reports over folders that keep receiving files."""

from rillet.streaming.jobs import (
    channel_session_counts_job,
    current_channel_session_counts,
    current_customer_spend_stats,
    current_monthly_active_users,
    current_station_min_temperature,
    current_top_languages_used,
    customer_spend_stats_job,
    monthly_active_users_job,
    parse_quotes_job,
    station_min_temperature_job,
    top_languages_used_job,
)
from rillet.streaming.lookup import bucketed_lookup, join_lookup
from rillet.streaming.snapshots import latest_snapshot_path, read_current, snapshot_writer

__all__ = [
    "bucketed_lookup",
    "join_lookup",
    "channel_session_counts_job",
    "current_channel_session_counts",
    "current_customer_spend_stats",
    "current_monthly_active_users",
    "current_station_min_temperature",
    "current_top_languages_used",
    "customer_spend_stats_job",
    "latest_snapshot_path",
    "monthly_active_users_job",
    "parse_quotes_job",
    "read_current",
    "snapshot_writer",
    "station_min_temperature_job",
    "top_languages_used_job",
]
