"""Each report, run over the whole tables, returns exactly the rows its DuckDB statement states."""

from __future__ import annotations

import pytest

from rillet.plans import freight, orders, sessions, survey, weather
from tests.conftest import assert_same_rows, duck

CASES = [
    (weather.station_min_temperature_sql, weather.LOWEST_TMIN_PER_STATION_DUCKDB),
    (weather.station_temperature_readings, weather.TMIN_READINGS_DUCKDB),
    (weather.station_max_temperature, weather.HIGHEST_TMAX_PER_STATION_DUCKDB),
    (weather.station_monthly_min_temperature, weather.LOWEST_TMIN_PER_STATION_MONTH_DUCKDB),
    (weather.station_yearly_extremes, weather.YEARLY_EXTREMES_DUCKDB),
    (weather.station_measure_counts, weather.MEASURE_COUNTS_DUCKDB),
    (weather.weather_readings_dedup, weather.DISTINCT_READINGS_DUCKDB),
    (weather.weather_reading_validation, weather.READINGS_WITH_REJECT_REASON_DUCKDB),
    (weather.station_daily_range, weather.DAILY_TEMPERATURE_RANGE_DUCKDB),
    (weather.station_reading_gaps, weather.READING_COVERAGE_DUCKDB),
    (weather.station_first_frost, weather.FROST_SEASON_BOUNDS_DUCKDB),
    (weather.station_daily_series, weather.DAILY_TMIN_SERIES_DUCKDB),
    (orders.customer_spend_stats, orders.SPEND_STATS_PER_CUSTOMER_DUCKDB),
    (orders.customer_spend_stats_sql, orders.SPEND_STATS_PER_CUSTOMER_DUCKDB),
    (orders.top_customers_by_spend, orders.TEN_LARGEST_SPENDERS_DUCKDB),
    (orders.customer_spend_rank, orders.SPEND_DENSE_RANK_DUCKDB),
    (orders.item_total_revenue, orders.ITEM_LINES_AND_REVENUE_DUCKDB),
    (orders.customer_distinct_items, orders.DISTINCT_ITEMS_PER_CUSTOMER_DUCKDB),
    (orders.item_repeat_buyers, orders.REPEAT_BUYERS_PER_ITEM_DUCKDB),
    (orders.customer_basket_affinity, orders.ITEMS_BOUGHT_TOGETHER_DUCKDB),
    (orders.item_revenue_classes, orders.ITEM_REVENUE_CLASSES_DUCKDB),
    (freight.transfer_cost_unmatched_lines, freight.UNMATCHED_LINE_COUNTS_DUCKDB),
    (freight.transfer_cost_amounts, freight.QUOTES_WITH_DOLLAR_COST_DUCKDB),
    (freight.lane_cost_summary, freight.LANE_COST_RANGE_DUCKDB),
    (freight.vendor_quote_counts, freight.QUOTES_PER_VENDOR_DUCKDB),
    (freight.lane_cheapest_vendor, freight.CHEAPEST_VENDOR_PER_LANE_DUCKDB),
    (freight.lane_weekly_costs, freight.WEEKLY_LANE_COSTS_DUCKDB),
    (freight.vendor_price_history, freight.PRICE_PERIODS_DUCKDB),
    (survey.top_languages_used, survey.TOP_50_USED_DUCKDB),
    (survey.top_languages_wanted, survey.TOP_50_WANTED_DUCKDB),
    (survey.language_have_want_counts, survey.USED_AND_WANTED_MENTIONS_DUCKDB),
    (survey.language_respondent_counts, survey.RESPONDENTS_PER_USED_LANGUAGE_DUCKDB),
    (survey.top_languages_by_country, survey.TOP_5_USED_PER_COUNTRY_DUCKDB),
    (survey.language_pair_counts, survey.USED_LANGUAGE_PAIRS_DUCKDB),
    (survey.have_want_transitions, survey.HAVE_WANT_RESPONDENTS_DUCKDB),
    (survey.survey_responses_dedup, survey.ONE_ROW_PER_RESPONSE_DUCKDB),
    (survey.survey_pay_completion, survey.COMPLETED_PAY_DUCKDB),
    (survey.language_growth_gap, survey.LANGUAGE_GROWTH_GAP_DUCKDB),
    (sessions.channel_session_counts, sessions.JOINED_ROWS_PER_CHANNEL_DUCKDB),
    (sessions.monthly_active_users, sessions.USERS_PER_MONTH_DUCKDB),
    (sessions.monthly_active_users_sql, sessions.USERS_PER_MONTH_DUCKDB),
    (sessions.channel_unique_users_sql, sessions.USERS_PER_CHANNEL_DUCKDB),
    (sessions.session_details, sessions.INNER_SESSION_ROWS_DUCKDB),
    (sessions.session_join_left, sessions.LEFT_SESSION_ROWS_DUCKDB),
    (sessions.session_join_right, sessions.RIGHT_SESSION_ROWS_DUCKDB),
    (sessions.session_join_full_outer, sessions.FULL_SESSION_ROWS_DUCKDB),
    (sessions.sessions_with_timestamp, sessions.CHANNEL_ROWS_WITH_START_DUCKDB),
    (sessions.sessions_without_timestamp, sessions.CHANNEL_ROWS_WITHOUT_START_DUCKDB),
    (sessions.orphan_session_timestamps, sessions.STARTS_WITHOUT_CHANNEL_DUCKDB),
    (sessions.session_conflicts, sessions.CONFLICTING_SESSIONS_DUCKDB),
    (sessions.session_first_timestamp, sessions.EARLIEST_START_PER_SESSION_DUCKDB),
    (sessions.daily_active_users, sessions.USERS_PER_DAY_DUCKDB),
    (sessions.weekly_active_users, sessions.USERS_PER_WEEK_DUCKDB),
    (sessions.monthly_active_users_by_channel, sessions.USERS_PER_MONTH_AND_CHANNEL_DUCKDB),
    (sessions.rolling_28d_active_users, sessions.USERS_IN_TRAILING_28_DAYS_DUCKDB),
    (sessions.channel_monthly_share, sessions.CHANNEL_SHARE_PER_MONTH_DUCKDB),
    (sessions.channel_conversion_paths, sessions.FIRST_THREE_CHANNEL_PATHS_DUCKDB),
    (sessions.monthly_new_users, sessions.NEW_USERS_PER_MONTH_DUCKDB),
    (sessions.monthly_retention_cohorts, sessions.RETENTION_BY_COHORT_DUCKDB),
    (sessions.user_first_touch_channel, sessions.FIRST_TOUCH_DUCKDB),
    (sessions.user_activity_summary, sessions.ACTIVITY_PER_USER_DUCKDB),
    (sessions.monthly_user_growth, sessions.USER_GROWTH_PER_MONTH_DUCKDB),
    (sessions.session_table_load, sessions.CHECKED_SESSIONS_DUCKDB),
]


@pytest.mark.parametrize("report,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_duckdb(spark, report, statement, folder):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{folder}"
    assert_same_rows(report(spark, tables_dir), duck(tables_dir), statement)
