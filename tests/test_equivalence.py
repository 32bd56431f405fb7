"""Reports written both with the DataFrame API and in SQL return the same rows."""

from __future__ import annotations

import pytest

from rillet.plans import orders, sessions, weather
from tests.conftest import rows_of_spark

PAIRS = [
    (weather.station_lowest_tmin, weather.station_min_temperature_sql),
    (orders.customer_spend_stats, orders.customer_spend_stats_sql),
    (orders.customer_totals, orders.customer_total_spend_renamed),
    (sessions.monthly_active_users, sessions.monthly_active_users_sql),
]


@pytest.mark.parametrize("frame,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dataframe_and_sql_forms_agree(spark, frame, sql, folder):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{folder}"
    assert rows_of_spark(frame(spark, tables_dir)) == rows_of_spark(sql(spark, tables_dir))


def test_monthly_orders_are_opposite(spark, tables_dir):
    up = [r["month"] for r in sessions.monthly_active_users(spark, tables_dir).collect()]
    down = [r["month"] for r in sessions.monthly_active_users_sql(spark, tables_dir).collect()]
    assert up[0] is None and down[-1] is None
    assert up[1:] == list(reversed(down[:-1]))
