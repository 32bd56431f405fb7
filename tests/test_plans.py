"""Physical plans: filters and columns reach the scan, top-k avoids a full sort, no Python."""

from __future__ import annotations

from rillet.plans import freight, orders, sessions, survey, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tmin_filter_and_columns_reach_the_scan(spark, tables_dir):
    plan = _plan(weather.station_max_temperature(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(measure_type), EqualTo(measure_type,TMAX)]" in plan
    assert "ReadSchema: struct<stationID:string,measure_type:string,temperature:float>" in plan


def test_ranking_is_a_take_ordered_top_k(spark, tables_dir):
    arrays = survey.language_arrays(spark.read.parquet(f"{tables_dir}/survey_responses.parquet"))
    plan = _plan(survey.top_mentions(arrays, "language_have"))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<LanguageHaveWorkedWith:string>" in plan


def test_spend_stats_is_one_partial_and_one_final_aggregate(spark, tables_dir):
    plan = _plan(orders.customer_spend_stats(spark, tables_dir))
    assert plan.count("HashAggregate") == 2 and plan.count("Exchange") == 1


def test_channel_counts_pre_aggregate_the_start_rows(spark, tables_dir):
    plan = _plan(sessions.channel_session_counts(spark, tables_dir))
    assert "ReadSchema: struct<sessionid:string>" in plan


def test_no_report_evaluates_python(spark, tables_dir):
    reports = [
        weather.station_yearly_extremes,
        orders.top_customers_by_spend,
        freight.lane_cheapest_vendor,
        survey.language_pair_counts,
        survey.have_want_transitions,
        sessions.rolling_28d_active_users,
        sessions.monthly_retention_cohorts,
        sessions.user_first_touch_channel,
    ]
    for report in reports:
        plan = _plan(report(spark, tables_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, report.__name__


def test_reports_are_ordered(spark, tables_dir):
    months = [r["month"] for r in sessions.monthly_active_users(spark, tables_dir).collect()]
    assert months == sorted(months, key=lambda m: (m is not None, m))
    desc = [r["month"] for r in sessions.monthly_active_users_sql(spark, tables_dir).collect()]
    assert desc == sorted(desc, key=lambda m: (m is None, m and [-ord(c) for c in m]))
    counts = [r["count"] for r in sessions.channel_session_counts(spark, tables_dir).collect()]
    assert counts == sorted(counts, reverse=True)
    ranking = [(r["count"], r["language_have"]) for r in survey.top_languages_used(spark, tables_dir).collect()]
    assert ranking == sorted(ranking, key=lambda x: (-x[0], x[1].encode()))
    vendors = [(r["quotes"], r["vendor"]) for r in freight.vendor_quote_counts(spark, tables_dir).collect()]
    assert vendors == sorted(vendors, key=lambda x: (-x[0], x[1].encode()))
    channels = [r["channel"] for r in sessions.channel_unique_users_sql(spark, tables_dir).collect()]
    assert channels == sorted(channels, key=lambda c: (c is not None, c))
    top = orders.top_customers_by_spend(spark, tables_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_lookup_join_broadcasts_small_and_hashes_large(spark, tables_dir):
    import tempfile

    from rillet.streaming.lookup import bucketed_lookup, join_lookup

    channels = spark.read.parquet(f"{tables_dir}/user_session_channel.parquet")
    starts = spark.read.parquet(f"{tables_dir}/session_timestamp.parquet")
    folder = tempfile.mkdtemp(prefix="run-lookup-", dir="/tmp") + "/lookup"
    lookup, size = bucketed_lookup(spark, channels, "sessionid", folder, buckets=8)
    assert size > 0
    small = _plan(join_lookup(spark, starts, lookup, size, "sessionid"))
    assert "BroadcastHashJoin" in small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = _plan(join_lookup(spark, starts, lookup, size, "sessionid"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in large and "Bucketed: true" in large
    scan_side = large.split("ShuffledHashJoin")[1]
    assert scan_side.count("Exchange") == 1


# Reports whose plans gather rows into one partition, and why that is bounded.
BOUNDED_SINGLE_PARTITION = {
    "top_customers_by_spend": "numbers the ten best rows only",
    "customer_spend_rank": "sums one row per range slice for the rank offsets",
    "user_session_intervals": "sums one row per range slice for the position offsets",
    "survey_pay_completion": "adds up one partial count per task for the median of all",
    "language_growth_gap": "adds up one count of responses per task",
    "customer_basket_affinity": "adds up one count of customers per task",
    "item_revenue_classes": "sums one row per range slice for the running total",
    "monthly_user_growth": "compares each month with the one before, one row per month",
}


def test_no_report_gathers_a_whole_table_into_one_task(spark, tables_dir):
    import inspect

    modules = [weather, orders, freight, survey, sessions]
    checked = 0
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if name.startswith("_") or fn.__module__ != module.__name__ or required != ["spark", "tables_dir"]:
                continue
            if name in ("oldest_months_active_users",):
                continue  # a limit over an ordered report, by definition
            plan = _plan(fn(spark, tables_dir))
            if name in BOUNDED_SINGLE_PARTITION:
                continue
            assert "SinglePartition" not in plan, name
            checked += 1
    assert checked > 50
