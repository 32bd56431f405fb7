"""The command line lists the reports and runs one into a folder."""

from __future__ import annotations

import tempfile

from rillet import cli


def test_lists_every_report():
    names = cli.reports()
    assert {"monthly_active_users", "station_max_temperature", "lane_weekly_costs"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_runs_a_report_into_a_folder(spark, small_tables_dir):
    out = tempfile.mkdtemp(prefix="run-cli-", dir="/tmp") + "/mau"
    assert cli.main(["run", "monthly_active_users", small_tables_dir, out]) == 0
    saved = spark.read.parquet(out)
    assert saved.columns == ["month", "mau"] and saved.count() > 0
