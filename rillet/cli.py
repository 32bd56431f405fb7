"""Run one report over a folder of Parquet tables and save the result.

    python -m rillet.cli list
    python -m rillet.cli run monthly_active_users /data/tables /data/reports/mau --format parquet

Reports are the functions of ``(spark, tables_dir)`` in ``rillet.plans``; the session
is whatever ``SparkSession.builder.getOrCreate()`` returns under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillet.plans import audience, events, freight, orders, profiles, recommendations, sessions, survey, weather

MODULES = [weather, orders, freight, survey, sessions, audience, events, recommendations, profiles]


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public report of the plans modules, by function name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rillet")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and save it")
    run.add_argument("report")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name in sorted(available):
            summary = (available[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {summary}")
        return 0
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    spark = SparkSession.builder.appName(f"rillet-{args.report}").getOrCreate()
    result = available[args.report](spark, args.tables_dir)
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
