"""Command line: load one date into a published history, validate tables, or trace one purchase.

    python -m chronolake.cli load --data DIR --history DIR [--date YYYY-MM-DD]
    python -m chronolake.cli validate --data DIR [--history DIR] [--tables t1,t2]
    python -m chronolake.cli trail --history DIR --purchase ID

``load`` checks the three logs one by one and stops at the first failing log
before any merge, merges the date (yesterday by default), validates the merged
history and publishes it only if it passes; the rule results are written as a
report only when the load succeeds. ``validate`` prints one verdict per table
and overall. Both exit with status 1 when a gate fails. ``trail`` prints every
version of a purchase, oldest first, as JSON lines.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.operators import quality, scd2
from chronolake.plans.loads import PUBLISHED, LoadResult, daily_load
from chronolake.sources.history_store import HistoryStore
from chronolake.sources.tables import read_table

SUCCESS_OUTCOMES = (PUBLISHED, "noop")


def load_date(spark: SparkSession, data: str, store: HistoryStore, day: dt.date | None = None) -> LoadResult:
    """Run the command-line load of ``day`` (yesterday when None); write the report on success."""
    day = day or (dt.date.today() - dt.timedelta(days=1))
    logs = {name: read_table(spark, data, name) for name in quality.SOURCE_TABLES}
    rules = quality.load_rules(read_table(spark, data, "quality_rule"))
    result = daily_load(spark, logs, rules, store, day, fail_fast=True)
    if result.outcome in SUCCESS_OUTCOMES and result.rule_results is not None:
        write_report(result.rule_results.withColumn("ref_date", F.lit(day)), f"{store.root}/reports/{day.isoformat()}")
    return result


def write_report(results: DataFrame, path: str) -> None:
    """Write rule results as Parquet plus one JSON line per rule for reading by eye."""
    results.write.mode("overwrite").parquet(f"{path}/parquet")
    written = results.sparkSession.read.schema(results.schema).parquet(f"{path}/parquet")
    written.coalesce(1).write.mode("overwrite").json(f"{path}/json")


def validate(spark: SparkSession, data: str, tables: list[str] | None, history: str | None) -> DataFrame:
    """Verdicts of the selected tables (all four when none or an unknown one is named).

    Without a history folder the history is left out, or refused if it was asked for by name.
    """
    every = (*quality.SOURCE_TABLES, quality.HISTORY_TABLE)
    chosen = tuple(tables) if tables and all(t in every for t in tables) else every
    if quality.HISTORY_TABLE in chosen and not history:
        if tables and quality.HISTORY_TABLE in tables:
            raise ValueError(f"--history is needed to validate {quality.HISTORY_TABLE}")
        chosen = quality.SOURCE_TABLES
    frames = {t: read_table(spark, data, t) for t in chosen if t in quality.SOURCE_TABLES}
    if quality.HISTORY_TABLE in chosen:
        frames[quality.HISTORY_TABLE] = HistoryStore(spark, history).latest()
    rules = quality.load_rules(read_table(spark, data, "quality_rule"), chosen)
    return quality.table_verdicts(quality.run_suites(frames, rules))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chronolake")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load one date into the published history")
    load.add_argument("--data", required=True)
    load.add_argument("--history", required=True)
    load.add_argument("--date", type=dt.date.fromisoformat)
    check = sub.add_parser("validate", help="validate tables")
    check.add_argument("--data", required=True)
    check.add_argument("--history")
    check.add_argument("--tables", type=lambda s: [t for t in s.split(",") if t])
    trail = sub.add_parser("trail", help="print the versions of one purchase")
    trail.add_argument("--history", required=True)
    trail.add_argument("--purchase", required=True, type=int)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("chronolake").getOrCreate()
    if args.command == "load":
        result = load_date(spark, args.data, HistoryStore(spark, args.history), args.date)
        print(json.dumps({"ref_date": result.ref_date.isoformat(), "outcome": result.outcome, "opened": result.opened, "closed": result.closed}))
        return 0 if result.outcome in SUCCESS_OUTCOMES else 1
    if args.command == "trail":
        versions = scd2.entity_history(HistoryStore(spark, args.history).versions_of(args.purchase), args.purchase)
        for row in versions.select(F.to_json(F.struct("*"))).toLocalIterator():
            print(row[0])
        return 0
    verdicts = validate(spark, args.data, args.tables, args.history).collect()
    for row in verdicts:
        print(f"{row.table_name:24s} rules={row.rules_evaluated:3d} failed={row.rules_failed:3d} {'PASS' if row.success else 'FAIL'}")
    overall = next(r for r in verdicts if r.table_name == "ALL")
    return 0 if overall.success else 1


if __name__ == "__main__":
    sys.exit(main())
