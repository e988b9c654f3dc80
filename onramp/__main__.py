"""Command line: run a job over a data folder, or split raw JSON Lines files.

    python -m onramp run weekly_conversion_report /data/tables --show 20
    python -m onramp run channel_share /data/tables --output /data/reports/channel_share
    python -m onramp split-files '/landing/raw/*/*/*.jsonl' /data/events
    python -m onramp report /data/events/user_registration /data/events/app_loaded /data/reports

Under spark-submit, pass this file as the application. The session takes its
settings (master, spark.checkpoint.dir, shuffle partitions) from the launcher.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from onramp.plans import jobs

    skip = {"registrations", "app_loads", "event_lines", "event_files", "users"}
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="onramp", description="Activation analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a folder of the four tables")
    run.add_argument("job", help="job name; 'list' prints them")
    run.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result as Parquet here (overwrites it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    split = sub.add_parser("split-files", help="split raw JSON Lines files into the two day tables")
    split.add_argument("input", help="file, folder or glob of delivered JSON Lines files")
    split.add_argument("output", help="root of the two tables (overwritten)")
    report = sub.add_parser("report", help="weekly conversion report over two stored tables")
    report.add_argument("registrations", help="location of the stored registrations")
    report.add_argument("app_loads", help="location of the stored app loads")
    report.add_argument("output", help="folder for weekly_summary (overwritten)")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "run" and args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.command == "run" and (args.job not in jobs or not args.data_dir):
        parser.error(f"unknown job {args.job!r} or missing data_dir; use 'run list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"onramp-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "split-files":
        from onramp.plans.incremental import split_to_tables
        from onramp.sources.tables import read_json_lines

        paths = split_to_tables(read_json_lines(spark, args.input), args.output)
        print("\n".join(f"{name}: {path}" for name, path in paths.items()))
        return 0
    if args.command == "report":
        from onramp.plans.report import report_stored_tables

        report_stored_tables(spark, args.registrations, args.app_loads, args.output).show(truncate=False)
        return 0
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
