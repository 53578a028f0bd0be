"""Command line: run a job over a tables folder, or the daily job.

    python -m fxspark jobs
    python -m fxspark run daily_report --tables /data/fx [--date 2024-06-01] [--out /path/result]
    python -m fxspark daily --tables /data/fx --zone /lake/raw --store /lake/store --out /lake/exports/daily_report.csv

``run`` prints up to ``--show`` rows, or writes the whole result as Parquet
with ``--out``. ``daily`` archives the most recently landed copy, loads it and
exports the report; it exits with status 1 when the copy breaks a rule.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from fxspark import jobs

JOB_NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and not name.startswith("_")
    and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
)


def _parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m fxspark", description="Daily FX analytics on Spark.")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a tables folder")
    run.add_argument("job", choices=JOB_NAMES)
    run.add_argument("--tables", required=True, help="folder holding rate_feed, exchange_rates and currency")
    run.add_argument("--date", type=_parse_date, help="report date for the report jobs (default: today)")
    run.add_argument("--out", help="write the result as Parquet here instead of printing")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    daily = sub.add_parser("daily", help="archive, load and report the most recently landed copy")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--zone", required=True, help="raw zone folder")
    daily.add_argument("--store", required=True, help="store folder for loaded rows")
    daily.add_argument("--out", required=True, help="report file, such as exports/daily_report.csv")
    daily.add_argument("--csv", help="delivered CSV file or folder to load instead of the tables' rate_feed")
    daily.add_argument("--date", type=_parse_date)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name in JOB_NAMES:
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from fxspark.plans import loading
    from fxspark.plans.pipeline import run_daily
    from fxspark.session import build_session
    from fxspark.sources.feed import read_csv_files, read_feed
    from fxspark.sources.tables import read_currency, read_rates, table_path

    spark = build_session(args.master)
    if args.command == "run":
        fn = getattr(jobs, args.job)
        kwargs = {"report_date": args.date} if args.date and "report_date" in inspect.signature(fn).parameters else {}
        result = fn(spark, args.tables, **kwargs)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0

    store = loading.attach_store(spark, args.store, read_currency(spark, args.tables), read_rates(spark, args.tables))
    feed = read_csv_files(spark, args.csv) if args.csv else read_feed(spark, table_path(args.tables, "rate_feed"))
    feed_copy = loading.latest_copy(feed)
    try:
        report = run_daily(spark, feed_copy, args.zone, store, args.out, args.date)
    except loading.RunFailed as failure:
        print(f"daily job stopped: {failure}", file=sys.stderr)
        return 1
    report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
