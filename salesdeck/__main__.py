"""Command line: run one job over a folder of tables.

    python -m salesdeck JOB FOLDER [--tables PATH] [--month DAY] [--output PATH] [--show N]
    spark-submit --py-files salesdeck.zip salesdeck/__main__.py JOB FOLDER ...

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to PATH, which must not exist yet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from salesdeck import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
                  and f.__code__.co_varnames[:2] == ("spark", "folder") and f.__code__.co_argcount in (2, 3))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesdeck", description="Run a salesdeck job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for each table")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--tables", help="folder where the job replaces its table, or keeps a stream's tables and progress")
    parser.add_argument("--month", type=dt.date.fromisoformat, help="first day of the month that reload_sales_month replaces")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesdeck-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    if args.tables and job.__code__.co_argcount == 2:
        parser.error(f"{args.job} has no tables of its own to keep")
    if args.month and args.job != "reload_sales_month":
        parser.error(f"{args.job} does not work on a single month")
    result = job(spark, args.folder, *([args.tables] if args.tables else []), **({"month": args.month} if args.month else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
