"""Command line for demandgrid jobs.

Run a job over a folder of Parquet tables and write its result:

    python -m demandgrid run <job> <tables_dir> <output> [--format parquet|csv]
    python -m demandgrid list

Build the demand table of one feed from raw files (a path or glob), written as one CSV file:

    python -m demandgrid feed-demand <source> <output> [--layout green] [--input-format csv]

Build the monthly two-feed demand tables for a month or a pattern of months:

    python -m demandgrid monthly-demand <yellow_source> <green_source> <months> <output> \\
        [--year-layout 2014|2015] [--input-format csv]

With spark-submit, pass ``demandgrid/__main__.py`` as the application and the same arguments.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from demandgrid.jobs import JOBS
from demandgrid.plans import demand_jobs, monthly
from demandgrid.session import apply_recommended
from demandgrid.sources import feeds


def _session(name: str) -> SparkSession:
    spark = SparkSession.builder.appName(f"demandgrid-{name}").getOrCreate()
    apply_recommended(spark)
    return spark


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="demandgrid", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")

    run = sub.add_parser("run", help="run a job over a table folder")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output", help="folder to write (must not exist)")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv"))

    feed = sub.add_parser("feed-demand", help="demand table of one feed, each trip end judged alone")
    feed.add_argument("source", help="file, folder or glob of one feed")
    feed.add_argument("output", help="folder for the single CSV file (must not exist)")
    feed.add_argument("--layout", default="green", choices=sorted(feeds.LAYOUTS))
    feed.add_argument("--input-format", default="csv", choices=("csv", "parquet"))

    month = sub.add_parser("monthly-demand", help="monthly two-feed demand tables, whole trips only")
    month.add_argument("yellow_source")
    month.add_argument("green_source")
    month.add_argument("months", help='a month such as 2014-03, or a pattern such as "2014-*"')
    month.add_argument("output", help="folder for the demand and stage-count tables (must not exist)")
    month.add_argument("--year-layout", default="2014", choices=sorted(monthly.YEAR_LAYOUTS))
    month.add_argument("--input-format", default="csv", choices=("csv", "parquet"))

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.command == "run":
        if args.job not in JOBS:
            parser.error(f"unknown job {args.job!r}; see the list command")
        result = JOBS[args.job](_session(args.job), args.tables_dir)
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
        return 0
    if args.command == "feed-demand":
        spark = _session("feed-demand")
        demand_jobs.feed_demand_job(spark, args.source, args.output, feeds.LAYOUTS[args.layout], fmt=args.input_format)
        return 0
    spark = _session("monthly-demand")
    monthly.monthly_demand_job(
        spark,
        args.yellow_source,
        args.green_source,
        monthly.YEAR_LAYOUTS[args.year_layout],
        args.months,
        args.output,
        args.year_layout,
        fmt=args.input_format,
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
