"""Command-line entry points for the batch and streaming jobs.

Run with ``spark-submit`` (or ``python -m shelfstat.cli``) so that the cluster's
Spark settings apply:

    spark-submit shelfstat/cli.py publish SOURCE_ROOT OUTPUT_ROOT
    spark-submit shelfstat/cli.py publish-csv SALES_FILES STORE_FILES FEATURE_FILES OUTPUT_ROOT
    spark-submit shelfstat/cli.py ingest-lines SOURCE_FOLDER OUTPUT_ROOT [--continuous]
    spark-submit shelfstat/cli.py latest-sales SOURCE_FOLDER OUTPUT_ROOT [--continuous]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfstat.plans.csv_reports import publish_reports_from_csv
from shelfstat.plans.publishing import publish_all_reports, published_manifest
from shelfstat.streaming import closing, jobs

STREAMS = {
    "ingest-lines": jobs.run_ingest_sales_lines,
    "dedup-sales": jobs.run_dedup_sales,
    "latest-sales": jobs.run_latest_sales,
    "store-holiday-totals": jobs.run_store_holiday_totals,
    "weekly-totals": jobs.run_weekly_totals_with_lateness,
    "close-weeks": closing.run_close_department_weeks,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfstat", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    publish = sub.add_parser("publish", help="build and publish every report and follow-up")
    publish.add_argument("source_root")
    publish.add_argument("output_root")
    from_csv = sub.add_parser("publish-csv", help="the same from CSV files of sales, stores and features")
    for name in ("sales_files", "store_files", "feature_files", "output_root"):
        from_csv.add_argument(name)
    for name in STREAMS:
        stream = sub.add_parser(name, help=f"run the {name} stream")
        stream.add_argument("source")
        stream.add_argument("output_root")
        stream.add_argument("--max-files", type=int, default=None)
        stream.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfstat-{args.command}").getOrCreate()
    if args.command == "publish":
        publish_all_reports(spark, args.source_root, args.output_root).show(60, truncate=False)
    elif args.command == "publish-csv":
        publish_reports_from_csv(spark, args.sales_files, args.store_files, args.feature_files, args.output_root)
        published_manifest(spark, args.output_root).show(60, truncate=False)
    else:
        query = STREAMS[args.command](
            spark, args.source, args.output_root, max_files=args.max_files, continuous=args.continuous
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
