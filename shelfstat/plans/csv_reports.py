"""All standard reports straight from CSV files of sales, stores and features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.plans.publishing import JOBS_BY_NAME, Sources, publish_sources, publish_with_thresholds
from shelfstat.sinks.writers import sink_parquet
from shelfstat.sources.readers import (
    FEATURE_COLUMNS,
    STORE_COLUMNS,
    load_store_features,
    load_store_master,
    scan_csv,
    scan_text,
)
from shelfstat.sources.sales_lines import ingest_text_deliveries, quarantine_sales_lines

# Every key that some report has, with its type; a row leaves the keys of other reports NULL.
REPORT_KEYS = {
    "store": "bigint",
    "dept": "int",
    "type": "string",
    "size": "int",
    "is_holiday": "boolean",
    "year": "int",
    "month": "int",
    "date": "date",
    "temperature": "double",
    "cpi": "double",
}


def published_values(spark: SparkSession, out_root: str, reports: Sequence[str] = tuple(JOBS_BY_NAME)) -> DataFrame:
    """The values of published reports as one table, a row per report row and measure."""

    def values(job) -> DataFrame:
        report = spark.read.parquet(f"{out_root.rstrip('/')}/{job.name}/parquet")
        measures = [c for c in report.columns if c not in job.order]
        keys = [(F.col(k) if k in job.order else F.lit(None)).cast(kind).alias(k) for k, kind in REPORT_KEYS.items()]
        each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return report.select(F.lit(job.name).alias("report"), *keys, F.inline(each))

    return reduce(DataFrame.unionByName, [values(JOBS_BY_NAME[name]) for name in reports])


def publish_reports_from_csv(
    spark: SparkSession, sales_files: str, store_files: str, feature_files: str, out_root: str
) -> DataFrame:
    """Run every report job on CSV files, publish all outputs and return the reports' values.

    ``sales_files`` are deliveries in the fixed five-column form; lines that are not go to the table
    ``quarantine``. Store and feature files are read by the names in their headers, in any order.
    Line endings don't matter. Sales with an unreadable date count under a NULL date.
    """
    lines = scan_text(spark, sales_files)
    numbered = lines.withColumn("line_id", F.lit(None).cast("bigint"))
    sink_parquet(quarantine_sales_lines(numbered).drop("line_id"), f"{out_root.rstrip('/')}/quarantine")
    sources = Sources(
        ingest_text_deliveries(lines),
        load_store_master(scan_csv(spark, store_files, STORE_COLUMNS)),
        load_store_features(scan_csv(spark, feature_files, FEATURE_COLUMNS)),
    )
    publish_sources(spark, sources, out_root, publish_with_thresholds)
    return published_values(spark, out_root)
