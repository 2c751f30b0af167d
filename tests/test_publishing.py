"""Publishing: every layout round-trips, the manifest is complete, reruns replace outputs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from shelfstat.plans import report_queries as rq
from shelfstat.plans.publishing import JOBS_BY_NAME, publish_all_reports, run_report_job
from shelfstat.sinks.writers import read_published
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, spark_rows

REPORT_QUERIES = {
    "store_holiday_job": rq.store_holiday_report,
    "temperature_year_job": rq.temperature_year_report,
    "store_size_job": rq.store_size_report,
    "type_month_job": rq.type_month_report,
    "markdown_year_job": rq.markdown_year_report,
    "complete_markdown_year_job": rq.complete_markdown_year_report,
    "store_type_job": rq.store_type_report,
    "fuel_price_job": rq.fuel_price_report,
    "weekly_date_job": rq.weekly_date_report,
    "cpi_job": rq.cpi_report,
    "department_job": rq.department_report,
    "avg_sales_by_holiday": rq.avg_sales_by_holiday,
    "avg_sales_by_year": rq.avg_sales_by_year,
    "sizes_by_sales": rq.sizes_by_sales,
    "avg_sales_by_type_month": rq.avg_sales_by_type_month,
    "total_markdowns": rq.total_markdowns,
    "types_by_sales": rq.types_by_sales,
    "fuel_price_listing": rq.fuel_price_listing,
    "avg_sales_by_year_month": rq.avg_sales_by_year_month,
    "avg_sales_by_cpi": rq.avg_sales_by_cpi,
    "departments_by_sales": rq.departments_by_sales,
}


def test_publish_all_reports_manifest_and_round_trips(spark, scratch_dir):
    root = sf_dir("sf0.001")
    out = os.path.join(scratch_dir, "published")
    manifest = publish_all_reports(spark, root, out).collect()
    assert len(manifest) == 54
    assert {(m.report, m.layout) for m in manifest} == {
        *((j, layout) for j in JOBS_BY_NAME for layout in ("csv", "parquet", "orc", "partitioned")),
        *((f, "csv") for job in JOBS_BY_NAME.values() for f in job.follow_ups),
    }
    for m in manifest:
        expected = REPORT_QUERIES[m.report](spark, root)
        assert m.row_count == expected.count(), m
        job = JOBS_BY_NAME.get(m.report)
        back = read_published(
            spark, os.path.join(out, m.report, m.layout), m.layout, expected.schema,
            job.partition_by if job else (),
        )
        assert_same_rows(spark_rows(back), spark_rows(expected))
    assert os.path.exists(os.path.join(out, "store_holiday_job", "parquet", "_SUCCESS"))


def _write_sources(spark, root, sales_rows):
    sales_schema = "store bigint, dept int, date date, weekly_sales decimal(18,2), is_holiday boolean, received_at timestamp"
    spark.createDataFrame(sales_rows, sales_schema).write.mode("overwrite").parquet(f"{root}/weekly_dept_sales.parquet")
    spark.createDataFrame([(1, "A", 100)], "store bigint, type string, size int").write.mode("overwrite").parquet(
        f"{root}/store_master.parquet"
    )
    spark.createDataFrame(
        [], "store bigint, date date, temperature double, fuel_price double, markdown1 string, markdown2 string, "
        "markdown3 string, markdown4 string, markdown5 string, cpi string, unemployment string, is_holiday boolean"
    ).write.mode("overwrite").parquet(f"{root}/store_features.parquet")


def test_rerun_removes_stale_partitions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "sources")
    out = os.path.join(scratch_dir, "out")
    t = dt.datetime(2022, 1, 10, 12, 0)
    _write_sources(spark, root, [
        (1, 1, dt.date(2022, 1, 7), Decimal("10.00"), False, t),
        (1, 1, dt.date(2021, 12, 24), Decimal("5.00"), True, t),
    ])
    run_report_job(spark, "store_holiday_job", root, out)
    part = os.path.join(out, "store_holiday_job", "partitioned")
    assert sorted(p for p in os.listdir(part) if p.startswith("is_holiday")) == ["is_holiday=false", "is_holiday=true"]
    _write_sources(spark, root, [(1, 1, dt.date(2022, 1, 7), Decimal("10.00"), False, t)])
    manifest = run_report_job(spark, "store_holiday_job", root, out).collect()
    assert sorted(p for p in os.listdir(part) if p.startswith("is_holiday")) == ["is_holiday=false"]
    assert {m.row_count for m in manifest if m.report == "store_holiday_job"} == {1}
    schema = StructType([
        StructField("store", LongType()), StructField("is_holiday", BooleanType()),
        StructField("total_weekly_sales", DoubleType()),
    ])
    back = read_published(spark, part, "partitioned", schema, ["is_holiday"]).collect()
    assert [tuple(r) for r in back] == [(1, False, 10.0)]
    csv_rows = read_published(spark, os.path.join(out, "store_holiday_job", "csv"), "csv", schema).collect()
    assert [tuple(r) for r in csv_rows] == [(1, False, 10.0)]


def test_threshold_follow_ups_from_published_copy(spark, scratch_dir):
    from shelfstat.plans.publishing import threshold_follow_ups

    root = sf_dir("sf0.01")
    out = os.path.join(scratch_dir, "published")
    run_report_job(spark, "store_holiday_job", root, out)
    got = threshold_follow_ups(spark, "store_holiday_job", out)
    assert_same_rows(spark_rows(got["high_store_holiday_sales"]),
                     spark_rows(rq.high_store_holiday_sales(spark, root)), ordered=True)
    assert_same_rows(spark_rows(got["high_store_holiday_count"]), spark_rows(rq.high_store_holiday_count(spark, root)))
    run_report_job(spark, "temperature_year_job", root, out)
    got = threshold_follow_ups(spark, "temperature_year_job", out)
    assert_same_rows(spark_rows(got["high_temperature_year_sales"]),
                     spark_rows(rq.high_temperature_year_sales(spark, root)), ordered=True)
    assert_same_rows(spark_rows(got["high_temperature_year_count"]),
                     spark_rows(rq.high_temperature_year_count(spark, root)))
