"""Invariants the queries promise, checked on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfstat.operators.versions import current_sales, latest_sales_version
from shelfstat.plans import analysis_queries as aq
from shelfstat.plans import loading_queries as lq
from shelfstat.plans import report_queries as rq
from shelfstat.sources.readers import read_sales
from shelfstat.tables import read_table
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, spark_rows

SFS = ["sf0.01", "odd"]


def _total(df, col="total_weekly_sales"):
    return df.agg(F.sum(col)).first()[0] or 0.0


@pytest.mark.parametrize("sf", SFS)
def test_reports_over_all_rows_add_up_to_all_sales(spark, sf):
    root = sf_dir(sf)
    everything = float(read_table(spark, root, "weekly_dept_sales").agg(F.sum("weekly_sales")).first()[0])
    for query in (rq.store_holiday_report, rq.weekly_date_report, rq.department_report):
        assert _total(query(spark, root)) == pytest.approx(everything, rel=1e-12)


@pytest.mark.parametrize("sf", SFS)
def test_store_joined_reports_agree(spark, sf):
    root = sf_dir(sf)
    size, tm, typ = (_total(q(spark, root)) for q in (rq.store_size_report, rq.type_month_report, rq.store_type_report))
    assert size == pytest.approx(tm, rel=1e-12) and tm == pytest.approx(typ, rel=1e-12)


@pytest.mark.parametrize("sf", SFS)
def test_follow_ups_repeat_their_reports(spark, sf):
    root = sf_dir(sf)
    pairs = [
        (rq.sizes_by_sales, rq.store_size_report),
        (rq.types_by_sales, rq.store_type_report),
        (rq.departments_by_sales, rq.department_report),
        (rq.avg_sales_by_type_month, rq.type_month_report),
        (rq.avg_sales_by_cpi, rq.cpi_report),
        (rq.fuel_price_listing, rq.fuel_price_report),
    ]
    for follow_up, report in pairs:
        assert_same_rows(spark_rows(follow_up(spark, root)), spark_rows(report(spark, root)))


@pytest.mark.parametrize("sf", SFS)
def test_latest_version_is_idempotent(spark, sf):
    once = latest_sales_version(read_sales(spark, sf_dir(sf)))
    assert_same_rows(spark_rows(latest_sales_version(once)), spark_rows(once))


@pytest.mark.parametrize("sf", SFS)
def test_rollup_level_one_is_the_type_report(spark, sf):
    root = sf_dir(sf)
    level1 = aq.sales_rollup_type_store(spark, root).filter("level = 1").select("type", "total_weekly_sales")
    assert_same_rows(spark_rows(level1), spark_rows(rq.store_type_report(spark, root)))
    grand = aq.sales_rollup_type_store(spark, root).filter("level = 2").first().total_weekly_sales
    assert grand == pytest.approx(_total(rq.store_type_report(spark, root)), rel=1e-12)


@pytest.mark.parametrize("sf", SFS)
def test_pivot_cells_are_report_rows(spark, sf):
    root = sf_dir(sf)
    report = {(r.type, r.month): r.total_weekly_sales for r in rq.type_month_report(spark, root).collect()}
    for row in aq.sales_type_month_pivot(spark, root).collect():
        for m in range(1, 13):
            cell = row[f"m{m:02d}"]
            assert cell == report.get((row.type, m))


@pytest.mark.parametrize("sf", SFS)
def test_ingest_and_quarantine_split_the_non_header_lines(spark, sf):
    root = sf_dir(sf)
    good = {r.line_id for r in lq.ingest_sales_lines(spark, root).select("line_id").collect()}
    bad = {r.line_id for r in lq.quarantine_sales_lines(spark, root).select("line_id").collect()}
    rest = {r.line_id for r in lq.sales_lines_without_headers(spark, root).select("line_id").collect()}
    assert not good & bad and good | bad == rest


@pytest.mark.parametrize("sf", SFS)
def test_every_delivery_file_loses_its_first_line(spark, sf):
    root = sf_dir(sf)
    firsts = read_table(spark, root, "train_lines").groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    kept = lq.sales_lines_without_headers(spark, root).select("line_id")
    assert firsts.join(kept, "line_id").count() == 0


@pytest.mark.parametrize("sf", SFS)
def test_store_list_keeps_every_listing(spark, sf):
    root = sf_dir(sf)
    raw = sorted(r.store for r in read_table(spark, root, "store_master").select("store").collect())
    loaded = sorted(r.store for r in lq.load_store_master(spark, root).select("store").collect())
    assert raw == loaded


@pytest.mark.parametrize("sf", SFS)
def test_complete_markdown_totals_are_never_null(spark, sf):
    df = rq.complete_markdown_year_report(spark, sf_dir(sf))
    cols = [f"total_markdown{i}" for i in range(1, 6)]
    assert df.filter(" OR ".join(f"{c} IS NULL" for c in cols)).count() == 0


def test_current_sales_are_found_by_more_tasks_the_more_was_delivered(spark, scratch_dir):
    # Made-up deliveries, in one file and in eight.
    rows = spark.range(800).selectExpr(
        "id AS store", "1 AS dept", "date'2021-01-01' AS date", "CAST(id AS decimal(18,2)) AS weekly_sales",
        "false AS is_holiday", "timestamp'2021-01-04' AS received_at",
    )
    tasks = []
    for files in (1, 8):
        rows.repartition(files).write.parquet(f"{scratch_dir}/{files}/weekly_dept_sales.parquet")
        current = current_sales(read_sales(spark, f"{scratch_dir}/{files}"))
        assert current.count() == 800
        tasks.append(current.rdd.getNumPartitions())
    assert tasks[0] < tasks[1]
