"""Refreshing published reports: equal to a full run, limited to touched weeks, and safe to repeat."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfstat.plans import report_refresh
from shelfstat.plans.publishing import Sources
from shelfstat.plans.report_refresh import REFRESH_SALES_REPORTS_SQL, refresh_reports, refresh_sales_reports
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_refresh_matches_reference_sql(spark, sf):
    df = refresh_sales_reports(spark, sf_dir(sf))
    cols, expected = duckdb_rows(sf_dir(sf), REFRESH_SALES_REPORTS_SQL)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)


def _files(folder: str) -> dict[str, int]:
    found = (os.path.join(base, name) for base, _, names in os.walk(folder) for name in names)
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_only_touched_weeks_are_summed_and_a_stop_midway_loses_nothing(spark, scratch_dir, monkeypatch):
    sources = Sources.read(spark, sf_dir("sf0.001"))
    cutoff = F.lit(datetime(2023, 12, 29, tzinfo=timezone.utc))
    early = Sources(sources.sales.where(F.col("received_at") < cutoff), sources.stores, sources.features)
    late = {r.date for r in sources.sales.where(F.col("received_at") >= cutoff).select("date").distinct().collect()}
    monkeypatch.setattr(report_refresh, "REFRESHED_REPORTS", ["weekly_date_job", "department_job"])
    assert len(refresh_reports(spark, early, scratch_dir)) > len(late) > 0
    before = _files(f"{scratch_dir}/weekly_sums")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(report_refresh, "publish_with_thresholds", stop)
        refresh_reports(spark, sources, scratch_dir)
    after = _files(f"{scratch_dir}/weekly_sums")
    same = {path for path, at in before.items() if "date=" in path and after.get(path) == at}
    assert {path.split("date=")[1][:10] for path in before if "date=" in path and path not in same} <= set(map(str, late))

    # The weeks are done, but the reports are not.
    assert refresh_reports(spark, sources, scratch_dir) == []
    total = spark.read.parquet(f"{scratch_dir}/weekly_date_job/parquet").agg(F.sum("total_weekly_sales")).first()[0]
    assert total == pytest.approx(float(sources.sales.agg(F.sum("weekly_sales")).first()[0]))
    everything = _files(scratch_dir)
    assert refresh_reports(spark, sources, scratch_dir) == [] and _files(scratch_dir) == everything


def test_refresh_writes_only_the_partition_folders_that_differ(spark, scratch_dir, monkeypatch):
    sales_schema = "store long, dept int, date date, weekly_sales decimal(18,2), is_holiday boolean, received_at timestamp"
    week, arrival = date(2022, 1, 7), datetime(2022, 1, 10)
    rows = [(1, dept, week, Decimal(dept), False, arrival) for dept in (1, 2, 3)]
    stores = spark.createDataFrame([(1, "A", 100)], "store long, type string, size int")
    monkeypatch.setattr(report_refresh, "REFRESHED_REPORTS", ["department_job"])

    def refresh(sales):
        refresh_reports(spark, Sources(spark.createDataFrame(sales, sales_schema), stores, None), scratch_dir)
        found = _files(f"{scratch_dir}/department_job/partitioned")
        table = spark.read.parquet(f"{scratch_dir}/department_job/partitioned")
        return {p: at for p, at in found.items() if "dept=" in p}, {r.dept: r.total_weekly_sales for r in table.collect()}

    before, values = refresh(rows)
    assert values == {1: 1.0, 2: 2.0, 3: 3.0}
    rows += [(1, 2, week, Decimal(5), False, arrival), (1, 4, week, None, False, arrival)]
    after, values = refresh(rows)
    assert values == {1: 1.0, 2: 7.0, 3: 3.0, 4: None}
    assert {path.split("dept=")[1][0] for path, _ in before.items() & after.items()} == {"1", "3"}

    # After a stop midway nothing is known about the folders, so all are written.
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    rows.append((1, 3, week, Decimal(1), False, arrival))
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr("shelfstat.plans.publishing.sink_csv", stop)
        refresh(rows)
    last, values = refresh(rows)
    assert values == {1: 1.0, 2: 7.0, 3: 4.0, 4: None} and not last.items() & after.items()
