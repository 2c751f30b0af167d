"""Recovery after a stop midway, and inputs at the edge of what the jobs accept."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest

from shelfstat import workspace
from shelfstat.models.forecast import forecast_sales
from shelfstat.operators.versions import latest_sales_version
from shelfstat.plans import loading_queries as lq
from shelfstat.plans import publishing
from shelfstat.sources.readers import scan_csv
from shelfstat.sources.sales_lines import drop_header_lines, parse_sales_lines
from tests.conftest import sf_dir

SALES = "store bigint, dept int, date date, weekly_sales decimal(18,2), is_holiday boolean, received_at timestamp"


def _sales(spark, rows):
    arrived = dt.datetime(2023, 1, 1)
    return spark.createDataFrame([(s, d, day, Decimal(y), False, arrived) for s, d, day, y in rows], SALES)


def test_only_one_carriage_return_is_removed(spark):
    # Deliberately malformed lines, made up for this test.
    header = "Store,Dept,Date,Weekly_Sales,IsHoliday"
    values = [header + "\r", header + "\r\r", "1,2,2023-01-06,3.5,true\r", "1,2,2023-01-06,3.5,true\r\r", "1\r,2,2023-01-06,3.5,true"]
    lines = spark.createDataFrame([(i, "f", v) for i, v in enumerate(values)], "line_id long, file_name string, value string")
    assert [r.line_id for r in drop_header_lines(lines).collect()] == [1, 2, 3, 4]
    assert {r.line_id: r.reason for r in parse_sales_lines(lines).collect()} == {1: "store", 2: None, 3: "flag", 4: "store"}


def test_csv_files_of_one_folder_are_read_by_their_own_headers(spark, scratch_dir):
    for name, text in (("a.csv", "Store,Type,Size\n1,A,100\n"), ("b.csv", "Size,Extra,Store,Type\n3000,x,2,B\n")):
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    rows = scan_csv(spark, scratch_dir, ["store", "type", "size"]).collect()
    assert sorted(map(tuple, rows)) == [("1", "A", "100"), ("2", "B", "3000")]


def _weeks(n):
    return [dt.date(2022, 1, 7) + dt.timedelta(weeks=i) for i in range(n)]


def test_series_that_stopped_selling_is_forecast(spark):
    weeks = _weeks(60)
    rows = [(1, 1, w, 10) for w in weeks] + [(1, 2, w, 20) for w in weeks[:20]]
    target = weeks[-1] + dt.timedelta(weeks=1)
    features = spark.createDataFrame([(1, target, False)], "store bigint, date date, is_holiday boolean")
    got = {r.dept: r.forecast for r in forecast_sales(_sales(spark, rows), features).collect()}
    assert got.keys() == {1, 2} and got[2] == pytest.approx(20, rel=0.2)


@pytest.mark.parametrize("job", ["store_holiday_job", "temperature_year_job", "fuel_price_job"])
def test_report_job_publishes_everything_and_returns_the_published_copy(spark, scratch_dir, job):
    report = getattr(publishing, job)(spark, sf_dir("sf0.001"), scratch_dir)
    expected = {job, *publishing.JOBS_BY_NAME[job].follow_ups}
    if job in publishing.THRESHOLD_FOLLOW_UPS:
        high = publishing.THRESHOLD_FOLLOW_UPS[job][0]
        expected |= {high, high.replace("_sales", "_count")}
    assert set(os.listdir(scratch_dir)) == expected
    assert report.count() == spark.read.orc(f"{scratch_dir}/{job}/orc").count() > 0


def test_ingestion_writes_sales_and_quarantine(spark, scratch_dir):
    rows = lq.ingest_sales_lines(spark, sf_dir("sf0.001"), scratch_dir)
    assert rows.count() == spark.read.parquet(f"{scratch_dir}/sales").count() > 0
    bad = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert bad.count() == lq.quarantine_sales_lines(spark, sf_dir("sf0.001")).count()


def test_work_folders_of_this_run_can_be_removed_and_others_not(spark, scratch_dir):
    folder = workspace.new_work_dir(spark, "removal")
    workspace.stored(spark.range(3), "removal", folder)
    workspace.remove_work_dir(spark, folder)
    with pytest.raises(Exception):
        spark.read.parquet(folder)
    with pytest.raises(ValueError):
        workspace.remove_work_dir(spark, scratch_dir)
