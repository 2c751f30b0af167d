"""Arrival boundaries are exact and independent of the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfstat.functions.calendar import date_from_text, received_on_or_after_day

UTC = dt.timezone.utc


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_late_boundary_is_midnight_utc(spark, tz):
    week = dt.date(2022, 1, 7)
    bound = dt.datetime(2022, 1, 21, tzinfo=UTC)
    instants = [bound - dt.timedelta(microseconds=1), bound, bound + dt.timedelta(microseconds=1)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(week, t) for t in instants], "date date, received_at timestamp")
        got = [r.late for r in df.select(received_on_or_after_day("received_at", "date", 14).alias("late")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [False, True, True]


def test_dates_only_in_iso_form(spark):
    texts = ["2021-01-05", "2021-1-5", "01/05/2021", "2021-02-30", " 2021-01-05", "2021-01-05x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(date_from_text(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2021, 1, 5), None, None, None, None, None, None]
