"""Models checked against brute-force fits, fixed points and held-out accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfstat.models.forecast import forecast_sales
from shelfstat.models.seasonal import fit_seasonal_index
from shelfstat.operators.versions import latest_sales_version
from shelfstat.sources.readers import read_features, read_sales
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def current(spark):
    return latest_sales_version(read_sales(spark, sf_dir("sf0.01"))).cache()


def test_seasonal_index_is_a_fixed_point(spark, current):
    levels, season, rounds = fit_seasonal_index(spark, current, max_rounds=100, tol=1e-9)
    assert rounds < 100
    assert np.mean(list(season.values())) == pytest.approx(1.0)
    obs = (
        current.groupBy("store", "date").agg(F.sum("weekly_sales").alias("y")).filter("y is not null")
        .select("store", F.weekofyear("date").alias("w"), F.col("y").cast("double").alias("y")).collect()
    )
    lv = {r.store: r.level for r in levels.collect()}
    num: dict = {}
    den: dict = {}
    for r in obs:
        s = season[r.w]
        num[r.store] = num.get(r.store, 0.0) + r.y * s
        den[r.store] = den.get(r.store, 0.0) + s * s
    for store, level in lv.items():
        assert level == pytest.approx(num[store] / den[store], rel=1e-6)


def test_forecast_beats_flat_baseline_on_held_out_weeks(spark):
    root = sf_dir("sf0.1")
    current = latest_sales_version(read_sales(spark, root))
    last = current.agg(F.max("date")).first()[0]
    cutoff = last - dt.timedelta(weeks=13)
    fc = forecast_sales(current, read_features(spark, root), cutoff=cutoff)
    actual = current.filter((F.col("date") > F.lit(cutoff)) & F.col("weekly_sales").isNotNull())
    recent = (
        current.filter((F.col("date") <= F.lit(cutoff)) & (F.col("date") > F.lit(cutoff - dt.timedelta(weeks=8))))
        .groupBy("store", "dept").agg(F.avg(F.col("weekly_sales").cast("double")).alias("flat"))
    )
    scored = actual.join(fc, ["store", "dept", "date"]).join(recent, ["store", "dept"])
    err = scored.agg(
        F.avg(F.abs(F.col("forecast") - F.col("weekly_sales").cast("double"))).alias("ours"),
        F.avg(F.abs(F.col("flat") - F.col("weekly_sales").cast("double"))).alias("flat"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err.n > 1000
    assert err.ours < err.flat
