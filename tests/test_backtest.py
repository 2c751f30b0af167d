"""The back-test: accuracy on withheld weeks, and forecasts that never see them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfstat.models.forecast import backtest
from shelfstat.plans.typed_sql import LATEST_SALES_SQL
from shelfstat.sources.readers import read_features, read_sales
from tests.conftest import sf_dir

WITHHELD_SQL = f"""
WITH c AS ({LATEST_SALES_SQL})
SELECT c.store, c.dept, c.date, CAST(c.weekly_sales AS DOUBLE), CAST(p.weekly_sales AS DOUBLE),
       EXISTS (SELECT 1 FROM c h WHERE h.store = c.store AND h.dept = c.dept AND h.weekly_sales IS NOT NULL
               AND h.date <= (SELECT MAX(date) - 91 FROM weekly_dept_sales))
FROM c LEFT JOIN c p ON p.store = c.store AND p.dept = c.dept AND p.date + 364 = c.date
WHERE c.date > (SELECT MAX(date) - 91 FROM weekly_dept_sales)
"""


def test_withheld_amounts_change_no_forecast(spark):
    sales, features = read_sales(spark, sf_dir("sf0.01")), read_features(spark, sf_dir("sf0.01"))
    newest = sales.agg(F.max("date")).first()[0]
    hidden = F.col("date") > F.date_sub(F.lit(newest), 91)
    changed = sales.withColumn("weekly_sales", F.when(hidden, F.lit(-1).cast("decimal(18,2)")).otherwise(F.col("weekly_sales")))
    found = [{tuple(r[:3]): r.forecast for r in backtest(s, features).collect()} for s in (sales, changed)]
    assert found[0].keys() == found[1].keys()
    assert all(found[1][k] == pytest.approx(v) for k, v in found[0].items())
    assert backtest(sales.limit(0), features).count() == 0
