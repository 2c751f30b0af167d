"""Plan shape, session settings and skewed inputs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shelfstat.plans import analysis_queries as aq
from shelfstat.plans import loading_queries as lq
from shelfstat.plans import report_queries as rq
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

REPORTS = [
    (rq.store_holiday_report, rq.STORE_HOLIDAY_SQL),
    (rq.temperature_year_report, rq.TEMPERATURE_YEAR_SQL),
    (rq.store_size_report, rq.STORE_SIZE_SQL),
    (rq.type_month_report, rq.TYPE_MONTH_SQL),
    (rq.markdown_year_report, rq.MARKDOWN_YEAR_SQL),
    (rq.store_type_report, rq.STORE_TYPE_SQL),
    (rq.fuel_price_report, rq.FUEL_PRICE_SQL),
    (rq.weekly_date_report, rq.WEEKLY_DATE_SQL),
    (rq.cpi_report, rq.CPI_SQL),
    (rq.department_report, rq.DEPARTMENT_SQL),
]


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [q for q, _ in REPORTS], ids=[q.__name__ for q, _ in REPORTS])
def test_reports_stay_in_the_jvm(spark, query):
    plan = _physical_plan(query(spark, sf_dir("sf0.01")))
    assert "EvalPython" not in plan
    assert "ExistingRDD" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _physical_plan(rq.department_report(spark, sf_dir("sf0.01")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("received_at" not in s and "is_holiday" not in s for s in schemas)
    assert any("struct<dept:int,weekly_sales:decimal(18,2)>" in s for s in schemas)


@pytest.mark.parametrize(
    "query,sql",
    [
        (lq.ingest_sales_lines, lq.INGEST_SALES_LINES_SQL),
        (lq.quarantine_sales_lines, lq.QUARANTINE_SALES_LINES_SQL),
        (lq.load_store_features, lq.LOAD_STORE_FEATURES_SQL),
        (rq.cpi_report, rq.CPI_SQL),
        (rq.markdown_year_report, rq.MARKDOWN_YEAR_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_same_results_with_ansi_off(spark, query, sql):
    root = sf_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = spark_rows(query(spark, root))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    _, expected = duckdb_rows(root, sql)
    assert_same_rows(got, expected)


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    """Tables where one group of exact copies holds a third of the sales rows,
    one store-week of features is repeated many times and one store is listed
    many times. Rows are made up for the test."""
    root = str(tmp_path_factory.mktemp("skewed"))
    t = dt.datetime(2022, 3, 1)
    base = [
        (s, d, dt.date(2022, 1, 7) + dt.timedelta(weeks=w), Decimal(f"{(s * 31 + d * 7 + w) % 500}.25"), w % 13 == 0, t)
        for s in range(1, 6) for d in range(1, 9) for w in range(10)
    ]
    hot = [base[0]] * (len(base) // 2)
    spark.createDataFrame(
        base + hot,
        "store bigint, dept int, date date, weekly_sales decimal(18,2), is_holiday boolean, received_at timestamp",
    ).write.parquet(os.path.join(root, "weekly_dept_sales.parquet"))
    stores = [(s, "ABC"[s % 3], 1000 * s) for s in range(1, 5)] + [(1, " a", 1000)] * 200
    spark.createDataFrame(stores, "store bigint, type string, size int").write.parquet(
        os.path.join(root, "store_master.parquet")
    )
    feats = [
        (s, dt.date(2022, 1, 7) + dt.timedelta(weeks=w), 40.0 + w, 3.0, "1", "NA", "2", "", "3", "200.5", "5", w % 13 == 0)
        for s in range(1, 6) for w in range(10)
    ] + [(1, dt.date(2022, 1, 7), 40.0, 3.0, "1", "NA", "2", "", "3", "200.5", "5", False)] * 300
    spark.createDataFrame(
        feats,
        "store bigint, date date, temperature double, fuel_price double, markdown1 string, markdown2 string, "
        "markdown3 string, markdown4 string, markdown5 string, cpi string, unemployment string, is_holiday boolean",
    ).write.parquet(os.path.join(root, "store_features.parquet"))
    spark.createDataFrame([], "line_id bigint, file_name string, value string").write.parquet(
        os.path.join(root, "train_lines.parquet")
    )
    return root


SKEW_CASES = REPORTS + [
    (aq.week_over_week_change, aq.WEEK_OVER_WEEK_CHANGE_SQL),
    (aq.store_rank_within_type, aq.STORE_RANK_WITHIN_TYPE_SQL),
    (aq.sales_rollup_type_store, aq.SALES_ROLLUP_TYPE_STORE_SQL),
    (aq.sales_anomaly_flags, aq.SALES_ANOMALY_FLAGS_SQL),
    (aq.feature_week_gaps, aq.FEATURE_WEEK_GAPS_SQL),
    (aq.store_master_conflicts, aq.STORE_MASTER_CONFLICTS_SQL),
    (lq.exact_duplicate_sales, lq.EXACT_DUPLICATE_SALES_SQL),
]


@pytest.mark.parametrize("query,sql", SKEW_CASES, ids=[q.__name__ for q, _ in SKEW_CASES])
def test_hot_groups_give_whole_results(spark, skewed_root, query, sql):
    cols, expected = duckdb_rows(skewed_root, sql)
    df = query(spark, skewed_root)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)
