"""Analyses over current sales against DuckDB reference SQL, and approximate
analyses against exact answers within their allowed error."""

from __future__ import annotations

import pytest

from shelfstat.plans import analysis_queries as aq
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (aq.current_sales_by_date, aq.CURRENT_SALES_BY_DATE_SQL),
    (aq.week_over_week_change, aq.WEEK_OVER_WEEK_CHANGE_SQL),
    (aq.rolling_four_week_sales, aq.ROLLING_FOUR_WEEK_SALES_SQL),
    (aq.year_over_year_store_sales, aq.YEAR_OVER_YEAR_STORE_SALES_SQL),
    (aq.cumulative_sales_by_year, aq.CUMULATIVE_SALES_BY_YEAR_SQL),
    (aq.store_rank_within_type, aq.STORE_RANK_WITHIN_TYPE_SQL),
    (aq.top_departments_per_store, aq.TOP_DEPARTMENTS_PER_STORE_SQL),
    (aq.department_share_of_store, aq.DEPARTMENT_SHARE_OF_STORE_SQL),
    (aq.store_sales_per_sqft, aq.STORE_SALES_PER_SQFT_SQL),
    (aq.holiday_uplift_by_dept, aq.HOLIDAY_UPLIFT_BY_DEPT_SQL),
    (aq.sales_type_month_pivot, aq.SALES_TYPE_MONTH_PIVOT_SQL),
    (aq.sales_rollup_type_store, aq.SALES_ROLLUP_TYPE_STORE_SQL),
    (aq.sales_orphan_stores, aq.SALES_ORPHAN_STORES_SQL),
    (aq.sales_without_features, aq.SALES_WITHOUT_FEATURES_SQL),
    (aq.holiday_flag_mismatches, aq.HOLIDAY_FLAG_MISMATCHES_SQL),
    (aq.feature_week_gaps, aq.FEATURE_WEEK_GAPS_SQL),
    (aq.store_master_conflicts, aq.STORE_MASTER_CONFLICTS_SQL),
    (aq.late_arrivals_by_week, aq.LATE_ARRIVALS_BY_WEEK_SQL),
    (aq.negative_sales_by_dept, aq.NEGATIVE_SALES_BY_DEPT_SQL),
    (aq.store_activity_span, aq.STORE_ACTIVITY_SPAN_SQL),
    (aq.features_forward_fill_cpi, aq.FEATURES_FORWARD_FILL_CPI_SQL),
    (aq.sales_anomaly_flags, aq.SALES_ANOMALY_FLAGS_SQL),
    (aq.markdown_week_sales_by_type, aq.MARKDOWN_WEEK_SALES_BY_TYPE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_reference_sql(spark, sf, query, sql):
    root = sf_dir(sf)
    df = query(spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_departments_within_error(spark, sf):
    root = sf_dir(sf)
    approx = {r.store: r.approx_departments for r in aq.approx_distinct_depts_by_store(spark, root).collect()}
    _, exact_rows = duckdb_rows(root, "SELECT store, COUNT(DISTINCT dept) FROM weekly_dept_sales GROUP BY store")
    exact = dict(exact_rows)
    assert approx.keys() == exact.keys()
    close = sum(abs(approx[s] - e) <= max(1, 0.05 * e) for s, e in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(approx[s] - e) <= 0.2 * e for s, e in exact.items())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_median_rank_within_one_percent(spark, sf):
    root = sf_dir(sf)
    got = {r.type: r.approx_median for r in aq.approx_median_sales_by_type(spark, root).collect()}
    _, rows = duckdb_rows(
        root,
        r"""SELECT NULLIF(upper(regexp_replace(m.type, '^\s+|\s+$', '', 'g')), '') AS type,
                   CAST(s.weekly_sales AS DOUBLE) FROM weekly_dept_sales s JOIN store_master m ON s.store = m.store
            WHERE s.weekly_sales IS NOT NULL""",
    )
    by_type: dict = {}
    for t, v in rows:
        by_type.setdefault(t, []).append(v)
    assert got.keys() == by_type.keys()
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        lo = sum(v < got[t] for v in values) + 1
        hi = sum(v <= got[t] for v in values)
        assert hi >= 1 and got[t] in values
        assert min(abs(k - n / 2) for k in (lo, hi, (lo + hi) // 2)) <= 0.01 * n + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_departments(spark, sf):
    root = sf_dir(sf)
    got = {r.dept: r.approx_rows for r in aq.approx_heavy_departments(spark, root).collect()}
    _, rows = duckdb_rows(root, "SELECT dept, COUNT(*) FROM weekly_dept_sales GROUP BY dept")
    n = sum(c for _, c in rows)
    for dept, c in rows:
        if c >= 0.06 * n:
            assert dept in got
        if c < 0.04 * n:
            assert dept not in got
        if dept in got:
            assert abs(got[dept] - c) <= 0.005 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_store_total_deciles(spark, sf):
    root = sf_dir(sf)
    got = {r.decile: r.approx_total for r in aq.approx_store_total_deciles(spark, root).collect()}
    from shelfstat.plans.typed_sql import LATEST_SALES_SQL

    _, rows = duckdb_rows(
        root,
        f"SELECT CAST(SUM(weekly_sales) AS DOUBLE) FROM ({LATEST_SALES_SQL}) GROUP BY store "
        "HAVING SUM(weekly_sales) IS NOT NULL",
    )
    totals = sorted(v for (v,) in rows)
    s = len(totals)
    assert sorted(got) == list(range(1, 10))
    for d, v in got.items():
        ranks = [i + 1 for i, t in enumerate(totals) if t == v]
        assert ranks, f"decile {d} value {v} is not a store total"
        assert min(abs(k - d * s / 10) for k in ranks) <= max(1, 0.01 * s)


def test_sampled_sales_do_not_depend_on_splits_and_err_as_samples_do(spark):
    root = sf_dir("sf0.1")
    got = {r.type: r.estimated_total for r in aq.sampled_sales_by_type(spark, root).collect()}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        again = {r.type: r.estimated_total for r in aq.sampled_sales_by_type(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == again
    _, rows = duckdb_rows(
        root,
        r"""SELECT NULLIF(upper(regexp_replace(m.type, '^\s+|\s+$', '', 'g')), ''), SUM(weekly_sales)::DOUBLE,
                   SUM(weekly_sales::DOUBLE * weekly_sales::DOUBLE)
            FROM weekly_dept_sales s JOIN store_master m ON s.store = m.store GROUP BY 1""",
    )
    for t, total, squares in rows:
        # The sampling error's standard deviation for a share of one percent; listings repeat rows.
        assert abs(got.get(t, 0.0) - total) <= 6 * (2 * squares * 99) ** 0.5
