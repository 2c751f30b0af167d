"""Every report, follow-up and loading query against its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from shelfstat.plans import loading_queries as lq
from shelfstat.plans import report_queries as rq
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

# (query, reference SQL, whether row order is part of the result)
CASES = [
    (rq.store_holiday_report, rq.STORE_HOLIDAY_SQL, True),
    (rq.temperature_year_report, rq.TEMPERATURE_YEAR_SQL, True),
    (rq.store_size_report, rq.STORE_SIZE_SQL, True),
    (rq.type_month_report, rq.TYPE_MONTH_SQL, True),
    (rq.markdown_year_report, rq.MARKDOWN_YEAR_SQL, True),
    (rq.complete_markdown_year_report, rq.COMPLETE_MARKDOWN_YEAR_SQL, True),
    (rq.store_type_report, rq.STORE_TYPE_SQL, True),
    (rq.fuel_price_report, rq.FUEL_PRICE_SQL, True),
    (rq.weekly_date_report, rq.WEEKLY_DATE_SQL, True),
    (rq.cpi_report, rq.CPI_SQL, True),
    (rq.department_report, rq.DEPARTMENT_SQL, True),
    (rq.avg_sales_by_holiday, rq.AVG_SALES_BY_HOLIDAY_SQL, False),
    (rq.avg_sales_by_year, rq.AVG_SALES_BY_YEAR_SQL, False),
    (rq.sizes_by_sales, rq.SIZES_BY_SALES_SQL, True),
    (rq.avg_sales_by_type_month, rq.AVG_SALES_BY_TYPE_MONTH_SQL, True),
    (rq.total_markdowns, rq.TOTAL_MARKDOWNS_SQL, True),
    (rq.types_by_sales, rq.TYPES_BY_SALES_SQL, True),
    (rq.fuel_price_listing, rq.FUEL_PRICE_LISTING_SQL, True),
    (rq.avg_sales_by_year_month, rq.AVG_SALES_BY_YEAR_MONTH_SQL, True),
    (rq.avg_sales_by_cpi, rq.AVG_SALES_BY_CPI_SQL, True),
    (rq.departments_by_sales, rq.DEPARTMENTS_BY_SALES_SQL, True),
    (rq.high_store_holiday_sales, rq.HIGH_STORE_HOLIDAY_SALES_SQL, True),
    (rq.high_temperature_year_sales, rq.HIGH_TEMPERATURE_YEAR_SALES_SQL, True),
    (rq.high_store_holiday_count, rq.HIGH_STORE_HOLIDAY_COUNT_SQL, True),
    (rq.high_temperature_year_count, rq.HIGH_TEMPERATURE_YEAR_COUNT_SQL, True),
    (rq.store_holiday_preview, rq.STORE_HOLIDAY_PREVIEW_SQL, True),
    (rq.unemployment_by_year, rq.UNEMPLOYMENT_BY_YEAR_SQL, True),
    (rq.holiday_share_by_store, rq.HOLIDAY_SHARE_BY_STORE_SQL, True),
    (rq.markdowns_by_type_year, rq.MARKDOWNS_BY_TYPE_YEAR_SQL, True),
    (lq.load_store_master, lq.LOAD_STORE_MASTER_SQL, False),
    (lq.load_store_features, lq.LOAD_STORE_FEATURES_SQL, False),
    (lq.complete_feature_rows, lq.COMPLETE_FEATURE_ROWS_SQL, False),
    (lq.sales_with_store_attributes, lq.SALES_WITH_STORE_ATTRIBUTES_SQL, False),
    (lq.sales_with_cpi, lq.SALES_WITH_CPI_SQL, False),
    (lq.sales_with_features, lq.SALES_WITH_FEATURES_SQL, False),
    (lq.sales_with_calendar_parts, lq.SALES_WITH_CALENDAR_PARTS_SQL, False),
    (lq.latest_sales_version, lq.LATEST_SALES_VERSION_SQL, False),
    (lq.exact_duplicate_sales, lq.EXACT_DUPLICATE_SALES_SQL, False),
    (lq.sales_lines_without_headers, lq.SALES_LINES_WITHOUT_HEADERS_SQL, False),
    (lq.ingest_sales_lines, lq.INGEST_SALES_LINES_SQL, False),
    (lq.quarantine_sales_lines, lq.QUARANTINE_SALES_LINES_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, sf, query, sql, ordered):
    root = sf_dir(sf)
    df = query(spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, ordered=ordered)
