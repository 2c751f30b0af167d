"""Loading, enrichment and versioning queries over the source tables.

These are the typed inputs the reports are built from, exposed as queries so
that a data team can inspect or publish them: the normalised store list, the
typed features, sales enriched with store or feature attributes, current
sales versions and the ingestion of raw delivery lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.functions.calendar import date_day, date_month, date_year
from shelfstat.operators.relational import join_features_inner, join_features_left, join_stores
from shelfstat.operators.versions import current_sales
from shelfstat.operators.versions import exact_duplicate_sales as duplicate_rows
from shelfstat.plans import reports as r
from shelfstat.plans.typed_sql import LATEST_SALES_SQL, TYPED_FEATURES_SQL, TYPED_STORES_SQL
from shelfstat.sources import sales_lines as lines
from shelfstat.sources.readers import (
    FEATURE_COLUMNS,
    SALES_COLUMNS,
    read_features,
    read_sales,
    read_sales_lines,
    read_stores,
)
from shelfstat.workspace import new_work_dir, stored


def load_store_master(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the store list as a typed, normalised table, one row per listing, and return it."""
    return stored(read_stores(spark, root), "stores", table)


LOAD_STORE_MASTER_SQL = TYPED_STORES_SQL


def load_store_features(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write weekly store features, missing-value tokens and junk as NULL, and return them."""
    return stored(read_features(spark, root), "features", table)


LOAD_STORE_FEATURES_SQL = TYPED_FEATURES_SQL


def complete_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows whose store, date and five markdowns are all present."""
    return r.complete_feature_rows(read_features(spark, root))


COMPLETE_FEATURE_ROWS_SQL = f"""
SELECT * FROM ({TYPED_FEATURES_SQL})
WHERE store IS NOT NULL AND date IS NOT NULL AND markdown1 IS NOT NULL AND markdown2 IS NOT NULL
  AND markdown3 IS NOT NULL AND markdown4 IS NOT NULL AND markdown5 IS NOT NULL
"""


def sales_with_store_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row with its store's type and size (inner join on store)."""
    joined = join_stores(read_sales(spark, root), read_stores(spark, root), ["type", "size"])
    return joined.select(*SALES_COLUMNS, "type", "size")


SALES_WITH_STORE_ATTRIBUTES_SQL = f"""
SELECT s.store, s.dept, s.date, s.weekly_sales, s.is_holiday, s.received_at, t.type, t.size
FROM weekly_dept_sales s JOIN ({TYPED_STORES_SQL}) t ON s.store = t.store
"""


def sales_with_cpi(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row with features for its store and week, plus that week's CPI."""
    joined = join_features_inner(read_sales(spark, root), read_features(spark, root), ["cpi"])
    return joined.select(*SALES_COLUMNS, "cpi")


SALES_WITH_CPI_SQL = f"""
SELECT s.store, s.dept, s.date, s.weekly_sales, s.is_holiday, s.received_at, f.cpi
FROM weekly_dept_sales s JOIN ({TYPED_FEATURES_SQL}) f ON s.store = f.store AND s.date = f.date
"""


def sales_with_features(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row with all typed features of its store, week and holiday flag."""
    cols = [c for c in FEATURE_COLUMNS if c not in ("store", "date", "is_holiday")]
    joined = join_features_left(read_sales(spark, root), read_features(spark, root), cols)
    return joined.select(*SALES_COLUMNS, *cols)


SALES_WITH_FEATURES_SQL = f"""
SELECT s.store, s.dept, s.date, s.weekly_sales, s.is_holiday, s.received_at,
       f.temperature, f.fuel_price, f.markdown1, f.markdown2, f.markdown3, f.markdown4, f.markdown5,
       f.cpi, f.unemployment
FROM weekly_dept_sales s LEFT JOIN ({TYPED_FEATURES_SQL}) f
  ON s.store = f.store AND s.date = f.date AND s.is_holiday = f.is_holiday
"""


def sales_with_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row with the calendar year, month and day of month of its date."""
    return read_sales(spark, root).withColumns(
        {"year": date_year("date"), "month": date_month("date"), "day": date_day("date")}
    )


SALES_WITH_CALENDAR_PARTS_SQL = """
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM weekly_dept_sales
"""


def latest_sales_version(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the current value of each store, department and week, the latest arrival, and return it."""
    return stored(current_sales(read_sales(spark, root)), "current-sales", table)


LATEST_SALES_VERSION_SQL = LATEST_SALES_SQL


def exact_duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows delivered more than once as exact copies, with their number of copies."""
    return duplicate_rows(read_sales(spark, root))


EXACT_DUPLICATE_SALES_SQL = """
SELECT store, dept, date, received_at, weekly_sales, COUNT(*) AS copies
FROM weekly_dept_sales GROUP BY store, dept, date, received_at, weekly_sales, is_holiday
HAVING COUNT(*) >= 2
"""


def sales_lines_without_headers(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivery lines without their header lines, wherever headers repeat."""
    return lines.drop_header_lines(read_sales_lines(spark, root))


SALES_LINES_WITHOUT_HEADERS_SQL = """
SELECT line_id, file_name, value FROM train_lines
WHERE regexp_replace(value, '\\r$', '') <> 'Store,Dept,Date,Weekly_Sales,IsHoliday'
"""


def ingest_sales_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write raw delivery lines to the tables ``sales`` (typed) and ``quarantine`` (malformed); return the sales."""
    folder = folder or new_work_dir(spark, "ingested-lines")
    raw = read_sales_lines(spark, root)
    stored(lines.quarantine_sales_lines(raw), "quarantine", f"{folder}/quarantine")
    return stored(lines.ingest_sales_lines(raw), "sales", f"{folder}/sales")


_PARSED_LINES_SQL = r"""
WITH l AS (
  SELECT line_id, file_name, regexp_replace(value, '\r$', '') AS value FROM train_lines),
b AS (
  SELECT line_id, file_name, value, string_split(value, ',') AS p FROM l
  WHERE value <> 'Store,Dept,Date,Weekly_Sales,IsHoliday'),
t AS (
  SELECT line_id, file_name, value, len(p) AS n,
    CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS store,
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS dept,
    CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p[3] AS DATE) END AS date,
    CASE WHEN regexp_full_match(p[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(p[4] AS DECIMAL(18,2)) END AS weekly_sales,
    CASE lower(p[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_holiday
  FROM b),
r AS (
  SELECT *, CASE WHEN n < 5 THEN 'fields' WHEN store IS NULL THEN 'store' WHEN dept IS NULL THEN 'dept'
                 WHEN weekly_sales IS NULL THEN 'amount' WHEN is_holiday IS NULL THEN 'flag' END AS reason
  FROM t)
"""

INGEST_SALES_LINES_SQL = (
    _PARSED_LINES_SQL
    + "SELECT line_id, store, dept, date, weekly_sales, is_holiday FROM r WHERE reason IS NULL"
)


def quarantine_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivery lines that ingestion rejects, with the first reason each fails."""
    return lines.quarantine_sales_lines(read_sales_lines(spark, root))


QUARANTINE_SALES_LINES_SQL = (
    _PARSED_LINES_SQL + "SELECT line_id, file_name, value, reason FROM r WHERE reason IS NOT NULL"
)
