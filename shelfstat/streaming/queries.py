"""Streaming jobs run over a whole source table, returning their final output.

Each function streams the table at ``root`` into a fresh folder under the
session's shared checkpoint directory, processes everything available and
returns the output table, which equals the corresponding batch query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.plans.loading_queries import INGEST_SALES_LINES_SQL, LATEST_SALES_VERSION_SQL
from shelfstat.plans.report_queries import STORE_HOLIDAY_SQL
from shelfstat.tables import SALES, SALES_LINES, table_path
from shelfstat.workspace import new_work_dir


def _source(root: str, table: str) -> str:
    # A file-stream source lists a folder or a glob; the glob also covers a
    # table stored as a single Parquet file.
    return table_path(root, table) + "*"


def _run(spark: SparkSession, start, root: str, table: str, purpose: str) -> str:
    out = new_work_dir(spark, purpose)
    query = start(spark, _source(root, table), out)
    query.awaitTermination()
    return out


STREAM_INGEST_SALES_LINES_SQL = INGEST_SALES_LINES_SQL
STREAM_DEDUP_SALES_SQL = "SELECT DISTINCT store, dept, date, weekly_sales, is_holiday, received_at FROM weekly_dept_sales"
STREAM_LATEST_SALES_SQL = LATEST_SALES_VERSION_SQL
STREAM_STORE_HOLIDAY_TOTALS_SQL = STORE_HOLIDAY_SQL
STREAM_WEEKLY_TOTALS_WITH_LATENESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM weekly_dept_sales),
a AS (SELECT *, epoch(received_at) < epoch(CAST(date AS TIMESTAMP)) + 28 * 86400 AS accepted FROM d)
SELECT date, CAST(SUM(weekly_sales) FILTER (WHERE accepted) AS DOUBLE) AS total_weekly_sales,
       COUNT(*) FILTER (WHERE accepted) AS accepted_rows, COUNT(*) FILTER (WHERE NOT accepted) AS late_rows
FROM a GROUP BY date
"""
STREAM_CLOSE_DEPARTMENT_WEEKS_SQL = """
WITH d AS (SELECT DISTINCT store, dept, date, received_at, weekly_sales,
             epoch(received_at) < epoch(CAST(date AS TIMESTAMP)) + 28 * 86400 AS accepted FROM weekly_dept_sales),
due AS (SELECT store, dept, date FROM d UNION SELECT store, dept, date + 7 FROM d WHERE accepted),
a AS (SELECT * FROM d WHERE accepted QUALIFY row_number() OVER (PARTITION BY store, dept, date ORDER BY received_at DESC) = 1),
l AS (SELECT store, dept, date, COUNT(*) AS n FROM d WHERE NOT accepted GROUP BY store, dept, date)
SELECT due.store, due.dept, due.date, CASE WHEN a.store IS NULL THEN 'missing' ELSE 'closed' END AS status,
       a.weekly_sales, COALESCE(l.n, 0) AS late_rows
FROM due LEFT JOIN a USING (store, dept, date) LEFT JOIN l USING (store, dept, date)
WHERE epoch(CAST(due.date AS TIMESTAMP)) + 28 * 86400 <= (SELECT MAX(epoch(received_at)) FROM weekly_dept_sales)
"""
