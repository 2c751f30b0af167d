"""Report and follow-up queries over the source tables.

Each function takes a session and a source root and returns the published form
of one report or follow-up: totals as double, rows in the report's order. The
``*_SQL`` constants state the same results in DuckDB SQL over views named after
the source tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfstat.functions.arithmetic import exact_mean, safe_ratio
from shelfstat.functions.calendar import date_year as date_year_col
from shelfstat.operators.relational import TOTAL, sort_by_keys, to_double
from shelfstat.plans import reports as r
from shelfstat.plans.typed_sql import TYPED_FEATURES_SQL, TYPED_STORES_SQL
from shelfstat.sources.readers import read_features, read_sales, read_stores


def _published(df: DataFrame, measures: list[str], keys: list[str]) -> DataFrame:
    return sort_by_keys(to_double(df, measures), keys)


# --- reports ------------------------------------------------------------------------


def store_holiday_report(spark: SparkSession, root: str) -> DataFrame:
    """Each store's total sales in holiday and non-holiday weeks."""
    return _published(r.store_holiday_totals(read_sales(spark, root)), [TOTAL], ["store", "is_holiday"])


STORE_HOLIDAY_SQL = """
SELECT store, is_holiday, CAST(SUM(weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales GROUP BY store, is_holiday ORDER BY store, is_holiday
"""


def temperature_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Total sales at each exact temperature per year, sales left-joined to features."""
    totals = r.temperature_year_totals(read_sales(spark, root), read_features(spark, root))
    return _published(totals, [TOTAL], ["temperature", "year"])


TEMPERATURE_YEAR_SQL = """
SELECT f.temperature, CAST(year(s.date) AS INTEGER) AS year,
       CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales s LEFT JOIN store_features f
  ON s.store = f.store AND s.date = f.date AND s.is_holiday = f.is_holiday
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def store_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per distinct store size, sales joined to the store list."""
    totals = r.store_size_totals(read_sales(spark, root), read_stores(spark, root))
    return _published(totals, [TOTAL], ["size"])


STORE_SIZE_SQL = f"""
WITH stores AS ({TYPED_STORES_SQL})
SELECT t.size, CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales s JOIN stores t ON s.store = t.store
GROUP BY t.size ORDER BY t.size NULLS FIRST
"""


def type_month_report(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per store type and calendar month, all years pooled."""
    totals = r.type_month_totals(read_sales(spark, root), read_stores(spark, root))
    return _published(totals, [TOTAL], ["type", "month"])


TYPE_MONTH_SQL = f"""
WITH stores AS ({TYPED_STORES_SQL})
SELECT t.type, CAST(month(s.date) AS INTEGER) AS month,
       CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales s JOIN stores t ON s.store = t.store
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def markdown_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Five markdown totals per store and year over every feature row."""
    totals = r.markdown_year_totals(read_features(spark, root))
    return _published(totals, r.MARKDOWN_TOTALS, ["store", "year"])


_MARKDOWN_SUMS = ", ".join(
    f"CAST(SUM(markdown{i}) AS DOUBLE) AS total_markdown{i}" for i in range(1, 6)
)

MARKDOWN_YEAR_SQL = f"""
WITH f AS ({TYPED_FEATURES_SQL})
SELECT store, CAST(year(date) AS INTEGER) AS year, {_MARKDOWN_SUMS}
FROM f GROUP BY 1, 2 ORDER BY 1, 2
"""


def complete_markdown_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Five markdown totals per store and year over rows with all five markdowns."""
    totals = r.complete_markdown_year_totals(read_features(spark, root))
    return _published(totals, r.MARKDOWN_TOTALS, ["store", "year"])


COMPLETE_MARKDOWN_YEAR_SQL = f"""
WITH f AS ({TYPED_FEATURES_SQL})
SELECT store, CAST(year(date) AS INTEGER) AS year, {_MARKDOWN_SUMS}
FROM f
WHERE store IS NOT NULL AND date IS NOT NULL AND markdown1 IS NOT NULL AND markdown2 IS NOT NULL
  AND markdown3 IS NOT NULL AND markdown4 IS NOT NULL AND markdown5 IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def store_type_report(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per store type, sales joined to the store list."""
    totals = r.store_type_totals(read_sales(spark, root), read_stores(spark, root))
    return _published(totals, [TOTAL], ["type"])


STORE_TYPE_SQL = f"""
WITH stores AS ({TYPED_STORES_SQL})
SELECT t.type, CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales s JOIN stores t ON s.store = t.store
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def fuel_price_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean weekly fuel price per calendar year over store-weeks."""
    return sort_by_keys(r.fuel_price_by_year(read_features(spark, root)), ["year"])


FUEL_PRICE_SQL = f"""
WITH f AS ({TYPED_FEATURES_SQL})
SELECT CAST(year(date) AS INTEGER) AS year,
       CAST(SUM(fuel_price) AS DOUBLE) / COUNT(fuel_price) AS average_fuel_price
FROM f GROUP BY 1 ORDER BY 1
"""


def weekly_date_report(spark: SparkSession, root: str) -> DataFrame:
    """Chain-wide total sales per week with its year and month."""
    return _published(r.weekly_date_totals(read_sales(spark, root)), [TOTAL], ["year", "month", "date"])


WEEKLY_DATE_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, date,
       CAST(SUM(weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales GROUP BY date ORDER BY 1, 2, 3
"""


def cpi_report(spark: SparkSession, root: str) -> DataFrame:
    """Total sales at each exact CPI value, sales inner-joined to weekly features."""
    totals = r.cpi_totals(read_sales(spark, root), read_features(spark, root))
    return _published(totals, [TOTAL], ["cpi"])


CPI_SQL = f"""
WITH f AS ({TYPED_FEATURES_SQL})
SELECT f.cpi, CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales s JOIN f ON s.store = f.store AND s.date = f.date
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def department_report(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per department."""
    return _published(r.department_totals(read_sales(spark, root)), [TOTAL], ["dept"])


DEPARTMENT_SQL = """
SELECT dept, CAST(SUM(weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales GROUP BY dept ORDER BY dept
"""


# --- follow-ups ----------------------------------------------------------------------


def avg_sales_by_holiday(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the store totals in holiday weeks and in other weeks."""
    return r.avg_sales_by_holiday(r.store_holiday_totals(read_sales(spark, root)))


AVG_SALES_BY_HOLIDAY_SQL = """
WITH t AS (SELECT store, is_holiday, SUM(weekly_sales) AS total FROM weekly_dept_sales GROUP BY 1, 2)
SELECT is_holiday, CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_sales FROM t GROUP BY 1
"""


def avg_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the temperature-group totals per year."""
    totals = r.temperature_year_totals(read_sales(spark, root), read_features(spark, root))
    return r.avg_sales_by_year(totals)


AVG_SALES_BY_YEAR_SQL = """
WITH t AS (
  SELECT f.temperature, year(s.date) AS year, SUM(s.weekly_sales) AS total
  FROM weekly_dept_sales s LEFT JOIN store_features f
    ON s.store = f.store AND s.date = f.date AND s.is_holiday = f.is_holiday
  GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_sales
FROM t GROUP BY 1
"""


def sizes_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store sizes with their total sales, best-selling first."""
    totals = r.store_size_totals(read_sales(spark, root), read_stores(spark, root))
    return to_double(r.sizes_by_sales(totals), [TOTAL])


SIZES_BY_SALES_SQL = f"""
WITH stores AS ({TYPED_STORES_SQL})
SELECT t.size, CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales s JOIN stores t ON s.store = t.store
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
"""


def avg_sales_by_type_month(spark: SparkSession, root: str) -> DataFrame:
    """Average of the type and month report on its own keys."""
    totals = r.type_month_totals(read_sales(spark, root), read_stores(spark, root))
    return r.avg_sales_by_type_month(totals)


AVG_SALES_BY_TYPE_MONTH_SQL = f"""
WITH stores AS ({TYPED_STORES_SQL}),
t AS (SELECT t.type, month(s.date) AS month, SUM(s.weekly_sales) AS total
      FROM weekly_dept_sales s JOIN stores t ON s.store = t.store GROUP BY 1, 2)
SELECT type, CAST(month AS INTEGER) AS month, CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_sales
FROM t GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def total_markdowns(spark: SparkSession, root: str) -> DataFrame:
    """The five markdown totals of each store and year added up."""
    totals = r.total_markdowns(r.markdown_year_totals(read_features(spark, root)))
    return to_double(totals, ["total_markdowns"])


TOTAL_MARKDOWNS_SQL = f"""
WITH f AS ({TYPED_FEATURES_SQL})
SELECT store, CAST(year(date) AS INTEGER) AS year,
  CAST(SUM(markdown1) + SUM(markdown2) + SUM(markdown3) + SUM(markdown4) + SUM(markdown5) AS DOUBLE)
    AS total_markdowns
FROM f GROUP BY 1, 2 ORDER BY 1, 2
"""


def types_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store types with their total sales, best-selling first."""
    totals = r.store_type_totals(read_sales(spark, root), read_stores(spark, root))
    return to_double(r.types_by_sales(totals), [TOTAL])


TYPES_BY_SALES_SQL = f"""
WITH stores AS ({TYPED_STORES_SQL})
SELECT t.type, CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales s JOIN stores t ON s.store = t.store
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
"""


def fuel_price_listing(spark: SparkSession, root: str) -> DataFrame:
    """The yearly mean fuel prices, unchanged, listed through a SQL view."""
    return r.fuel_price_listing(spark, r.fuel_price_by_year(read_features(spark, root)))


FUEL_PRICE_LISTING_SQL = FUEL_PRICE_SQL


def avg_sales_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean chain-wide weekly total per calendar month."""
    return r.avg_sales_by_year_month(r.weekly_date_totals(read_sales(spark, root)))


AVG_SALES_BY_YEAR_MONTH_SQL = """
WITH t AS (SELECT date, SUM(weekly_sales) AS total FROM weekly_dept_sales GROUP BY date)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_sales
FROM t GROUP BY 1, 2 ORDER BY 1, 2
"""


def avg_sales_by_cpi(spark: SparkSession, root: str) -> DataFrame:
    """Average of the CPI report on its own key."""
    return r.avg_sales_by_cpi(r.cpi_totals(read_sales(spark, root), read_features(spark, root)))


AVG_SALES_BY_CPI_SQL = f"""
WITH f AS ({TYPED_FEATURES_SQL}),
t AS (SELECT f.cpi, SUM(s.weekly_sales) AS total
      FROM weekly_dept_sales s JOIN f ON s.store = f.store AND s.date = f.date GROUP BY 1)
SELECT cpi, CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_sales FROM t GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def departments_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """Departments with their total sales, best-selling first."""
    return to_double(r.departments_by_sales(r.department_totals(read_sales(spark, root))), [TOTAL])


DEPARTMENTS_BY_SALES_SQL = """
SELECT dept, CAST(SUM(weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales GROUP BY dept ORDER BY 2 DESC NULLS LAST, 1
"""


def high_store_holiday_sales(
    spark: SparkSession, root: str, threshold: float = r.STORE_HOLIDAY_THRESHOLD
) -> DataFrame:
    """Store and holiday-flag groups whose total exceeds the threshold."""
    high = r.high_store_holiday_sales(r.store_holiday_totals(read_sales(spark, root)), threshold)
    return to_double(high, [TOTAL])


HIGH_STORE_HOLIDAY_SALES_SQL = """
SELECT store, is_holiday, CAST(SUM(weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales GROUP BY 1, 2 HAVING SUM(weekly_sales) > 10000000 ORDER BY 1, 2
"""


def high_temperature_year_sales(
    spark: SparkSession, root: str, threshold: float = r.TEMPERATURE_YEAR_THRESHOLD
) -> DataFrame:
    """Temperature and year groups whose total exceeds the threshold."""
    totals = r.temperature_year_totals(read_sales(spark, root), read_features(spark, root))
    return to_double(r.high_temperature_year_sales(totals, threshold), [TOTAL])


HIGH_TEMPERATURE_YEAR_SALES_SQL = """
SELECT f.temperature, CAST(year(s.date) AS INTEGER) AS year,
       CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales s LEFT JOIN store_features f
  ON s.store = f.store AND s.date = f.date AND s.is_holiday = f.is_holiday
GROUP BY 1, 2 HAVING SUM(s.weekly_sales) > 1000000 ORDER BY 1 NULLS FIRST, 2
"""


def high_store_holiday_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of store and holiday-flag groups above ten million."""
    store_holiday = r.store_holiday_totals(read_sales(spark, root))
    return r.high_group_count(r.high_store_holiday_sales(store_holiday))


HIGH_STORE_HOLIDAY_COUNT_SQL = f"SELECT COUNT(*) AS row_count FROM ({HIGH_STORE_HOLIDAY_SALES_SQL})"


def high_temperature_year_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of temperature and year groups above one million."""
    totals = r.temperature_year_totals(read_sales(spark, root), read_features(spark, root))
    return r.high_group_count(r.high_temperature_year_sales(totals))


HIGH_TEMPERATURE_YEAR_COUNT_SQL = f"SELECT COUNT(*) AS row_count FROM ({HIGH_TEMPERATURE_YEAR_SALES_SQL})"


def store_holiday_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first twenty rows of the sorted store and holiday report."""
    return to_double(r.store_holiday_preview(r.store_holiday_totals(read_sales(spark, root)), n), [TOTAL])


STORE_HOLIDAY_PREVIEW_SQL = STORE_HOLIDAY_SQL.strip() + " LIMIT 20"


# --- further reports in the same vein ---------------------------------------------------


def unemployment_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean regional unemployment rate over the store-weeks of each year, beside fuel prices."""
    features = read_features(spark, root).withColumn("year", date_year_col("date"))
    return sort_by_keys(
        features.groupBy("year").agg(exact_mean("unemployment").alias("average_unemployment")), ["year"]
    )


UNEMPLOYMENT_BY_YEAR_SQL = f"""
WITH f AS ({TYPED_FEATURES_SQL})
SELECT CAST(year(date) AS INTEGER) AS year,
       SUM(unemployment) / COUNT(unemployment) AS average_unemployment
FROM f GROUP BY 1 ORDER BY 1
"""


def holiday_share_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Each store's share of its total sales made in holiday weeks, from the store and holiday report."""
    totals = r.store_holiday_totals(read_sales(spark, root))
    per_store = totals.groupBy("store").agg(
        F.sum(F.when(F.col("is_holiday"), F.col(TOTAL))).alias("holiday_sales"),
        F.sum(TOTAL).alias(TOTAL),
    )
    return sort_by_keys(
        per_store.select(
            "store",
            F.col("holiday_sales").cast("double").alias("holiday_sales"),
            F.col(TOTAL).cast("double").alias(TOTAL),
            safe_ratio("holiday_sales", TOTAL).alias("holiday_share"),
        ),
        ["store"],
    )


HOLIDAY_SHARE_BY_STORE_SQL = """
WITH t AS (SELECT store, SUM(weekly_sales) FILTER (WHERE is_holiday) AS h, SUM(weekly_sales) AS total
           FROM weekly_dept_sales GROUP BY store)
SELECT store, CAST(h AS DOUBLE) AS holiday_sales, CAST(total AS DOUBLE) AS total_weekly_sales,
       CASE WHEN total <> 0 THEN CAST(h AS DOUBLE) / CAST(total AS DOUBLE) END AS holiday_share
FROM t ORDER BY store
"""


def markdowns_by_type_year(spark: SparkSession, root: str) -> DataFrame:
    """The five markdown totals per store type and year, features joined to the store list.

    Features are first summed per store and year, and the store list reduced to
    distinct (store, type) listings with their copy counts, so the join moves
    one row per store-year.
    """
    per_store = r.markdown_year_totals(read_features(spark, root))
    listings = r.with_copies(read_stores(spark, root), ["store", "type"])
    joined = per_store.join(listings, "store")
    weight = F.col(r.COPIES).cast(DecimalType(20, 0))
    totals = joined.groupBy("type", "year").agg(
        *[F.sum(F.col(c) * weight).cast("double").alias(c) for c in r.MARKDOWN_TOTALS]
    )
    return sort_by_keys(totals, ["type", "year"])


MARKDOWNS_BY_TYPE_YEAR_SQL = f"""
WITH f AS ({TYPED_FEATURES_SQL}), t AS ({TYPED_STORES_SQL})
SELECT t.type, CAST(year(f.date) AS INTEGER) AS year,
  {", ".join(f"CAST(SUM(f.markdown{i}) AS DOUBLE) AS total_markdown{i}" for i in range(1, 6))}
FROM f JOIN t ON f.store = t.store GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""
