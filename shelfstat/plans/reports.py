"""The chain's standard sales reports and the follow-up queries over them.

Each ``*_totals`` function takes typed DataFrames and returns the report with
exact decimal totals, unsorted; follow-ups take those totals so that averages
and sums stay exact. The published form casts totals to double and sorts.

Reports that join sales to a dimension aggregate both sides before the join.
Sales are summed to the join's grain (store, or store and week) inside the
map-side partial aggregate; the dimension is reduced to its distinct
(key, attribute) rows with the number of copies of each. The join then moves
one row per store or store-week instead of one per department row, roughly a
hundredfold less shuffle, and a store or store-week listed many times is one
row with a count, never a hot join key. Totals are unchanged: each sales row
still counts once per matching dimension row (sum x copies, exact in decimal),
and an all-NULL group sum stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfstat.functions.arithmetic import row_total
from shelfstat.functions.calendar import date_month, date_year
from shelfstat.operators.relational import (
    TOTAL,
    average_of_totals,
    count_rows,
    filter_above,
    join_features_inner,
    join_features_left,
    join_stores,
    preview,
    sort_by_keys,
    sort_by_measure,
    sql_over_report,
    total_by,
    totals_by,
)
from shelfstat.sources.readers import MARKDOWN_COLUMNS

PARTIAL = "sales_sum"
COPIES = "copies"
MARKDOWN_TOTALS = [f"total_{c}" for c in MARKDOWN_COLUMNS]

# Default thresholds of the two "high sales" follow-ups.
STORE_HOLIDAY_THRESHOLD = 10_000_000
TEMPERATURE_YEAR_THRESHOLD = 1_000_000


def _sales_at(sales: DataFrame, keys: list) -> DataFrame:
    return total_by(sales, keys, "weekly_sales", PARTIAL)


def with_copies(dimension: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows of ``cols`` with the number of times each occurs."""
    return dimension.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))


def weighted_total(keys: list) -> list:
    """Group ``keys`` summing the partial sums once per dimension copy (1 when unmatched)."""
    weight = F.coalesce(F.col(COPIES), F.lit(1)).cast(DecimalType(20, 0))
    return [keys, F.sum(F.col(PARTIAL) * weight).cast(DecimalType(38, 2)).alias(TOTAL)]


# --- reports ---------------------------------------------------------------------


def store_holiday_totals(sales: DataFrame) -> DataFrame:
    """Each store's total in holiday and non-holiday weeks: store, is_holiday, total."""
    return total_by(sales, ["store", "is_holiday"])


def temperature_year_totals(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Sales at each exact temperature per year of the sales date.

    Sales match features on store, week and holiday flag; unmatched sales and
    matched rows without a temperature form the NULL temperature group.
    """
    weekly = _sales_at(sales, ["store", "date", "is_holiday"])
    temps = with_copies(features, ["store", "date", "is_holiday", "temperature"])
    joined = join_features_left(weekly, temps, ["temperature", COPIES])
    keys, total = weighted_total(["temperature", date_year("date").alias("year")])
    return joined.groupBy(*keys).agg(total)


def store_size_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per distinct store size (NULL size is one group)."""
    per_store = _sales_at(sales, ["store"])
    joined = join_stores(per_store, with_copies(stores, ["store", "size"]), ["size", COPIES])
    keys, total = weighted_total(["size"])
    return joined.groupBy(*keys).agg(total)


def type_month_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per store type and calendar month, all years pooled."""
    per_store = _sales_at(sales, ["store", date_month("date").alias("month")])
    joined = join_stores(per_store, with_copies(stores, ["store", "type"]), ["type", COPIES])
    keys, total = weighted_total(["type", "month"])
    return joined.groupBy(*keys).agg(total)


def markdown_year_totals(features: DataFrame) -> DataFrame:
    """The five markdown totals per store and year, over every feature row."""
    return totals_by(features, ["store", date_year("date").alias("year")], MARKDOWN_COLUMNS)


def complete_feature_rows(features: DataFrame) -> DataFrame:
    """Feature rows whose store, date and five markdowns are all present."""
    return features.dropna(how="any", subset=["store", "date", *MARKDOWN_COLUMNS])


def complete_markdown_year_totals(features: DataFrame) -> DataFrame:
    """The five markdown totals per store and year over complete rows only."""
    return markdown_year_totals(complete_feature_rows(features))


def store_type_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per store type (NULL type is one group)."""
    per_store = _sales_at(sales, ["store"])
    joined = join_stores(per_store, with_copies(stores, ["store", "type"]), ["type", COPIES])
    keys, total = weighted_total(["type"])
    return joined.groupBy(*keys).agg(total)


def fuel_price_by_year(features: DataFrame) -> DataFrame:
    """Mean fuel price over the store-weeks of each calendar year."""
    return average_of_totals(
        features.withColumn("year", date_year("date")), ["year"], "fuel_price", "average_fuel_price"
    )


def weekly_date_totals(sales: DataFrame) -> DataFrame:
    """Chain-wide sales per week, with the week's year and month."""
    per_date = total_by(sales, ["date"])
    return per_date.select(
        date_year("date").alias("year"), date_month("date").alias("month"), "date", TOTAL
    )


def cpi_totals(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Sales at each exact CPI value, from sales inner-joined to weekly features."""
    weekly = _sales_at(sales, ["store", "date"])
    joined = join_features_inner(weekly, with_copies(features, ["store", "date", "cpi"]), ["cpi", COPIES])
    keys, total = weighted_total(["cpi"])
    return joined.groupBy(*keys).agg(total)


def department_totals(sales: DataFrame) -> DataFrame:
    """Sales per department."""
    return total_by(sales, ["dept"])


# --- follow-ups ----------------------------------------------------------------------


def avg_sales_by_holiday(store_holiday: DataFrame) -> DataFrame:
    """Mean store total per holiday flag."""
    return average_of_totals(store_holiday, ["is_holiday"])


def avg_sales_by_year(temperature_year: DataFrame) -> DataFrame:
    """Mean temperature-group total per year, the NULL group counted as one group."""
    return average_of_totals(temperature_year, ["year"])


def sizes_by_sales(store_size: DataFrame) -> DataFrame:
    """Store sizes, best-selling first."""
    return sort_by_measure(store_size, TOTAL, ["size"])


def avg_sales_by_type_month(type_month: DataFrame) -> DataFrame:
    """Average on the report's own keys, so each value repeats its total."""
    return sort_by_keys(average_of_totals(type_month, ["type", "month"]), ["type", "month"])


def total_markdowns(markdown_year: DataFrame) -> DataFrame:
    """Sum of the five markdown totals; NULL when any of them is NULL."""
    return sort_by_keys(
        markdown_year.select("store", "year", row_total(*MARKDOWN_TOTALS).alias("total_markdowns")),
        ["store", "year"],
    )


def types_by_sales(store_type: DataFrame) -> DataFrame:
    """Store types, best-selling first."""
    return sort_by_measure(store_type, TOTAL, ["type"])


# SQL that lists the yearly fuel prices through a view named ``fuel_price``.
FUEL_PRICE_LISTING_VIEW_SQL = "SELECT year, average_fuel_price FROM {fuel_price} ORDER BY year"


def fuel_price_listing(spark: SparkSession, fuel_price: DataFrame) -> DataFrame:
    """The yearly mean fuel prices unchanged, in year order, through Spark SQL."""
    return sql_over_report(spark, fuel_price, "fuel_price", FUEL_PRICE_LISTING_VIEW_SQL)


def avg_sales_by_year_month(weekly_date: DataFrame) -> DataFrame:
    """Mean chain-wide weekly total per calendar month."""
    return sort_by_keys(average_of_totals(weekly_date, ["year", "month"]), ["year", "month"])


def avg_sales_by_cpi(cpi: DataFrame) -> DataFrame:
    """Average on the report's own key, so each value repeats its total."""
    return sort_by_keys(average_of_totals(cpi, ["cpi"]), ["cpi"])


def departments_by_sales(department: DataFrame) -> DataFrame:
    """Departments, best-selling first."""
    return sort_by_measure(department, TOTAL, ["dept"])


def high_store_holiday_sales(store_holiday: DataFrame, threshold: float = STORE_HOLIDAY_THRESHOLD) -> DataFrame:
    """Store and flag groups with a total strictly above ``threshold``."""
    return sort_by_keys(filter_above(store_holiday, TOTAL, threshold), ["store", "is_holiday"])


def high_temperature_year_sales(
    temperature_year: DataFrame, threshold: float = TEMPERATURE_YEAR_THRESHOLD
) -> DataFrame:
    """Temperature and year groups with a total strictly above ``threshold``."""
    return sort_by_keys(filter_above(temperature_year, TOTAL, threshold), ["temperature", "year"])


def high_group_count(high_groups: DataFrame) -> DataFrame:
    """Number of groups above a threshold, as one ``row_count`` row."""
    return count_rows(high_groups)


def store_holiday_preview(store_holiday: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the sorted store and holiday report."""
    return preview(store_holiday, ["store", "is_holiday"], n)
