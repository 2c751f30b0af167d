"""Relational building blocks: coercion, filters, joins, aggregates and ordering.

Joins are equi-joins on shared column names, so each key appears once in the
output. None forces a strategy: the store list and the weekly features grow
with the number of stores, so the choice between a broadcast and a shuffled
join is left to adaptive query execution, which broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``.

Sums of money stay decimal (exact); callers turn them into double last.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfstat.functions.arithmetic import exact_mean
from shelfstat.functions.text import double_from_text

TOTAL = "total_weekly_sales"


# --- coercion and filters -------------------------------------------------


def coerce_numeric(df: DataFrame, cols: Iterable[str], to: DataType | str = "double") -> DataFrame:
    """Make text columns numeric; anything that is not a number becomes NULL."""
    return df.withColumns({c: double_from_text(F.col(c).cast("string")).cast(to) for c in cols})


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL (or NaN for floating columns)."""
    return df.dropna(how="any", subset=list(cols))


def filter_above(df: DataFrame, col: str, threshold: float | int) -> DataFrame:
    """Rows whose measure is strictly above ``threshold``; NULL measures are dropped."""
    return df.filter(F.col(col) > F.lit(threshold))


# --- joins ------------------------------------------------------------------


def join_stores(sales: DataFrame, stores: DataFrame, cols: Sequence[str] = ("type", "size")) -> DataFrame:
    """Inner join on store: unlisted stores drop out, a store listed twice counts twice."""
    return sales.join(stores.select("store", *cols), "store", "inner")


def join_features_inner(
    sales: DataFrame, features: DataFrame, cols: Sequence[str] = ("cpi",)
) -> DataFrame:
    """Inner join on store and week, ignoring the holiday flags."""
    return sales.join(features.select("store", "date", *cols), ["store", "date"], "inner")


def join_features_left(
    sales: DataFrame, features: DataFrame, cols: Sequence[str] | None = None
) -> DataFrame:
    """Left join on store, week and holiday flag; a flag mismatch counts as no match."""
    keys = ["store", "date", "is_holiday"]
    wanted = [c for c in features.columns if c not in keys] if cols is None else list(cols)
    return sales.join(features.select(*keys, *wanted), keys, "left")


# --- aggregates ---------------------------------------------------------------


def total_by(df: DataFrame, keys: Sequence[str | Column], col: str = "weekly_sales", alias: str = TOTAL) -> DataFrame:
    """Exact sum of one measure per group; NULL when every value is NULL."""
    return df.groupBy(*keys).agg(F.sum(col).alias(alias))


def totals_by(df: DataFrame, keys: Sequence[str | Column], cols: Sequence[str], prefix: str = "total_") -> DataFrame:
    """Independent exact sums of several measures in one pass."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(f"{prefix}{c}") for c in cols])


def average_by(df: DataFrame, keys: Sequence[str | Column], col: str, alias: str) -> DataFrame:
    """Unweighted mean per group, NULLs skipped, from an exact sum."""
    return df.groupBy(*keys).agg(exact_mean(col).alias(alias))


def average_of_totals(
    totals: DataFrame, keys: Sequence[str], col: str = TOTAL, alias: str = "avg_sales"
) -> DataFrame:
    """Mean of group totals over a subset of their keys (a mean of totals, not of rows)."""
    return average_by(totals, keys, col, alias)


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the number of rows of ``df``; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


# --- ordering -----------------------------------------------------------------


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Best first: measure descending with NULLs last, ties by keys ascending, NULLs first."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``, as a console preview shows them.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its
    best ``n`` rows, so no full sort or shuffle of the input is needed.
    """
    return sort_by_keys(df, order).limit(n)


# --- SQL over a named result ---------------------------------------------------


def sql_over_report(spark: SparkSession, report: DataFrame, name: str, sql: str) -> DataFrame:
    """Run Spark SQL over ``report`` under the view name ``name``.

    The SQL refers to the report as ``{name}``; the binding lasts for this query
    only, so concurrent jobs in one session cannot see each other's views.
    """
    return spark.sql(sql, **{name: report})


def to_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Give exact decimal measures as double, the published type."""
    return df.withColumns({c: F.col(c).cast("double") for c in cols})
