"""Analyses over current sales values, store attributes and features.

"Current" sales are the latest delivered version of each store, department and
week (see ``shelfstat.operators.versions``). Every analysis first aggregates to
the grain it reports on, so windows and joins run over store-weeks, store-years
or store-departments rather than raw delivered rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.functions.arithmetic import exact_mean, safe_ratio
from shelfstat.functions.calendar import date_month, date_year, received_on_or_after_day
from shelfstat.operators.ranking import rank_within_groups
from shelfstat.operators.relational import TOTAL, join_stores, to_double
from shelfstat.operators.series import (
    last_known_value,
    rolling_sum_by_days,
    running_sum,
)
from shelfstat.operators.versions import current_sales
from shelfstat.plans import reports as r
from shelfstat.plans.typed_sql import LATEST_SALES_SQL, TYPED_FEATURES_SQL, TYPED_STORES_SQL
from shelfstat.sources.readers import MARKDOWN_COLUMNS, read_features, read_sales, read_stores, typed_sales
from shelfstat.tables import SALES, read_table


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_sales(read_sales(spark, root))


def _store_totals(current: DataFrame) -> DataFrame:
    return current.groupBy("store").agg(F.sum("weekly_sales").alias(TOTAL))


# --- period comparisons ----------------------------------------------------------


def week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    """Each current store-department-week against the same series one week earlier.

    One scan: current values come from the map-side-combined reduction (so
    even a huge group of exact copies is collapsed before any shuffle), then a
    ``lag`` window runs over each store-department series, which holds one row
    per week. The previous row only counts when it is exactly seven days
    earlier: a missing week is not bridged.
    """
    cur = _current(spark, root)
    series = Window.partitionBy("store", "dept").orderBy("date")
    prev = F.when(
        F.lag("date").over(series) == F.date_sub("date", 7), F.lag("weekly_sales").over(series)
    )
    return cur.select(
        "store",
        "dept",
        "date",
        F.col("weekly_sales").cast("double").alias("weekly_sales"),
        prev.cast("double").alias("prev_weekly_sales"),
        (F.col("weekly_sales") - prev).cast("double").alias("change"),
    )


WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH c AS ({LATEST_SALES_SQL})
SELECT c.store, c.dept, c.date, CAST(c.weekly_sales AS DOUBLE) AS weekly_sales,
       CAST(p.weekly_sales AS DOUBLE) AS prev_weekly_sales,
       CAST(c.weekly_sales - p.weekly_sales AS DOUBLE) AS change
FROM c LEFT JOIN c p ON p.store = c.store AND p.dept = c.dept AND p.date + 7 = c.date
"""


def rolling_four_week_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each store's weekly total and its four-week rolling total (the week and three before)."""
    weekly = _current(spark, root).groupBy("store", "date").agg(F.sum("weekly_sales").alias("week_total"))
    rolled = rolling_sum_by_days(weekly, ["store"], "date", "week_total", 21, "rolling_4w")
    return to_double(rolled, ["week_total", "rolling_4w"]).select("store", "date", "week_total", "rolling_4w")


ROLLING_FOUR_WEEK_SALES_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}),
w AS (SELECT store, date, SUM(weekly_sales) AS week_total FROM c GROUP BY store, date)
SELECT store, date, CAST(week_total AS DOUBLE) AS week_total,
  CAST(SUM(week_total) OVER (PARTITION BY store ORDER BY date
       RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_4w
FROM w
"""


def year_over_year_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each store's yearly total with the previous year's total and the growth between them."""
    yearly = _current(spark, root).groupBy("store", date_year("date").alias("year")).agg(
        F.sum("weekly_sales").alias(TOTAL)
    )
    # One row per store and year, so the window is small; a missing year is not bridged.
    of_store = Window.partitionBy("store").orderBy("year")
    follows = F.lag("year").over(of_store) == F.col("year") - 1
    joined = yearly.withColumn("prev_year_total", F.when(follows, F.lag(TOTAL).over(of_store)))
    return joined.select(
        "store",
        "year",
        F.col(TOTAL).cast("double").alias(TOTAL),
        F.col("prev_year_total").cast("double").alias("prev_year_total"),
        (safe_ratio(TOTAL, "prev_year_total") - 1).alias("growth"),
    )


YEAR_OVER_YEAR_STORE_SALES_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}),
y AS (SELECT store, CAST(year(date) AS INTEGER) AS year, SUM(weekly_sales) AS total FROM c GROUP BY 1, 2)
SELECT y.store, y.year, CAST(y.total AS DOUBLE) AS total_weekly_sales,
       CAST(p.total AS DOUBLE) AS prev_year_total,
       CASE WHEN p.total <> 0 THEN CAST(y.total AS DOUBLE) / CAST(p.total AS DOUBLE) - 1 END AS growth
FROM y LEFT JOIN y p ON p.store = y.store AND p.year + 1 = y.year
"""


def cumulative_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Chain-wide weekly totals with a running total that restarts each calendar year."""
    weekly = _current(spark, root).groupBy("date").agg(F.sum("weekly_sales").alias("week_total"))
    weekly = weekly.withColumn("year", date_year("date"))
    ytd = running_sum(weekly, ["year"], "date", "week_total", "year_to_date")
    return to_double(ytd, ["week_total", "year_to_date"]).select("date", "year", "week_total", "year_to_date")


CUMULATIVE_SALES_BY_YEAR_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}),
w AS (SELECT date, CAST(year(date) AS INTEGER) AS year, SUM(weekly_sales) AS week_total FROM c GROUP BY date)
SELECT date, year, CAST(week_total AS DOUBLE) AS week_total,
  CAST(SUM(week_total) OVER (PARTITION BY year ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS year_to_date
FROM w
"""


# --- rankings and shares -------------------------------------------------------------


def store_rank_within_type(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked by total current sales within their store type."""
    totals = _store_totals(_current(spark, root))
    pairs = read_stores(spark, root).select("store", "type").distinct()
    ranked = rank_within_groups(totals.join(pairs, "store"), ["type"], TOTAL, "rank_in_type")
    return ranked.select("type", "store", F.col(TOTAL).cast("double").alias(TOTAL), "rank_in_type")


STORE_RANK_WITHIN_TYPE_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}),
t AS (SELECT store, SUM(weekly_sales) AS total FROM c GROUP BY store),
p AS (SELECT DISTINCT store, type FROM ({TYPED_STORES_SQL}))
SELECT p.type, t.store, CAST(t.total AS DOUBLE) AS total_weekly_sales,
  CAST(RANK() OVER (PARTITION BY p.type ORDER BY t.total DESC NULLS LAST) AS INTEGER) AS rank_in_type
FROM t JOIN p ON t.store = p.store
"""


def top_departments_per_store(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling departments of each store, ties by lower department first."""
    totals = (
        _current(spark, root)
        .groupBy("store", "dept")
        .agg(F.sum("weekly_sales").alias(TOTAL))
        .filter(F.col(TOTAL).isNotNull())
    )
    best_first = Window.partitionBy("store").orderBy(F.col(TOTAL).desc(), F.col("dept").asc())
    ranked = totals.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select("store", "dept", F.col(TOTAL).cast("double").alias(TOTAL), "rank")


TOP_DEPARTMENTS_PER_STORE_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}),
t AS (SELECT store, dept, SUM(weekly_sales) AS total FROM c GROUP BY 1, 2 HAVING SUM(weekly_sales) IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY store ORDER BY total DESC, dept) AS rank FROM t)
SELECT store, dept, CAST(total AS DOUBLE) AS total_weekly_sales, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 5
"""


def department_share_of_store(spark: SparkSession, root: str) -> DataFrame:
    """Each department's share of its store's total current sales."""
    totals = _current(spark, root).groupBy("store", "dept").agg(F.sum("weekly_sales").alias(TOTAL))
    with_store = totals.withColumn("store_total", F.sum(TOTAL).over(Window.partitionBy("store")))
    return with_store.select(
        "store",
        "dept",
        F.col(TOTAL).cast("double").alias(TOTAL),
        F.col("store_total").cast("double").alias("store_total"),
        safe_ratio(TOTAL, "store_total").alias("share"),
    )


DEPARTMENT_SHARE_OF_STORE_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}),
t AS (SELECT store, dept, SUM(weekly_sales) AS total FROM c GROUP BY 1, 2),
s AS (SELECT *, SUM(total) OVER (PARTITION BY store) AS store_total FROM t)
SELECT store, dept, CAST(total AS DOUBLE) AS total_weekly_sales, CAST(store_total AS DOUBLE) AS store_total,
       CASE WHEN store_total <> 0 THEN CAST(total AS DOUBLE) / CAST(store_total AS DOUBLE) END AS share
FROM s
"""


def store_sales_per_sqft(spark: SparkSession, root: str) -> DataFrame:
    """Each store's total current sales per square foot of its listed floor area."""
    totals = _store_totals(_current(spark, root))
    sizes = read_stores(spark, root).filter(F.col("size") > 0).select("store", "size").distinct()
    joined = totals.join(sizes, "store")
    return joined.select(
        "store",
        "size",
        F.col(TOTAL).cast("double").alias(TOTAL),
        safe_ratio(TOTAL, "size").alias("sales_per_sqft"),
    )


STORE_SALES_PER_SQFT_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}),
t AS (SELECT store, SUM(weekly_sales) AS total FROM c GROUP BY store),
z AS (SELECT DISTINCT store, size FROM store_master WHERE size > 0)
SELECT t.store, z.size, CAST(t.total AS DOUBLE) AS total_weekly_sales,
       CAST(t.total AS DOUBLE) / z.size AS sales_per_sqft
FROM t JOIN z ON t.store = z.store
"""


def holiday_uplift_by_dept(spark: SparkSession, root: str) -> DataFrame:
    """Per department, mean weekly sales in holiday weeks against other weeks."""
    cur = _current(spark, root).filter(F.col("weekly_sales").isNotNull())
    holiday = F.when(F.col("is_holiday"), F.col("weekly_sales"))
    regular = F.when(~F.col("is_holiday"), F.col("weekly_sales"))
    means = cur.groupBy("dept").agg(
        exact_mean(holiday).alias("holiday_avg"), exact_mean(regular).alias("regular_avg")
    )
    return means.withColumn("uplift", safe_ratio("holiday_avg", "regular_avg"))


HOLIDAY_UPLIFT_BY_DEPT_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}),
m AS (SELECT dept,
  CAST(SUM(weekly_sales) FILTER (WHERE is_holiday) AS DOUBLE) / COUNT(weekly_sales) FILTER (WHERE is_holiday) AS holiday_avg,
  CAST(SUM(weekly_sales) FILTER (WHERE NOT is_holiday) AS DOUBLE) / COUNT(weekly_sales) FILTER (WHERE NOT is_holiday) AS regular_avg
  FROM c WHERE weekly_sales IS NOT NULL GROUP BY dept)
SELECT dept, holiday_avg, regular_avg, CASE WHEN regular_avg <> 0 THEN holiday_avg / regular_avg END AS uplift FROM m
"""


# --- reshaped reports --------------------------------------------------------------


def sales_type_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The store type and month report with one row per type and a column per month."""
    totals = r.type_month_totals(read_sales(spark, root), read_stores(spark, root))
    months = list(range(1, 13))
    pivoted = totals.groupBy("type").pivot("month", months).agg(F.first(TOTAL))
    return pivoted.select(
        "type", *[F.col(str(m)).cast("double").alias(f"m{m:02d}") for m in months]
    )


_MONTH_COLUMNS = ", ".join(
    f"CAST(MAX(CASE WHEN month = {m} THEN total END) AS DOUBLE) AS m{m:02d}" for m in range(1, 13)
)

SALES_TYPE_MONTH_PIVOT_SQL = f"""
WITH stores AS ({TYPED_STORES_SQL}),
t AS (SELECT t.type, month(s.date) AS month, SUM(s.weekly_sales) AS total
      FROM weekly_dept_sales s JOIN stores t ON s.store = t.store GROUP BY 1, 2)
SELECT type, {_MONTH_COLUMNS} FROM t GROUP BY type
"""


def sales_rollup_type_store(spark: SparkSession, root: str) -> DataFrame:
    """Store totals within type, type subtotals and a grand total in one table."""
    per_store = read_sales(spark, root).groupBy("store").agg(F.sum("weekly_sales").alias(r.PARTIAL))
    listings = r.with_copies(read_stores(spark, root), ["store", "type"])
    joined = join_stores(per_store, listings, ["type", r.COPIES])
    _, total = r.weighted_total([])
    rolled = joined.rollup("type", "store").agg(total, F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select("type", "store", level.cast("int").alias("level"), F.col(TOTAL).cast("double").alias(TOTAL))


SALES_ROLLUP_TYPE_STORE_SQL = f"""
WITH stores AS ({TYPED_STORES_SQL})
SELECT t.type, s.store,
  CAST(CASE GROUPING(t.type, s.store) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales s JOIN stores t ON s.store = t.store
GROUP BY ROLLUP (t.type, s.store)
"""


# --- approximate and sampled ----------------------------------------------------------


def approx_distinct_depts_by_store(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct departments with sales in each store (HyperLogLog++)."""
    sales = read_sales(spark, root)
    return sales.groupBy("store").agg(F.approx_count_distinct("dept", rsd).cast("bigint").alias("approx_departments"))


def approx_median_sales_by_type(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median weekly department sales per store type."""
    joined = join_stores(read_sales(spark, root), read_stores(spark, root), ["type"])
    return joined.groupBy("type").agg(
        F.percentile_approx("weekly_sales", 0.5, accuracy).cast("double").alias("approx_median")
    )


def approx_heavy_departments(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Departments holding at least ``share`` of all sales rows, with their row counts.

    Counts are exact: a partial aggregate per task is as cheap as a sketch here,
    since the department numbers are a small fixed set.
    """
    counts = read_sales(spark, root).groupBy("dept").agg(F.count(F.lit(1)).alias("approx_rows"))
    all_rows = F.sum("approx_rows").over(Window.partitionBy())
    return (
        counts.withColumn("_n", all_rows)
        .filter(F.col("approx_rows") >= F.col("_n") * F.lit(share))
        .select("dept", "approx_rows")
    )


def sampled_sales_by_type(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240628
) -> DataFrame:
    """Total sales per store type estimated from a random sample of the sales rows.

    A hash of file name, row number and seed picks the rows, so the sample is the same
    however the files are split among tasks. Only the sample moves through the join.
    """
    chosen = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1_000_000))
    sample = typed_sales(read_table(spark, root, SALES).where(chosen < F.lit(round(fraction * 1_000_000))))
    totals = r.store_type_totals(sample, read_stores(spark, root))
    return totals.select("type", (F.col(TOTAL).cast("double") / F.lit(fraction)).alias("estimated_total"))


def approx_store_total_deciles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of the stores' total current sales."""
    totals = _store_totals(_current(spark, root)).filter(F.col(TOTAL).isNotNull())
    cuts = [d / 10 for d in range(1, 10)]
    q = totals.agg(F.percentile_approx(TOTAL, cuts, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("pos", "v")).select(
        (F.col("pos") + 1).cast("int").alias("decile"), F.col("v").cast("double").alias("approx_total")
    )


# --- data quality ------------------------------------------------------------------


def sales_orphan_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores with sales but no row in the store list, and the sales the store reports lose."""
    per_store = read_sales(spark, root).groupBy("store").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("weekly_sales").cast("double").alias(TOTAL)
    )
    listed = read_stores(spark, root).select("store").distinct()
    return per_store.join(listed, "store", "left_anti")


SALES_ORPHAN_STORES_SQL = """
SELECT store, COUNT(*) AS sales_rows, CAST(SUM(weekly_sales) AS DOUBLE) AS total_weekly_sales
FROM weekly_dept_sales WHERE store NOT IN (SELECT store FROM store_master WHERE store IS NOT NULL)
GROUP BY store
"""


def sales_without_features(spark: SparkSession, root: str) -> DataFrame:
    """Store-weeks with sales but no features row, which the CPI report drops."""
    per_week = read_sales(spark, root).groupBy("store", "date").agg(F.count(F.lit(1)).alias("sales_rows"))
    weeks = read_features(spark, root).select("store", "date").distinct()
    return per_week.join(weeks, ["store", "date"], "left_anti")


SALES_WITHOUT_FEATURES_SQL = """
SELECT s.store, s.date, COUNT(*) AS sales_rows FROM weekly_dept_sales s
WHERE NOT EXISTS (SELECT 1 FROM store_features f WHERE f.store = s.store AND f.date = s.date)
GROUP BY 1, 2
"""


def holiday_flag_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Store-weeks whose sales holiday flag disagrees with the features flag."""
    per_flag = read_sales(spark, root).groupBy("store", "date", "is_holiday").agg(
        F.count(F.lit(1)).alias("sales_rows")
    )
    flags = (
        read_features(spark, root)
        .select("store", "date", F.col("is_holiday").alias("features_is_holiday"))
        .distinct()
    )
    joined = per_flag.join(flags, ["store", "date"]).filter(
        ~F.col("is_holiday").eqNullSafe(F.col("features_is_holiday"))
    )
    return joined.select(
        "store", "date", F.col("is_holiday").alias("sales_is_holiday"), "features_is_holiday", "sales_rows"
    )


HOLIDAY_FLAG_MISMATCHES_SQL = """
WITH s AS (SELECT store, date, is_holiday, COUNT(*) AS sales_rows FROM weekly_dept_sales GROUP BY 1, 2, 3),
f AS (SELECT DISTINCT store, date, is_holiday FROM store_features)
SELECT s.store, s.date, s.is_holiday AS sales_is_holiday, f.is_holiday AS features_is_holiday, s.sales_rows
FROM s JOIN f ON s.store = f.store AND s.date = f.date WHERE s.is_holiday IS DISTINCT FROM f.is_holiday
"""


def feature_week_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weeks missing from each store's feature series between its first and last week."""
    weeks = read_features(spark, root).select("store", "date").distinct()
    spans = weeks.groupBy("store").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    expected = spans.select(
        "store", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("date")
    )
    return expected.join(weeks, ["store", "date"], "left_anti")


FEATURE_WEEK_GAPS_SQL = """
WITH s AS (SELECT store, MIN(date) AS first, MAX(date) AS last FROM store_features GROUP BY store),
e AS (SELECT store, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS date FROM s)
SELECT store, date FROM e
WHERE NOT EXISTS (SELECT 1 FROM store_features f WHERE f.store = e.store AND f.date = e.date)
"""


def store_master_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stores listed more than once, and whether their listings disagree."""
    stores = read_stores(spark, root)
    grouped = stores.groupBy("store").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(F.struct("type", "size")).alias("_versions"),
    )
    return grouped.filter(F.col("listings") >= 2).select(
        "store", "listings", (F.col("_versions") > 1).alias("conflicting")
    )


STORE_MASTER_CONFLICTS_SQL = f"""
WITH t AS ({TYPED_STORES_SQL})
SELECT store, COUNT(*) AS listings,
  COUNT(DISTINCT coalesce('v' || type, '-') || '|' || coalesce(CAST(size AS VARCHAR), '-')) > 1 AS conflicting
FROM t GROUP BY store HAVING COUNT(*) >= 2
"""


def late_arrivals_by_week(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """Per sales week, the rows that arrived ``days`` or more after the week's date."""
    late = received_on_or_after_day("received_at", "date", days)
    per_week = read_sales(spark, root).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows")
    )
    return per_week.withColumn("late_share", F.col("late_rows") / F.col("rows"))


LATE_ARRIVALS_BY_WEEK_SQL = """
SELECT date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE epoch(received_at) >= epoch(CAST(date AS TIMESTAMP)) + 14 * 86400) AS late_rows,
  CAST(COUNT(*) FILTER (WHERE epoch(received_at) >= epoch(CAST(date AS TIMESTAMP)) + 14 * 86400) AS DOUBLE) / COUNT(*) AS late_share
FROM weekly_dept_sales GROUP BY date
"""


def negative_sales_by_dept(spark: SparkSession, root: str) -> DataFrame:
    """Per department, the number and sum of negative weekly sales (net returns)."""
    negative = read_sales(spark, root).filter(F.col("weekly_sales") < 0)
    return negative.groupBy("dept").agg(
        F.count(F.lit(1)).alias("negative_rows"), F.sum("weekly_sales").cast("double").alias("negative_total")
    )


NEGATIVE_SALES_BY_DEPT_SQL = """
SELECT dept, COUNT(*) AS negative_rows, CAST(SUM(weekly_sales) AS DOUBLE) AS negative_total
FROM weekly_dept_sales WHERE weekly_sales < 0 GROUP BY dept
"""


def store_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Each selling store's first and last week, weeks with sales and number of departments.

    One scan and one aggregate: Spark expands each row once per distinct count
    and removes repeated (store, date) and (store, dept) pairs map-side, so only
    distinct pairs are shuffled.
    """
    return (
        read_sales(spark, root)
        .groupBy("store")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("weeks"),
            F.count_distinct("dept").alias("departments"),
        )
    )


STORE_ACTIVITY_SPAN_SQL = """
SELECT store, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS weeks,
       COUNT(DISTINCT dept) AS departments
FROM weekly_dept_sales GROUP BY store
"""


def features_forward_fill_cpi(spark: SparkSession, root: str) -> DataFrame:
    """Every store-week's CPI, carrying the last published value forward where missing."""
    weeks = read_features(spark, root).select("store", "date", "cpi").dropDuplicates(["store", "date"])
    filled = last_known_value(weeks, ["store"], "date", "cpi", "_filled")
    return filled.select(
        "store",
        "date",
        F.col("_filled").alias("cpi"),
        (F.col("cpi").isNull() & F.col("_filled").isNotNull()).alias("cpi_filled"),
    )


FEATURES_FORWARD_FILL_CPI_SQL = f"""
WITH f AS (SELECT DISTINCT store, date, cpi FROM ({TYPED_FEATURES_SQL})),
g AS (SELECT *, last_value(cpi IGNORE NULLS) OVER (PARTITION BY store ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled FROM f)
SELECT store, date, filled AS cpi, (cpi IS NULL AND filled IS NOT NULL) AS cpi_filled FROM g
"""


def sales_anomaly_flags(spark: SparkSession, root: str, min_weeks: int = 8, limit: float = 3.0) -> DataFrame:
    """Current weekly sales more than ``limit`` standard deviations from their series mean.

    The series statistics are window aggregates over each store-department
    series of current values, one row per week.
    """
    cur = _current(spark, root).filter(F.col("weekly_sales").isNotNull())
    series = Window.partitionBy("store", "dept")
    x = F.col("weekly_sales").cast("double")
    stats = cur.select(
        "store",
        "dept",
        "date",
        x.alias("weekly_sales"),
        F.count(F.lit(1)).over(series).alias("_n"),
        (F.sum("weekly_sales").over(series).cast("double") / F.count(F.lit(1)).over(series)).alias("_mean"),
        F.stddev_pop(x).over(series).alias("_sd"),
    )
    scored = stats.filter((F.col("_n") >= min_weeks) & (F.col("_sd") > 0)).withColumn(
        "zscore", (F.col("weekly_sales") - F.col("_mean")) / F.col("_sd")
    )
    return scored.filter(F.abs("zscore") > limit).select("store", "dept", "date", "weekly_sales", "zscore")


SALES_ANOMALY_FLAGS_SQL = f"""
WITH c AS (SELECT * FROM ({LATEST_SALES_SQL}) WHERE weekly_sales IS NOT NULL),
s AS (SELECT store, dept, date, CAST(weekly_sales AS DOUBLE) AS x,
        COUNT(*) OVER (PARTITION BY store, dept) AS n,
        CAST(SUM(weekly_sales) OVER (PARTITION BY store, dept) AS DOUBLE) / COUNT(*) OVER (PARTITION BY store, dept) AS mean,
        stddev_pop(CAST(weekly_sales AS DOUBLE)) OVER (PARTITION BY store, dept) AS sd FROM c),
z AS (SELECT store, dept, date, x AS weekly_sales, (x - mean) / sd AS zscore FROM s WHERE n >= 8 AND sd > 0)
SELECT * FROM z WHERE abs(zscore) > 3
"""


def markdown_week_sales_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Average store-week sales in weeks with and without any markdown, per store type."""
    weekly = (
        _current(spark, root)
        .groupBy("store", "date")
        .agg(F.sum("weekly_sales").alias("week_total"))
        .filter(F.col("week_total").isNotNull())
    )
    any_markdown = F.greatest(*[F.col(c).isNotNull() for c in MARKDOWN_COLUMNS])
    promo = read_features(spark, root).groupBy("store", "date").agg(F.bool_or(any_markdown).alias("has_markdown"))
    pairs = read_stores(spark, root).select("store", "type").distinct()
    joined = weekly.join(promo, ["store", "date"]).join(pairs, "store")
    return joined.groupBy("type", "has_markdown").agg(
        F.count(F.lit(1)).alias("store_weeks"), exact_mean("week_total").alias("avg_week_sales")
    )


MARKDOWN_WEEK_SALES_BY_TYPE_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}),
w AS (SELECT store, date, SUM(weekly_sales) AS week_total FROM c GROUP BY 1, 2 HAVING SUM(weekly_sales) IS NOT NULL),
f AS (SELECT store, date, bool_or(markdown1 IS NOT NULL OR markdown2 IS NOT NULL OR markdown3 IS NOT NULL
        OR markdown4 IS NOT NULL OR markdown5 IS NOT NULL) AS has_markdown
      FROM ({TYPED_FEATURES_SQL}) GROUP BY 1, 2),
p AS (SELECT DISTINCT store, type FROM ({TYPED_STORES_SQL}))
SELECT p.type, f.has_markdown, COUNT(*) AS store_weeks, CAST(SUM(w.week_total) AS DOUBLE) / COUNT(*) AS avg_week_sales
FROM w JOIN f ON w.store = f.store AND w.date = f.date JOIN p ON w.store = p.store
GROUP BY 1, 2
"""


def current_sales_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Chain-wide weekly totals over current values only, with the number of current rows."""
    per_date = _current(spark, root).groupBy("date").agg(
        F.sum("weekly_sales").cast("double").alias(TOTAL), F.count(F.lit(1)).alias("rows_used")
    )
    return per_date.select(
        date_year("date").alias("year"), date_month("date").alias("month"), "date", TOTAL, "rows_used"
    ).orderBy("date")


CURRENT_SALES_BY_DATE_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, date,
       CAST(SUM(weekly_sales) AS DOUBLE) AS total_weekly_sales, COUNT(*) AS rows_used
FROM ({LATEST_SALES_SQL}) GROUP BY date ORDER BY date
"""
