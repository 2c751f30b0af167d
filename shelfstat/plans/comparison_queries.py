"""Comparisons over time: revisions of published totals, growth, drivers, markdowns and level shifts.

All work on current sales (the latest delivery of each store, department and week). Windows
run over series that the calendar bounds: one row per week or per week of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.functions.arithmetic import safe_ratio
from shelfstat.functions.calendar import days_since_epoch
from shelfstat.models.observations import store_week_totals
from shelfstat.operators.ranking import rank_within_groups
from shelfstat.operators.relational import TOTAL
from shelfstat.operators.versions import current_sales
from shelfstat.plans.typed_sql import LATEST_SALES_SQL, TYPED_FEATURES_SQL
from shelfstat.sources.readers import MARKDOWN_COLUMNS, read_features, read_sales

# Days between a week and the same week a year earlier.
YEAR = 364
DRIVERS = ["temperature", "fuel_price", "cpi", "unemployment"]


def _store_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Exact current totals per store and date; store-weeks with only NULL amounts have none."""
    return store_week_totals(current_sales(read_sales(spark, root))).withColumnRenamed("y", "total")


def _year_earlier(value: Column | str, *series: str) -> Column:
    """The value of the same series exactly a year earlier; NULL if that week is missing."""
    same_week = Window.partitionBy(*series).orderBy(days_since_epoch("date")).rangeBetween(-YEAR, -YEAR)
    return F.max(value).over(same_week)


# --- revisions --------------------------------------------------------------------


def weekly_total_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each week's chain-wide total developed with the age, in weeks, of what had arrived.

    Every arrival changes the known total by its amount minus the one it replaces. These changes
    are added up by age, and running sums over the ages give what was known then. Only the last
    arrival of an age counts, so a series has at most one row per week of arrival.
    """
    week = 7 * 86400
    seconds = F.unix_seconds("received_at") - days_since_epoch("date").cast("long") * 86400
    age = F.greatest(F.lit(1), F.floor(seconds / week) + 1).cast("int")
    arrived = (
        read_sales(spark, root)
        .groupBy("store", "dept", "date", age.alias("weeks_after"))
        .agg(F.max_by("weekly_sales", "received_at").alias("amount"))
    )
    series = Window.partitionBy("store", "dept", "date").orderBy("weeks_after")
    replaced = F.lag("amount").over(series)
    present = lambda amount: amount.isNotNull().cast("int")
    value = lambda amount: F.coalesce(amount, F.lit(0))
    changes = arrived.select(
        "date",
        "weeks_after",
        (value(F.col("amount")) - value(replaced)).alias("change"),
        (present(F.col("amount")) - present(replaced)).alias("amounts"),
        F.lag("weeks_after").over(series).isNull().cast("int").alias("rows"),
    )
    by_age = changes.groupBy("date", "weeks_after").agg(*[F.sum(c).alias(c) for c in ("change", "amounts", "rows")])
    so_far = Window.partitionBy("date").orderBy("weeks_after").rowsBetween(Window.unboundedPreceding, 0)
    known = by_age.select(
        "date",
        "weeks_after",
        F.when(F.sum("amounts").over(so_far) > 0, F.sum("change").over(so_far)).cast("double").alias("known_total"),
        F.sum("rows").over(so_far).alias("known_rows"),
    )
    final = F.max_by("known_total", "weeks_after").over(Window.partitionBy("date"))
    return known.withColumn("final_share", safe_ratio("known_total", final))


WEEKLY_TOTAL_REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT store, dept, date, received_at, weekly_sales,
    greatest(1, CAST(floor((epoch(received_at) - epoch(CAST(date AS TIMESTAMP))) / 604800) AS INTEGER) + 1) AS age
    FROM weekly_dept_sales),
ages AS (SELECT DISTINCT date, age FROM d),
known AS (SELECT ages.date, ages.age, d.weekly_sales, row_number() OVER (
    PARTITION BY ages.date, ages.age, d.store, d.dept ORDER BY d.received_at DESC) AS newest
    FROM ages JOIN d ON d.date = ages.date AND d.age <= ages.age),
t AS (SELECT date, age, CAST(SUM(weekly_sales) AS DOUBLE) AS total, COUNT(*) AS n
      FROM known WHERE newest = 1 GROUP BY date, age),
f AS (SELECT *, last_value(total) OVER (PARTITION BY date ORDER BY age
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final FROM t)
SELECT date, age AS weeks_after, total AS known_total, n AS known_rows,
       CASE WHEN final <> 0 THEN total / final END AS final_share FROM f
"""


# --- growth -----------------------------------------------------------------------


def like_for_like_growth(spark: SparkSession, root: str) -> DataFrame:
    """Chain-wide growth over a year, from only the stores that sold in both weeks."""
    totals = _store_weeks(spark, root)
    both = totals.withColumn("prior", _year_earlier("total", "store")).where(F.col("prior").isNotNull())
    sums = both.groupBy("date").agg(
        F.count("*").alias("comparable_stores"), F.sum("total").alias(TOTAL), F.sum("prior").alias("prior_total")
    )
    return sums.select(
        "date",
        "comparable_stores",
        *[F.col(c).cast("double").alias(c) for c in (TOTAL, "prior_total")],
        (safe_ratio(TOTAL, "prior_total") - 1).alias("growth"),
    )


_STORE_WEEKS_SQL = f"""
SELECT store, date, SUM(weekly_sales) AS total FROM ({LATEST_SALES_SQL}) GROUP BY store, date
HAVING SUM(weekly_sales) IS NOT NULL
"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH t AS ({_STORE_WEEKS_SQL})
SELECT t.date, COUNT(*) AS comparable_stores, CAST(SUM(t.total) AS DOUBLE) AS total_weekly_sales,
       CAST(SUM(p.total) AS DOUBLE) AS prior_total,
       CASE WHEN SUM(p.total) <> 0 THEN CAST(SUM(t.total) AS DOUBLE) / CAST(SUM(p.total) AS DOUBLE) - 1 END AS growth
FROM t JOIN t p ON p.store = t.store AND p.date + 364 = t.date GROUP BY t.date
"""


# --- drivers and markdowns ------------------------------------------------------------


def _feature_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Typed features with each store-week once; repeated rows are copies."""
    return read_features(spark, root).dropDuplicates(["store", "date"])


def store_driver_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each store's weekly total with temperature, fuel price, CPI and unemployment.

    A driver uses the weeks in which it has a value, whatever the others have. The correlation
    is NULL if the totals or the driver have fewer than two distinct values in those weeks.
    """
    totals = _store_weeks(spark, root)
    weeks = totals.join(_feature_weeks(spark, root).select("store", "date", *DRIVERS), ["store", "date"])

    def measured(driver: str) -> Column:
        value = F.col(driver).cast("double")
        total = F.when(value.isNotNull(), F.col("total"))
        varied = (F.min(value) < F.max(value)) & (F.min(total) < F.max(total))
        # Unlike corr, this doesn't fail where a store's totals or drivers never vary.
        amount = total.cast("double")
        ratio = F.try_divide(F.covar_pop(amount, value), F.stddev_pop(amount) * F.stddev_pop(value))
        found = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
        return F.struct(
            F.lit(driver).alias("driver"), F.count(value).alias("weeks"), F.when(varied, found).alias("correlation")
        )

    return weeks.groupBy("store").agg(F.array(*map(measured, DRIVERS)).alias("found")).select("store", F.inline("found"))


STORE_DRIVER_CORRELATIONS_SQL = f"""
WITH t AS ({_STORE_WEEKS_SQL}), f AS (SELECT DISTINCT ON (store, date) * FROM ({TYPED_FEATURES_SQL})),
w AS (SELECT t.store, t.total, f.temperature, f.fuel_price, f.cpi, f.unemployment
      FROM t JOIN f ON f.store = t.store AND f.date = t.date),
d AS ({" UNION ALL ".join(f"SELECT store, total, '{d}' AS driver, CAST({d} AS DOUBLE) AS value FROM w" for d in DRIVERS)})
SELECT store, driver, COUNT(value) AS weeks,
       CASE WHEN COUNT(DISTINCT value) > 1 AND COUNT(DISTINCT total) FILTER (WHERE value IS NOT NULL) > 1
            THEN corr(CAST(total AS DOUBLE), value) END AS correlation
FROM d GROUP BY store, driver
"""


def markdown_effect_by_dept(spark: SparkSession, root: str) -> DataFrame:
    """Growth over a year of each department in weeks with a markdown, and in weeks without it.

    Compared are sales whose store had features in both weeks and no such markdown a year earlier.
    """
    numbers = range(1, len(MARKDOWN_COLUMNS) + 1)
    marked = F.array(*[F.col(c).isNotNull() for c in MARKDOWN_COLUMNS])
    features = _feature_weeks(spark, root).select("store", "date", marked.alias("now"))
    features = features.withColumn("then", _year_earlier("now", "store")).where(F.col("then").isNotNull())
    sales = current_sales(read_sales(spark, root)).where(F.col("weekly_sales").isNotNull())
    sales = sales.select(
        "store", "dept", "date", "weekly_sales", _year_earlier("weekly_sales", "store", "dept").alias("prior")
    )
    compared = sales.where(F.col("prior").isNotNull()).join(features, ["store", "date"])

    def growth(chosen: Column) -> Column:
        now, prior = (F.sum(F.when(chosen, F.col(c))) for c in ("weekly_sales", "prior"))
        return safe_ratio(now, prior) - 1

    def measured(number: int) -> Column:
        fresh, now = ~F.col("then")[number - 1], F.col("now")[number - 1]
        return F.struct(
            F.lit(number).alias("markdown"),
            F.count(F.when(fresh & now, 1)).alias("weeks_with"),
            F.count(F.when(fresh & ~now, 1)).alias("weeks_without"),
            growth(fresh & now).alias("growth_with"),
            growth(fresh & ~now).alias("growth_without"),
        )

    found = compared.groupBy("dept").agg(F.array(*map(measured, numbers)).alias("found"))
    return found.select("dept", F.inline("found")).withColumn("effect", F.col("growth_with") - F.col("growth_without"))


MARKDOWN_EFFECT_BY_DEPT_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}), f AS (SELECT DISTINCT ON (store, date) * FROM ({TYPED_FEATURES_SQL})),
s AS ({" UNION ALL ".join(
    f'''SELECT c.dept, {i} AS markdown, c.weekly_sales AS now, p.weekly_sales AS prior, g.markdown{i} IS NULL AS fresh,
        f.markdown{i} IS NOT NULL AS marked
    FROM c JOIN c p ON p.store = c.store AND p.dept = c.dept AND p.date + 364 = c.date
    JOIN f ON f.store = c.store AND f.date = c.date JOIN f g ON g.store = c.store AND g.date + 364 = c.date
    WHERE c.weekly_sales IS NOT NULL AND p.weekly_sales IS NOT NULL''' for i in range(1, 6))}),
g AS (SELECT dept, markdown, COUNT(*) FILTER (WHERE fresh AND marked) AS weeks_with,
        COUNT(*) FILTER (WHERE fresh AND NOT marked) AS weeks_without,
        CAST(SUM(now) FILTER (WHERE fresh AND marked) AS DOUBLE)
          / NULLIF(CAST(SUM(prior) FILTER (WHERE fresh AND marked) AS DOUBLE), 0) - 1 AS growth_with,
        CAST(SUM(now) FILTER (WHERE fresh AND NOT marked) AS DOUBLE)
          / NULLIF(CAST(SUM(prior) FILTER (WHERE fresh AND NOT marked) AS DOUBLE), 0) - 1 AS growth_without
      FROM s GROUP BY dept, markdown)
SELECT *, growth_with - growth_without AS effect FROM g
"""


# --- level shifts -----------------------------------------------------------------------


def _medians(totals: DataFrame) -> DataFrame:
    """The exact median of all stores' totals per date, from distributed ranks."""
    ranked = rank_within_groups(totals, ["date"], "total", "place")
    sizes = ranked.groupBy("date").agg(F.count("*").alias("n"))
    # Ranks count from the greatest total; equal totals share the first of their places.
    at = lambda place: F.min(F.when(F.col("place") <= place, F.col("total")))
    middle = at(F.floor((F.col("n") + 1) / 2)) + at(F.floor(F.col("n") / 2) + 1)
    return ranked.join(sizes, "date").groupBy("date").agg((middle.cast("double") / 2).alias("median"))


def store_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The week that best splits each store's sales, relative to the median store, into two levels.

    With deviations from a store's mean level, the running sum at a split tells how much of the
    squared deviations two means explain, so every split is judged in one pass over the weeks.
    """
    totals = _store_weeks(spark, root)
    medians = _medians(totals).where("median > 0")
    levels = totals.join(medians, "date").select("store", "date", (F.col("total").cast("double") / F.col("median")).alias("level"))
    store = Window.partitionBy("store")
    before = store.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    apart = levels.withColumns(
        {"mean": F.avg("level").over(store), "n": F.count("*").over(store), "varied": F.min("level").over(store) < F.max("level").over(store)}
    ).where("varied").withColumn("apart", F.col("level") - F.col("mean"))
    splits = apart.select(
        "store",
        "date",
        "mean",
        "n",
        F.count("*").over(before).alias("earlier"),
        F.sum("apart").over(before).alias("moved"),
        F.sum(F.col("apart") * F.col("apart")).over(store).alias("squares"),
    ).where("earlier > 0")
    later = F.col("n") - F.col("earlier")
    splits = splits.withColumn("explained", F.col("moved") * F.col("moved") * F.col("n") / (F.col("earlier") * later * F.col("squares")))
    # Splits that differ by rounding alone are equal, and the earliest of them counts.
    best = splits.withColumn("most", F.max("explained").over(store)).where(F.col("explained") >= F.col("most") * (1 - 1e-12))
    return best.groupBy("store").agg(
        F.min("date").alias("shift_date"),
        F.min_by(F.col("mean") + F.col("moved") / F.col("earlier"), "date").alias("level_before"),
        F.min_by(F.col("mean") - F.col("moved") / later, "date").alias("level_after"),
        F.min_by("explained", "date").alias("explained"),
    )


STORE_LEVEL_SHIFTS_SQL = f"""
WITH t AS ({_STORE_WEEKS_SQL}),
m AS (SELECT date, median(CAST(total AS DOUBLE)) AS median FROM t GROUP BY date HAVING median(CAST(total AS DOUBLE)) > 0),
l AS (SELECT t.store, t.date, CAST(t.total AS DOUBLE) / m.median AS level FROM t JOIN m ON m.date = t.date),
s AS (SELECT a.store, a.date AS shift_date, AVG(b.level) FILTER (WHERE b.date < a.date) AS level_before,
        AVG(b.level) FILTER (WHERE b.date >= a.date) AS level_after,
        VAR_POP(b.level) FILTER (WHERE b.date < a.date) * COUNT(*) FILTER (WHERE b.date < a.date)
          + VAR_POP(b.level) FILTER (WHERE b.date >= a.date) * COUNT(*) FILTER (WHERE b.date >= a.date) AS rest,
        VAR_POP(b.level) * COUNT(*) AS squares
      FROM l a JOIN l b ON b.store = a.store GROUP BY a.store, a.date
      HAVING COUNT(*) FILTER (WHERE b.date < a.date) > 0 AND MIN(b.level) < MAX(b.level)),
r AS (SELECT *, MIN(rest) OVER (PARTITION BY store) AS least FROM s)
SELECT store, shift_date, level_before, level_after, 1 - rest / squares AS explained FROM r
WHERE rest <= least + 1e-12 * squares QUALIFY row_number() OVER (PARTITION BY store ORDER BY shift_date) = 1
"""
