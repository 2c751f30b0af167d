"""Weekly sales forecasts per store and department for the weeks after the last sale.

Method (level x seasonal index, with a holiday correction):

* seasonal index: for each department and week of the year, the median over all
  stores and years of a week's sales divided by its series' median; pooling over
  stores keeps the index stable where a single series is noisy;
* level: the median of the series' own latest weeks (up to ``recent_weeks``), each
  divided by its seasonal index, so a series that stopped selling is forecast too
  and single extreme weeks don't count;
* holiday: when a target week's holiday flag (from the store features)
  disagrees with how that week of the year was usually flagged in history, the
  department's holiday uplift (mean holiday week over mean other week) is
  applied or removed;
* forecast = level x index of the target week x holiday correction; series or
  weeks without an index use 1.

Target weeks are the store's feature weeks after its last sale, or given ones: a back-test
asks for withheld weeks and sets the forecasts beside the actual amounts. Everything is
joins and aggregations on store, department and week keys; the index has at
most 99 x 53 rows, and no series is gathered into one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.arithmetic import exact_mean, safe_ratio
from shelfstat.functions.calendar import days_since_epoch
from shelfstat.operators.versions import current_sales
from shelfstat.workspace import stored


def forecast_sales(
    current: DataFrame,
    features: DataFrame,
    cutoff=None,
    recent_weeks: int = 26,
    targets: DataFrame | None = None,
) -> DataFrame:
    """``store, dept, date, is_holiday, forecast`` for every target week of every series.

    ``cutoff`` (a date) limits the history to weeks up to it, for back-testing;
    by default all current sales are history. ``targets`` (``store``, ``dept``, ``date``) names the
    weeks to forecast; a series without history gets none of its own, and a week without
    features counts as the kind of week it usually is.
    """
    hist = current.filter(F.col("weekly_sales").isNotNull())
    if cutoff is not None:
        hist = hist.filter(F.col("date") <= F.lit(cutoff))
    hist = hist.select(
        "store", "dept", "date", "is_holiday",
        F.weekofyear("date").alias("week"), F.col("weekly_sales").cast("double").alias("y"),
    )

    # A series has at most one row per week; an index pools all stores, so its median is a sketch.
    usual = hist.groupBy("store", "dept").agg(F.median("y").alias("usual"))
    index = (
        hist.join(usual.filter(F.col("usual") > 0), ["store", "dept"])
        .withColumn("ratio", F.col("y") / F.col("usual"))
        .groupBy("dept", "week")
        .agg(
            F.percentile_approx("ratio", 0.5).alias("season"),
            F.avg(F.col("is_holiday").cast("double")).alias("holiday_share"),
        )
    )
    season = F.coalesce(F.when(F.col("season") > 0, F.col("season")), F.lit(1.0))

    last = hist.groupBy("store").agg(F.max("date").alias("last_date"))
    newest = F.row_number().over(Window.partitionBy("store", "dept").orderBy(F.desc("date")))
    level = (
        hist.withColumn("age", newest)
        .filter(F.col("age") <= recent_weeks)
        .join(index, ["dept", "week"], "left")
        .groupBy("store", "dept")
        .agg(F.median(F.col("y") / season).alias("level"))
    )

    holiday = F.when(F.col("is_holiday"), F.col("y"))
    regular = F.when(~F.col("is_holiday"), F.col("y"))
    uplift = hist.groupBy("dept").agg(safe_ratio(exact_mean(holiday), exact_mean(regular)).alias("uplift"))

    flags = features.select("store", "date", "is_holiday").dropDuplicates(["store", "date"])
    if targets is None:
        weeks = level.join(flags.join(last, "store").filter(F.col("date") > F.col("last_date")), "store")
    else:
        weeks = level.join(targets.select("store", "dept", "date"), ["store", "dept"]).join(flags, ["store", "date"], "left")
    grid = (
        weeks.withColumn("week", F.weekofyear("date"))
        .join(index, ["dept", "week"], "left")
        .join(uplift, "dept", "left")
    )
    u = F.coalesce(F.when(F.col("uplift") > 0, F.col("uplift")), F.lit(1.0))
    usual_holiday = F.coalesce(F.col("holiday_share"), F.lit(0.0)) >= 0.5
    correction = (
        F.when(F.col("is_holiday") & ~usual_holiday, u)
        .when(~F.col("is_holiday") & usual_holiday, 1.0 / u)
        .otherwise(F.lit(1.0))
    )
    forecast = F.col("level") * season * correction
    return grid.select("store", "dept", "date", "is_holiday", forecast.alias("forecast"))


def backtest(sales: DataFrame, features: DataFrame, days: int = 91) -> DataFrame:
    """Withhold the newest weeks, forecast them from the rest and set both side by side.

    ``sales`` are delivered rows. Withheld are those dated less than ``days`` days before the latest
    date; the model sees neither them nor their later restatements. One row per withheld current
    sale: ``store, dept, date, weekly_sales``, its ``forecast`` (NULL without an earlier amount) and
    ``last_year``, the amount of the same series 364 days earlier. An empty table gives no rows.
    """
    newest = sales.agg(F.max("date")).first()[0] or date(1970, 1, 1)
    border = newest - timedelta(days)
    current = stored(current_sales(sales), "current-sales")
    year_earlier = Window.partitionBy("store", "dept").orderBy(days_since_epoch("date")).rangeBetween(-364, -364)
    compared = current.withColumn("last_year", F.max("weekly_sales").over(year_earlier))
    withheld = compared.filter(F.col("date") > F.lit(border))
    forecasts = forecast_sales(current, features, border, targets=withheld)
    amount = lambda name: F.col(name).cast("double").alias(name)
    return withheld.join(forecasts.select("store", "dept", "date", "forecast"), ["store", "dept", "date"], "left").select(
        "store", "dept", "date", amount("weekly_sales"), "forecast", amount("last_year")
    )
