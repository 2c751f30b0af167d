"""Keep published sales reports up to date by computing only the weeks that new deliveries touch.

Sums per week are kept beside the reports: one row per store, week and holiday flag, and one per
department and week, each with the number of delivered rows behind it. A refresh counts the rows of
every week, reading no more than the dates, and sums up again only the weeks whose count has changed.
The reports are then built from the stored sums.

Nothing is added to earlier sums, so a refresh that stopped midway is simply repeated: weeks that it
did not finish still differ in their count, and the reports are published until the number of rows
behind them is recorded.
"""

from __future__ import annotations

from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.operators.relational import TOTAL
from shelfstat.plans.csv_reports import REPORT_KEYS, published_values
from shelfstat.plans.publishing import JOBS_BY_NAME, Sources, publish_with_thresholds
from shelfstat.plans.typed_sql import TYPED_FEATURES_SQL, TYPED_STORES_SQL
from shelfstat.sources.readers import read_features, read_sales, read_stores
from shelfstat.streaming.merge import read_partitioned
from shelfstat.workspace import new_work_dir, stored

REFRESHED_REPORTS = [
    "store_holiday_job",
    "temperature_year_job",
    "store_size_job",
    "type_month_job",
    "store_type_job",
    "weekly_date_job",
    "cpi_job",
    "department_job",
]
SUMS = "store long, is_holiday boolean, dept int, by_dept boolean, weekly_sales decimal(28,2), rows long, date date"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    found = read_partitioned(spark, path, empty.schema)
    return empty if found is None else found


def weekly_sums(sales: DataFrame) -> DataFrame:
    """Sums per week by store and holiday flag, and by department, from one pass over the sales."""
    sets = sales.groupingSets([["date", "store", "is_holiday"], ["date", "dept"]], "date", "store", "is_holiday", "dept")
    by_dept = (F.grouping("dept") == 0).alias("by_dept")
    summed = sets.agg(F.sum("weekly_sales").alias("weekly_sales"), F.count("*").alias("rows"), by_dept)
    return summed.select("store", "is_holiday", "dept", "by_dept", "weekly_sales", "rows", "date")


def changed_weeks(sales: DataFrame, sums: DataFrame) -> list:
    """The dates whose stored sums rest on another number of rows than there are; at most one per week."""
    known = sums.where("NOT by_dept").groupBy("date").agg(F.sum("rows").alias("known"))
    now = sales.groupBy("date").agg(F.count("*").alias("now"))
    differ = now.join(known, "date", "left").where(~F.col("now").eqNullSafe(F.col("known")))
    return sorted(row["date"] for row in differ.select("date").collect())


def refresh_reports(spark: SparkSession, sources: Sources, out_root: str) -> list:
    """Bring all outputs of the eight sales reports under ``out_root`` up to date; return the weeks summed up.

    ``sources.sales`` are all deliveries so far: rows are only ever added. If none is new, nothing is
    written. The first refresh publishes everything.
    """
    out = out_root.rstrip("/")
    weeks = changed_weeks(sources.sales, _table(spark, f"{out}/weekly_sums", SUMS))
    if weeks:
        fresh = weekly_sums(sources.sales.where(F.col("date").isin(weeks)))
        fresh.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(f"{out}/weekly_sums")
    sums = _table(spark, f"{out}/weekly_sums", SUMS)
    behind = sums.where("NOT by_dept").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    published = _table(spark, f"{out}/published_rows", "rows long")
    if weeks or behind.exceptAll(published).count():
        # Partition folders are updated singly only if the last publication was finished.
        finished = not published.isEmpty()
        spark.createDataFrame([], "rows long").coalesce(1).write.mode("overwrite").parquet(f"{out}/published_rows")
        of_stores, of_depts = (
            Sources(sums.where(chosen), sources.stores, sources.features) for chosen in ("NOT by_dept", "by_dept")
        )
        for name in REFRESHED_REPORTS:
            job = JOBS_BY_NAME[name]
            publish_with_thresholds(spark, job, of_depts if job.by_department else of_stores, out, finished)
        behind.write.mode("overwrite").parquet(f"{out}/published_rows")
    return weeks


def _totals(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    return published_values(spark, out_root, REFRESHED_REPORTS).select("report", *REPORT_KEYS, F.col("value").alias(name))


def refresh_sales_reports(
    spark: SparkSession, root: str, out_root: str | None = None, cutoff: datetime | None = None
) -> DataFrame:
    """Publish the sales reports as of ``cutoff``, refresh them with all later arrivals and show what changed.

    One row per row of each report: its keys, ``total_weekly_sales`` and ``previous_total``, the value as
    of the cutoff, NULL if the row is new. By default the cutoff is the start, in UTC, of the latest
    sales date.
    """
    out_root = out_root or new_work_dir(spark, "refreshed-reports")
    sales = read_sales(spark, root)
    sources = Sources(sales, read_stores(spark, root), read_features(spark, root))
    if cutoff is None:
        latest = sales.agg(F.max("date")).first()[0] or datetime(1970, 1, 1)
        cutoff = datetime.combine(latest, time(), timezone.utc)
    early = Sources(sales.where(F.col("received_at") < F.lit(cutoff)), sources.stores, sources.features)
    refresh_reports(spark, early, out_root)
    # Kept apart, because the refresh replaces the published files.
    previous = stored(_totals(spark, out_root, "previous_total"), "previous-reports")
    refresh_reports(spark, sources, out_root)
    both = _totals(spark, out_root, TOTAL).unionByName(previous, allowMissingColumns=True)
    return both.groupBy("report", *REPORT_KEYS).agg(*[F.max(c).alias(c) for c in (TOTAL, "previous_total")])


def _report_sql(name: str, keys: dict[str, str], source: str) -> str:
    columns = ", ".join(f"{keys.get(key, 'NULL')} AS {key}" for key in REPORT_KEYS)
    return (
        f"SELECT '{name}' AS report, {columns}, CAST(SUM(s.weekly_sales) AS DOUBLE) AS total_weekly_sales, "
        "CAST(SUM(s.weekly_sales) FILTER (WHERE s.early) AS DOUBLE) AS previous_total "
        f"FROM {source} GROUP BY {', '.join(keys.values())}"
    )


_SALES_YEAR = "CAST(year(s.date) AS INTEGER)"
_SALES_MONTH = "CAST(month(s.date) AS INTEGER)"
_LISTED = "s JOIN m ON m.store = s.store"
REFRESH_SALES_REPORTS_SQL = f"""
WITH m AS ({TYPED_STORES_SQL}), f AS ({TYPED_FEATURES_SQL}),
s AS (SELECT *, epoch(received_at) < epoch(CAST((SELECT MAX(date) FROM weekly_dept_sales) AS TIMESTAMP)) AS early
      FROM weekly_dept_sales)
""" + " UNION ALL ".join(
    [
        _report_sql("store_holiday_job", {"store": "s.store", "is_holiday": "s.is_holiday"}, "s"),
        _report_sql(
            "temperature_year_job", {"temperature": "f.temperature", "year": _SALES_YEAR},
            "s LEFT JOIN f ON f.store = s.store AND f.date = s.date AND f.is_holiday = s.is_holiday",
        ),
        _report_sql("store_size_job", {"size": "m.size"}, _LISTED),
        _report_sql("type_month_job", {"type": "m.type", "month": _SALES_MONTH}, _LISTED),
        _report_sql("store_type_job", {"type": "m.type"}, _LISTED),
        _report_sql("weekly_date_job", {"year": _SALES_YEAR, "month": _SALES_MONTH, "date": "s.date"}, "s"),
        _report_sql("cpi_job", {"cpi": "f.cpi"}, "s JOIN f ON f.store = s.store AND f.date = s.date"),
        _report_sql("department_job", {"dept": "s.dept"}, "s"),
    ]
)
