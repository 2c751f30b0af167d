"""Report jobs: build a report once, publish it in four layouts and write its follow-up.

Each job reads the three sources, computes its report with exact totals, keeps
it cached while it writes CSV, Parquet, ORC and partitioned Parquet, and writes
its follow-up query as CSV. ``publish_all_reports`` runs every job into one
output root and returns a manifest of what was written, which it also stores
as ``_manifest`` once every output is complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.operators.relational import TOTAL, sort_by_keys, to_double, total_by
from shelfstat.plans import reports as r
from shelfstat.sinks.writers import cached, sink_csv, sink_orc, sink_parquet, sink_partitioned, update_partitioned
from shelfstat.sources.readers import read_features, read_sales, read_stores
from shelfstat.workspace import new_work_dir

LAYOUTS = ("csv", "parquet", "orc", "partitioned")
MANIFEST_COLUMNS = "report string, layout string, row_count bigint"


@dataclass(frozen=True)
class Sources:
    """The three typed sources of the report jobs."""

    sales: DataFrame
    stores: DataFrame
    features: DataFrame

    @staticmethod
    def read(spark: SparkSession, root: str) -> Sources:
        return Sources(read_sales(spark, root), read_stores(spark, root), read_features(spark, root))


@dataclass(frozen=True)
class ReportJob:
    """How one report is built, ordered, partitioned and followed up."""

    name: str
    build: Callable[[Sources], DataFrame]
    measures: list[str]
    order: list[str]
    partition_by: list[str]
    follow_ups: dict[str, Callable[[SparkSession, DataFrame], DataFrame]] = field(default_factory=dict)
    by_department: bool = False


def _totals(follow_up: Callable[[DataFrame], DataFrame], measures=(TOTAL,)):
    return lambda spark, report: to_double(follow_up(report), list(measures))


REPORT_JOBS: list[ReportJob] = [
    ReportJob(
        "store_holiday_job",
        lambda s: r.store_holiday_totals(s.sales),
        [TOTAL],
        ["store", "is_holiday"],
        ["is_holiday"],
        {"avg_sales_by_holiday": lambda spark, rep: r.avg_sales_by_holiday(rep)},
    ),
    ReportJob(
        "temperature_year_job",
        lambda s: r.temperature_year_totals(s.sales, s.features),
        [TOTAL],
        ["temperature", "year"],
        ["year"],
        {"avg_sales_by_year": lambda spark, rep: r.avg_sales_by_year(rep)},
    ),
    ReportJob(
        "store_size_job",
        lambda s: r.store_size_totals(s.sales, s.stores),
        [TOTAL],
        ["size"],
        ["size"],
        {"sizes_by_sales": _totals(r.sizes_by_sales)},
    ),
    ReportJob(
        "type_month_job",
        lambda s: r.type_month_totals(s.sales, s.stores),
        [TOTAL],
        ["type", "month"],
        ["type"],
        {"avg_sales_by_type_month": lambda spark, rep: r.avg_sales_by_type_month(rep)},
    ),
    ReportJob(
        "markdown_year_job",
        lambda s: r.markdown_year_totals(s.features),
        r.MARKDOWN_TOTALS,
        ["store", "year"],
        ["year"],
        {"total_markdowns": _totals(r.total_markdowns, ["total_markdowns"])},
    ),
    ReportJob(
        "complete_markdown_year_job",
        lambda s: r.complete_markdown_year_totals(s.features),
        r.MARKDOWN_TOTALS,
        ["store", "year"],
        ["year"],
    ),
    ReportJob(
        "store_type_job",
        lambda s: r.store_type_totals(s.sales, s.stores),
        [TOTAL],
        ["type"],
        ["type"],
        {"types_by_sales": _totals(r.types_by_sales)},
    ),
    ReportJob(
        "fuel_price_job",
        lambda s: r.fuel_price_by_year(s.features),
        [],
        ["year"],
        ["year"],
        {"fuel_price_listing": lambda spark, rep: r.fuel_price_listing(spark, rep)},
    ),
    ReportJob(
        "weekly_date_job",
        lambda s: r.weekly_date_totals(s.sales),
        [TOTAL],
        ["year", "month", "date"],
        ["year", "month"],
        {"avg_sales_by_year_month": lambda spark, rep: r.avg_sales_by_year_month(rep)},
    ),
    ReportJob(
        "cpi_job",
        lambda s: r.cpi_totals(s.sales, s.features),
        [TOTAL],
        ["cpi"],
        ["cpi"],
        {"avg_sales_by_cpi": lambda spark, rep: r.avg_sales_by_cpi(rep)},
    ),
    ReportJob(
        "department_job",
        lambda s: r.department_totals(s.sales),
        [TOTAL],
        ["dept"],
        ["dept"],
        {"departments_by_sales": _totals(r.departments_by_sales)},
        by_department=True,
    ),
]

JOBS_BY_NAME = {job.name: job for job in REPORT_JOBS}


def publish_report(
    spark: SparkSession,
    job: ReportJob,
    sources: Sources,
    out_root: str,
    partition_by: list[str] | None = None,
    update: bool = False,
) -> list[tuple[str, str, int]]:
    """Compute ``job``'s report once and publish it; return (report, layout, rows) records.

    The partitioned layout is written from rows hash-distributed on the
    partition columns over the cluster's default parallelism: each partition
    value is written by exactly one task (one file per folder), and reports
    with many distinct values (one folder per CPI value, say) are written by
    all tasks in parallel. ``partition_by`` overrides the job's partition
    columns, e.g. to avoid one folder per value of a near-unique key.

    With ``update``, all layouts of an earlier publication are complete, and only those partition
    folders are written whose rows have changed since.
    """
    out = out_root.rstrip("/")
    parts = partition_by or job.partition_by
    written: list[tuple[str, str, int]] = []
    with cached(sort_by_keys(job.build(sources), job.order)) as totals:
        published = to_double(totals, job.measures)
        rows = totals.count()
        folders, files = f"{out}/{job.name}/partitioned", spark.sparkContext.defaultParallelism
        if update:  # before the Parquet copy, which tells what the folders hold, is replaced
            update_partitioned(published, spark.read.parquet(f"{out}/{job.name}/parquet"), folders, parts, files)
        else:
            sink_partitioned(published, folders, parts, files)
        sink_csv(published, f"{out}/{job.name}/csv")
        sink_parquet(published, f"{out}/{job.name}/parquet")
        sink_orc(published, f"{out}/{job.name}/orc")
        written += [(job.name, layout, rows) for layout in LAYOUTS]
        for name, follow_up in job.follow_ups.items():
            with cached(follow_up(spark, totals)) as result:
                sink_csv(result, f"{out}/{name}/csv")
                written.append((name, "csv", result.count()))
    return written


def publish_with_thresholds(
    spark: SparkSession, job: ReportJob, sources: Sources, out_root: str, update: bool = False
) -> list[tuple[str, str, int]]:
    """Publish a report and all its follow-ups, those above a threshold included."""
    records = publish_report(spark, job, sources, out_root, update=update)
    if job.name in THRESHOLD_FOLLOW_UPS:
        for follow_up, result in threshold_follow_ups(spark, job.name, out_root).items():
            with cached(result):
                sink_csv(result, f"{out_root.rstrip('/')}/{follow_up}/csv")
                records.append((follow_up, "csv", result.count()))
    return records


def run_report_job(spark: SparkSession, name: str, root: str, out_root: str) -> DataFrame:
    """Run one report job from the sources under ``root``; return its manifest rows."""
    records = publish_with_thresholds(spark, JOBS_BY_NAME[name], Sources.read(spark, root), out_root)
    return spark.createDataFrame(records, MANIFEST_COLUMNS)


def _published_job(spark: SparkSession, name: str, root: str, out_root: str | None) -> DataFrame:
    """Run a report job, by default into a fresh work folder; return the published copy in report order."""
    out_root = out_root or new_work_dir(spark, name)
    run_report_job(spark, name, root, out_root)
    return sort_by_keys(spark.read.parquet(f"{out_root.rstrip('/')}/{name}/parquet"), JOBS_BY_NAME[name].order)


def store_holiday_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish each store's total sales in holiday and other weeks, with the groups above ten million."""
    return _published_job(spark, "store_holiday_job", root, out_root)


def temperature_year_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish total sales at each exact temperature per year, with the groups above one million."""
    return _published_job(spark, "temperature_year_job", root, out_root)


def store_size_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish total sales per store size."""
    return _published_job(spark, "store_size_job", root, out_root)


def type_month_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish total sales per store type and calendar month."""
    return _published_job(spark, "type_month_job", root, out_root)


def markdown_year_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the five markdown totals per store and year."""
    return _published_job(spark, "markdown_year_job", root, out_root)


def complete_markdown_year_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the five markdown totals per store and year over complete feature rows."""
    return _published_job(spark, "complete_markdown_year_job", root, out_root)


def store_type_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish total sales per store type."""
    return _published_job(spark, "store_type_job", root, out_root)


def fuel_price_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the mean weekly fuel price per year."""
    return _published_job(spark, "fuel_price_job", root, out_root)


def weekly_date_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish chain-wide total sales per week."""
    return _published_job(spark, "weekly_date_job", root, out_root)


def cpi_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish total sales at each exact consumer price index value."""
    return _published_job(spark, "cpi_job", root, out_root)


def department_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish total sales per department."""
    return _published_job(spark, "department_job", root, out_root)


def publish_all_reports(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build and publish every report and follow-up; return the manifest of outputs.

    Without ``out_root`` the outputs go to a fresh folder under the session's
    shared checkpoint directory. A rerun into the same root replaces every
    output; it first replaces the manifest with an empty one and writes the
    full manifest last, so a manifest never lists outputs of a run that has not
    finished.
    """
    out_root = out_root or new_work_dir(spark, "published-reports")
    return publish_sources(spark, Sources.read(spark, root), out_root)


def publish_sources(
    spark: SparkSession,
    sources: Sources,
    out_root: str,
    publish: Callable[[SparkSession, ReportJob, Sources, str], list[tuple[str, str, int]]] | None = None,
) -> DataFrame:
    """Run all report jobs on typed sources into ``out_root``; return the manifest.

    ``publish`` writes one job's outputs, by default ``publish_report``.
    """
    publish = publish or publish_report
    sink_parquet(spark.createDataFrame([], MANIFEST_COLUMNS).coalesce(1), f"{out_root.rstrip('/')}/_manifest")
    records: list[tuple[str, str, int]] = []
    # Most reports need no departments, so they share one sum per store, week and holiday flag.
    with cached(total_by(sources.sales, ["store", "date", "is_holiday"], "weekly_sales", "weekly_sales")) as weekly:
        summed = replace(sources, sales=weekly)
        for job in REPORT_JOBS:
            records += publish(spark, job, sources if job.by_department else summed, out_root)
    manifest = spark.createDataFrame(records, MANIFEST_COLUMNS)
    sink_parquet(manifest.coalesce(1), f"{out_root.rstrip('/')}/_manifest")
    return published_manifest(spark, out_root).orderBy("report", "layout")


def published_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """The manifest of a completed publishing run."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/_manifest")


THRESHOLD_FOLLOW_UPS = {
    "store_holiday_job": ("high_store_holiday_sales", r.STORE_HOLIDAY_THRESHOLD, ["store", "is_holiday"]),
    "temperature_year_job": ("high_temperature_year_sales", r.TEMPERATURE_YEAR_THRESHOLD, ["temperature", "year"]),
}


def threshold_follow_ups(
    spark: SparkSession, job_name: str, out_root: str, threshold: float | None = None
) -> dict[str, DataFrame]:
    """The job's groups above its threshold and their count, from its published Parquet copy.

    Reading the published copy answers the follow-ups without computing the
    report again; the totals are the published doubles, and a strict comparison
    with a whole-number threshold gives the same groups as the exact decimals.
    """
    name, default, order = THRESHOLD_FOLLOW_UPS[job_name]
    published = spark.read.parquet(f"{out_root.rstrip('/')}/{job_name}/parquet")
    high = sort_by_keys(published.filter(F.col(TOTAL) > F.lit(default if threshold is None else threshold)), order)
    count = high.agg(F.count(F.lit(1)).alias("row_count"))
    return {name: high, name.replace("_sales", "_count"): count}
