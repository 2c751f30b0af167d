"""Comparisons over time against DuckDB reference SQL, and the promises they make."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfstat.plans import analysis_queries as aq
from shelfstat.plans import comparison_queries as cq
from shelfstat.sources.readers import read_sales
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (cq.weekly_total_revisions, cq.WEEKLY_TOTAL_REVISIONS_SQL),
    (cq.like_for_like_growth, cq.LIKE_FOR_LIKE_GROWTH_SQL),
    (cq.store_driver_correlations, cq.STORE_DRIVER_CORRELATIONS_SQL),
    (cq.markdown_effect_by_dept, cq.MARKDOWN_EFFECT_BY_DEPT_SQL),
    (cq.store_level_shifts, cq.STORE_LEVEL_SHIFTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_comparison_matches_reference_sql(spark, sf, query, sql):
    root = sf_dir(sf)
    df = query(spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)


def test_last_revision_is_the_current_total(spark):
    root = sf_dir("odd")
    last = {}
    for r in sorted(cq.weekly_total_revisions(spark, root).collect(), key=lambda r: r.weeks_after):
        last[r.date] = (r.known_total, r.known_rows)
    current = {r.date: (r.total_weekly_sales, r.rows_used) for r in aq.current_sales_by_date(spark, root).collect()}
    assert last.keys() == current.keys()
    assert all(last[date] == pytest.approx(current[date]) for date in current)


def _write(spark, root: str, rows: list[tuple]) -> None:
    """Made-up sales: store, department, weeks after 2021-01-01, amount."""
    schema = read_sales(spark, sf_dir("sf0.001")).schema
    day = lambda week: dt.date(2021, 1, 1) + dt.timedelta(weeks=week)
    at = lambda week: dt.datetime.combine(day(week), dt.time(12))
    typed = spark.createDataFrame([(s, d, day(w), str(a), False, at(w)) for s, d, w, a in rows], "store long, dept int, date date, weekly_sales string, is_holiday boolean, received_at timestamp")
    typed.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{root}/weekly_dept_sales.parquet")


def test_openings_and_closures_do_not_move_growth(spark, scratch_dir):
    stays = [(1, 1, 0, 100), (1, 2, 52, 110)]
    _write(spark, f"{scratch_dir}/a", stays)
    _write(spark, f"{scratch_dir}/b", [*stays, (2, 1, 0, 5000), (3, 1, 52, 9000)])
    for root in ("a", "b"):
        (row,) = cq.like_for_like_growth(spark, f"{scratch_dir}/{root}").collect()
        assert (row.comparable_stores, row.growth) == (1, pytest.approx(0.1))


def test_stores_whose_sales_or_drivers_never_vary_have_no_correlation(spark, scratch_dir):
    # Made-up stores: 1 sells the same amount every week, 2 has one temperature throughout.
    _write(spark, scratch_dir, [(1, 1, w, 10) for w in range(3)] + [(2, 1, w, 10 + w) for w in range(3)])
    schema = spark.read.parquet(f"{sf_dir('sf0.001')}/store_features.parquet").schema
    weeks = [(s, dt.date(2021, 1, 1) + dt.timedelta(weeks=w), 5.0 + w * (s == 1), 2.5 + w) for s in (1, 2) for w in range(3)]
    features = spark.createDataFrame(weeks, "store long, date date, temperature double, fuel_price double")
    given = {"store", "date", "temperature", "fuel_price"}
    columns = [(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    features.select(columns).write.parquet(f"{scratch_dir}/store_features.parquet")
    found = {(r.store, r.driver): (r.weeks, r.correlation) for r in cq.store_driver_correlations(spark, scratch_dir).collect()}
    assert found[1, "temperature"] == found[1, "fuel_price"] == found[2, "temperature"] == (3, None)
    assert found[2, "fuel_price"] == (3, pytest.approx(1.0)) and found[2, "cpi"] == (0, None)


def test_level_shift_ignores_scale_and_takes_the_earliest_of_equal_splits(spark, scratch_dir):
    # Stores 2 and 3 keep the median at 10; store 1 moves up once, store 4 is equally split twice.
    amounts = {1: [10, 10, 30, 30], 2: [10] * 4, 3: [10] * 4, 4: [1, 2, 1, None], 5: [10] * 4}
    for name, factor in (("a", 1), ("b", 1000)):
        rows = [(s, 1, w, a * factor) for s, series in amounts.items() for w, a in enumerate(series) if a is not None]
        _write(spark, f"{scratch_dir}/{name}", rows)
    found = [sorted(map(tuple, cq.store_level_shifts(spark, f"{scratch_dir}/{name}").collect())) for name in "ab"]
    assert found[0] == found[1]
    one, four = found[0]
    assert one == (1, dt.date(2021, 1, 15), 1.0, 3.0, pytest.approx(1.0))
    assert four[:2] == (4, dt.date(2021, 1, 8)) and four[2:4] == (pytest.approx(0.1), pytest.approx(0.15))
