"""The sales mart against DuckDB reference SQL, and its plans without a shuffle of the sales."""

from __future__ import annotations

import pytest

from shelfstat.plans import sales_mart
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_mart_matches_reference_sql_and_a_rerun_replaces_it(spark, scratch_dir):
    for sf in ("odd", "sf0.01"):
        mart = sales_mart.build_sales_mart(spark, sf_dir(sf), scratch_dir, buckets=4)
        cols, expected = duckdb_rows(sf_dir(sf), sales_mart.BUILD_SALES_MART_SQL)
        assert mart.columns == cols
        assert_same_rows(spark_rows(mart), expected)
        assert_same_rows(spark_rows(spark.read.parquet(f"{scratch_dir}/sales_mart")), expected)


def test_work_by_store_moves_no_sales(spark, scratch_dir):
    sales_mart.build_sales_mart(spark, sf_dir("sf0.001"), scratch_dir, buckets=4, prefix="plain_")
    sales, features = (spark.table(f"plain_{t}") for t in (sales_mart.SALES_BY_STORE, sales_mart.FEATURES_BY_STORE))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _exchanges(sales.join(features, "store")) == 0
        assert _exchanges(sales_mart.with_newest_features(sales, features)) == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
