"""The table analysts start from: current sales with store attributes and the newest features.

Current sales and typed features are stored in buckets by store, as tables. Work per store then
reads matching buckets side by side: neither the mart nor a later join by store moves the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.operators.versions import current_sales, task_shares
from shelfstat.plans.typed_sql import LATEST_SALES_SQL, TYPED_FEATURES_SQL, TYPED_STORES_SQL
from shelfstat.sources.readers import (
    FEATURE_COLUMNS,
    SALES_COLUMNS,
    read_features,
    read_sales,
    read_stores,
)
from shelfstat.workspace import new_work_dir

SALES_BY_STORE = "current_sales_by_store"
FEATURES_BY_STORE = "features_by_store"
MART = "sales_mart"
MEASURES = [c for c in FEATURE_COLUMNS if c not in ("store", "date", "is_holiday")]


def store_by_store(df: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Replace table ``name`` by ``df``, in ``buckets`` files by store and sorted by store and date."""
    in_buckets = df.repartition(buckets, "store")
    in_buckets.write.mode("overwrite").bucketBy(buckets, "store").sortBy("store", "date").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def agreed_attributes(stores: DataFrame) -> DataFrame:
    """One row per store: each attribute that all its listings share, NULL where they differ."""

    def agreed(column: str):
        same = (F.count(column) == F.count("*")) & (F.min(column) == F.max(column))
        return F.when(same, F.min(column)).alias(column)

    return stores.groupBy("store").agg(agreed("type"), agreed("size"))


def with_newest_features(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Every sale with the store's newest features row at or before its date, NULL without one.

    A features row holds until the store's next one, so each sale meets exactly the row it needs.
    Tables in the same buckets by store need no shuffle, and a store has at most one features row per
    week to look through.
    """
    following = F.lead("date").over(Window.partitionBy("store").orderBy("date"))
    known = features.select("store", F.col("date").alias("features_date"), following.alias("until"), *MEASURES)
    holds = (F.col("date") >= F.col("features_date")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    met = sales.alias("s").join(known.alias("f"), (F.col("s.store") == F.col("f.store")) & holds, "left")
    return met.select("s.*", "features_date", *MEASURES)


def build_sales_mart(
    spark: SparkSession, root: str, out_root: str | None = None, buckets: int | None = None, prefix: str = ""
) -> DataFrame:
    """Write the mart and its two tables by store under ``out_root``; return the mart.

    The tables are also known by name, with ``prefix`` before it. A rerun replaces each of them whole.
    ``buckets`` should let one bucket fit a task; by default their number grows with the deliveries.
    """
    out = (out_root or new_work_dir(spark, "sales-mart")).rstrip("/")
    deliveries = read_sales(spark, root)
    buckets = buckets or task_shares(deliveries)
    sales = current_sales(deliveries)
    sales = store_by_store(sales, prefix + SALES_BY_STORE, f"{out}/{SALES_BY_STORE}", buckets)
    features = read_features(spark, root).dropDuplicates(["store", "date"])
    features = store_by_store(features, prefix + FEATURES_BY_STORE, f"{out}/{FEATURES_BY_STORE}", buckets)
    mart = with_newest_features(sales, features).join(agreed_attributes(read_stores(spark, root)), "store", "left")
    mart = mart.select(*SALES_COLUMNS, "type", "size", "features_date", *MEASURES)
    mart.write.mode("overwrite").option("path", f"{out}/{MART}").saveAsTable(prefix + MART)
    return spark.table(prefix + MART)


BUILD_SALES_MART_SQL = f"""
WITH c AS ({LATEST_SALES_SQL}), f AS (SELECT DISTINCT ON (store, date) * FROM ({TYPED_FEATURES_SQL})),
m AS (SELECT store, CASE WHEN COUNT(type) = COUNT(*) AND MIN(type) = MAX(type) THEN MIN(type) END AS type,
             CASE WHEN COUNT(size) = COUNT(*) AND MIN(size) = MAX(size) THEN MIN(size) END AS size
      FROM ({TYPED_STORES_SQL}) GROUP BY store)
SELECT c.*, m.type, m.size, f.date AS features_date, {", ".join(f"f.{c}" for c in MEASURES)}
FROM c LEFT JOIN m ON m.store = c.store
LEFT JOIN f ON f.store = c.store AND f.date = (SELECT MAX(g.date) FROM f g WHERE g.store = c.store AND g.date <= c.date)
"""
