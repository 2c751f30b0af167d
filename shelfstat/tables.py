"""Names and locations of the source tables.

A source root is a folder (local, HDFS, S3 ...) holding one Parquet dataset per
table, named ``<table>.parquet``. Paths are always arguments; the library
never assumes a particular root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "weekly_dept_sales"
STORE_MASTER = "store_master"
STORE_FEATURES = "store_features"
SALES_LINES = "train_lines"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the source root ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table as it is stored."""
    return spark.read.parquet(table_path(root, name))
