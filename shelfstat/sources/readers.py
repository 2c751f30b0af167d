"""Typed readers for the three source tables.

Every reader selects columns by name, so reordered or extra columns in a source
do not change the result, and casts each column to the library's types:

* sales: ``store bigint, dept int, date date, weekly_sales decimal(18,2),
  is_holiday boolean, received_at timestamp``
* stores: ``store bigint, type string, size int``; the type is trimmed and
  upper-cased, blank types are NULL
* features: ``store bigint, date date, temperature double,
  fuel_price decimal(18,3), markdown1..5 decimal(18,2), cpi double,
  unemployment double, is_holiday boolean``; text measures with missing-value
  tokens or junk become NULL

Casts that already hold are removed by Catalyst, and the projections let the
Parquet scan read only the columns a query uses.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfstat.functions.text import decimal_from_text, double_from_text, normalise_store_type
from shelfstat.tables import SALES, SALES_LINES, STORE_FEATURES, STORE_MASTER, read_table

SALES_COLUMNS = ["store", "dept", "date", "weekly_sales", "is_holiday", "received_at"]
STORE_COLUMNS = ["store", "type", "size"]
MARKDOWN_COLUMNS = [f"markdown{i}" for i in range(1, 6)]
FEATURE_COLUMNS = [
    "store",
    "date",
    "temperature",
    "fuel_price",
    *MARKDOWN_COLUMNS,
    "cpi",
    "unemployment",
    "is_holiday",
]

MONEY = DecimalType(18, 2)
FUEL_PRICE = DecimalType(18, 3)


def typed_sales(df: DataFrame) -> DataFrame:
    """Sales rows in the library's column order and types."""
    return df.select(
        F.col("store").cast("bigint").alias("store"),
        F.col("dept").cast("int").alias("dept"),
        F.col("date").cast("date").alias("date"),
        F.col("weekly_sales").cast(MONEY).alias("weekly_sales"),
        F.col("is_holiday").cast("boolean").alias("is_holiday"),
        F.col("received_at").cast("timestamp").alias("received_at"),
    )


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered sales row: repeats and restatements are kept."""
    return typed_sales(read_table(spark, root, SALES))


def load_store_master(df: DataFrame) -> DataFrame:
    """The store list as a typed, normalised dimension, one row per listing.

    A store listed twice stays twice (reports count each listing); only the
    type text is normalised so that ``'a'`` and ``' A '`` are one format.
    """
    return df.select(
        F.col("store").cast("bigint").alias("store"),
        normalise_store_type(F.col("type").cast("string")).alias("type"),
        F.col("size").cast("int").alias("size"),
    )


def read_stores(spark: SparkSession, root: str) -> DataFrame:
    """The typed store dimension read from the source root."""
    return load_store_master(read_table(spark, root, STORE_MASTER))


def load_store_features(df: DataFrame) -> DataFrame:
    """Weekly store features with text measures parsed, one row per input row."""
    return df.select(
        F.col("store").cast("bigint").alias("store"),
        F.col("date").cast("date").alias("date"),
        F.col("temperature").cast("double").alias("temperature"),
        F.col("fuel_price").cast(FUEL_PRICE).alias("fuel_price"),
        *[decimal_from_text(F.col(c).cast("string")).alias(c) for c in MARKDOWN_COLUMNS],
        double_from_text(F.col("cpi").cast("string")).alias("cpi"),
        double_from_text(F.col("unemployment").cast("string")).alias("unemployment"),
        F.col("is_holiday").cast("boolean").alias("is_holiday"),
    )


def read_features(spark: SparkSession, root: str) -> DataFrame:
    """The typed weekly features read from the source root."""
    return load_store_features(read_table(spark, root, STORE_FEATURES))


def read_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivery lines: ``line_id, file_name, value``."""
    return read_table(spark, root, SALES_LINES).select("line_id", "file_name", "value")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as a distributed table with one ``value`` row per line.

    Each row also carries ``file_name``; rows keep no cross-file order, which
    the ingest steps do not need since they recognise headers by their text.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.col("value")
    )


def scan_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A headed CSV source with every field kept as text, columns chosen by name.

    Reading as text skips the schema-inference pass over the data and keeps
    missing-value tokens visible to the typed loaders, which decide what is a
    number. Header names match ignoring case and underscores, so ``IsHoliday``
    and ``Fuel_Price`` supply ``is_holiday`` and ``fuel_price``. Every file is read by
    its own header, so files of one folder may order their columns differently.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    # One job finds the first line of every file; files with the same one are read together.
    about = [F.col(f"_metadata.{name}").alias(name) for name in ("file_path", "file_block_start")]
    lines = spark.read.text(path).select("value", F.monotonically_increasing_id().alias("place"), *about)
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    by_header: dict[str, list[str]] = {}
    for row in first.collect():
        by_header.setdefault(row["header"], []).append(unquote(row["file_path"]))
    if not by_header:
        raise ValueError(f"CSV source {path} holds no line")
    parts = []
    for _, files in sorted(by_header.items()):
        rows = reader.csv(files)
        by_key = {_header_key(c): c for c in rows.columns}
        missing = [c for c in columns if _header_key(c) not in by_key]
        if missing:
            raise ValueError(f"CSV source {files[0]} lacks columns {missing}")
        parts.append(rows.select(*[F.col(f"`{by_key[_header_key(c)]}`").alias(c) for c in columns]))
    return reduce(DataFrame.union, parts)


def _header_key(name: str) -> str:
    return name.strip().lower().replace("_", "")
