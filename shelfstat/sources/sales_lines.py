"""Ingestion of raw sales delivery lines.

Delivery files are CSV text with the header ``Store,Dept,Date,Weekly_Sales,IsHoliday``.
Files are often concatenated, so the header can repeat anywhere; some files end
lines with CRLF. Every step here is a per-line expression, so ingestion is a
single narrow stage with no shuffle and gives the same rows whatever the file
boundaries, batch boundaries or order of arrival.

A line is checked in this order and set aside with the first failing reason:

* ``fields``: fewer than five comma-separated fields (an empty line included)
* ``store``, ``dept``: not an optionally signed integer that fits the column
* ``amount``: not an optionally signed decimal number that fits decimal(18,2)
* ``flag``: not ``true`` or ``false`` in any letter case

Fields after the fifth are ignored. A date in another form than ``yyyy-MM-dd``
does not make a line malformed; it gives a NULL date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfstat.functions.calendar import date_from_text
from shelfstat.functions.text import SIGNED_DECIMAL, SIGNED_INTEGER, strip_one_trailing_cr

# The header line of a sales delivery file, compared exactly.
SALES_HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday"

TYPED_LINE_COLUMNS = ["line_id", "store", "dept", "date", "weekly_sales", "is_holiday"]
QUARANTINE_COLUMNS = ["line_id", "file_name", "value", "reason"]


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """All lines except headers, wherever they repeat; other lines are unchanged.

    A header is recognised after removing one trailing carriage return; case and
    inner spacing matter. Empty and malformed lines are kept.
    """
    return lines.filter(strip_one_trailing_cr(F.col("value")) != F.lit(SALES_HEADER))


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Split non-header lines into typed fields and a rejection ``reason``.

    Returns ``line_id, file_name, value`` (without its trailing carriage return),
    the typed sales fields and ``reason``, NULL for well-formed lines.
    """
    text = strip_one_trailing_cr(F.col("value"))
    body = lines.select("line_id", "file_name", text.alias("value")).filter(
        F.col("value") != F.lit(SALES_HEADER)
    )
    parts = F.split(F.col("value"), ",", -1)
    fields = body.select(
        "line_id",
        "file_name",
        "value",
        F.size(parts).alias("n_fields"),
        *[F.get(parts, i).alias(f"f{i}") for i in range(5)],
    )
    store = F.when(F.col("f0").rlike(SIGNED_INTEGER), F.col("f0").try_cast("bigint"))
    dept = F.when(F.col("f1").rlike(SIGNED_INTEGER), F.col("f1").try_cast("int"))
    amount = F.when(F.col("f3").rlike(SIGNED_DECIMAL), F.col("f3").try_cast(DecimalType(18, 2)))
    flag = F.lower(F.col("f4"))
    typed = fields.select(
        "line_id",
        "file_name",
        "value",
        "n_fields",
        store.alias("store"),
        dept.alias("dept"),
        date_from_text(F.col("f2")).alias("date"),
        amount.alias("weekly_sales"),
        F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False)).alias("is_holiday"),
    )
    reason = (
        F.when(F.col("n_fields") < 5, F.lit("fields"))
        .when(F.col("store").isNull(), F.lit("store"))
        .when(F.col("dept").isNull(), F.lit("dept"))
        .when(F.col("weekly_sales").isNull(), F.lit("amount"))
        .when(F.col("is_holiday").isNull(), F.lit("flag"))
    )
    return typed.withColumn("reason", reason).drop("n_fields")


def ingest_text_deliveries(lines: DataFrame) -> DataFrame:
    """Typed sales rows from a text scan of delivery files (``file_name, value`` rows).

    Text scans carry no line numbers, so rows have no ``line_id``; everything
    else follows :func:`ingest_sales_lines`.
    """
    numbered = lines.select(F.lit(None).cast("bigint").alias("line_id"), "file_name", "value")
    return ingest_sales_lines(numbered).drop("line_id")


def ingest_sales_lines(lines: DataFrame) -> DataFrame:
    """Typed sales rows of the well-formed lines, repeated lines kept."""
    return parse_sales_lines(lines).filter(F.col("reason").isNull()).select(*TYPED_LINE_COLUMNS)


def quarantine_sales_lines(lines: DataFrame) -> DataFrame:
    """Malformed non-header lines with the first reason each fails."""
    return parse_sales_lines(lines).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
