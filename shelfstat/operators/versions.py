"""Delivery versions of weekly sales.

Sales rows are delivered, sometimes twice as exact copies, and sometimes
restated later with another amount. The current value of a store, department
and week is the row with the latest ``received_at``.

The reduction is a hash aggregate with ``max_by`` rather than a ranking window:
it needs no sort, and its shuffle key is the fine-grained (store, dept, date),
so a store or department holding a large share of the rows never lands in one
task. Nearly every delivered row has a key of its own, so a hash table holds
about as many rows as its task reads; ``current_sales`` keeps both small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.sources.readers import SALES_COLUMNS

SALES_KEY = ["store", "dept", "date"]
# Tasks that share the rows of one input split.
_SHARES = 8


def task_shares(table: DataFrame) -> int:
    """In how many shares to deal the rows of ``table``, so that each fits a task.

    The number grows with the table. Spark bounds the size of an input split, so a share is bounded,
    too, whatever the session's number of shuffle partitions. ``table`` is one as read: to tell the
    splits of a shuffled one, Spark would have to run the shuffle.
    """
    return _SHARES * max(1, table.rdd.getNumPartitions())


def dealt_by(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``table``, dealt by ``keys`` to as many tasks as it has shares."""
    return table.repartition(task_shares(table), *keys)


def current_sales(deliveries: DataFrame) -> DataFrame:
    """``latest_sales_version`` of a whole table as read, with bounded memory per task."""
    return latest_sales_version(dealt_by(deliveries, SALES_KEY))


def latest_sales_version(sales: DataFrame) -> DataFrame:
    """One row per store, dept and date: the latest arrival, all six columns.

    Rows equal in key and ``received_at`` are exact copies, so whichever copy
    ``max_by`` keeps is the same row. A NULL amount on the latest row stays
    NULL. Reapplying the function changes nothing.
    """
    latest = sales.groupBy(*SALES_KEY).agg(
        F.max_by("weekly_sales", "received_at").alias("weekly_sales"),
        F.max_by("is_holiday", "received_at").alias("is_holiday"),
        F.max("received_at").alias("received_at"),
    )
    return latest.select(*SALES_COLUMNS)


def exact_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Rows delivered more than once as exact copies, with their number of copies.

    Grouping treats NULLs as equal, as the definition of a copy requires.
    Restatements differ in ``received_at`` and are not copies.
    """
    cols = ["store", "dept", "date", "received_at", "weekly_sales"]
    return (
        sales.groupBy(*cols, "is_holiday")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select(*cols, "copies")
    )
