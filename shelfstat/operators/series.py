"""Time-series operators over weekly totals.

Inputs are aggregated to the grain of the series (store-week, store-year,
chain-week) before any window, so a window partition holds at most one row per
week of the series; the number of weeks is bounded by the calendar, not by the
data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.calendar import days_since_epoch


def rolling_sum_by_days(
    df: DataFrame, keys: Sequence[str], date: str, value: str, days: int, out: str
) -> DataFrame:
    """Sum of ``value`` over rows of the same keys dated ``date - days`` to ``date``."""
    w = Window.partitionBy(*keys).orderBy(days_since_epoch(date)).rangeBetween(-days, 0)
    return df.withColumn(out, F.sum(value).over(w))


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Running total of ``value`` in ``order`` within each group of ``keys``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value).over(w))


def last_known_value(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """The latest non-NULL ``value`` at or before each row, within each group."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
