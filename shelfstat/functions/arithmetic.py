"""Arithmetic that keeps money exact until the final result.

Money is summed as decimals and turned into double only at the end, so totals
do not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_double(c: Column | str) -> Column:
    """A decimal result given as double."""
    return _col(c).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values, from an exact sum; NULL if none."""
    x = _col(c)
    return F.sum(x).cast("double") / F.count(x)


def row_total(*cols: Column | str) -> Column:
    """Sum across a row with plain ``+``: any NULL operand makes the total NULL."""
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)
