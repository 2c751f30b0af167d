"""Distributed ranking within groups whose size grows with the data.

A ranking window partitioned by a low-cardinality key (three store types, say)
sends each group to one task, which stops scaling as the groups grow. Here the
rank is computed as ``1 + number of rows of the group with a strictly greater
value`` in three distributed steps:

1. approximate quantiles of the value per group (a mergeable sketch) cut each
   group into value buckets; equal values always share a bucket;
2. a small table of per-bucket counts gives, for each bucket, the number of
   rows in higher buckets;
3. rows are ranked only within their bucket and the offset is added.

The input is read by three branches, so it is checkpointed once to the
session's shared checkpoint directory; callers pass an aggregated relation
(one row per ranked item), which keeps that copy small.

Buckets whose values are all equal (and the NULL bucket) need no window at all:
every row in them has rank offset + 1, so a flood of tied or NULL values never
meets in one task either. NULL values rank after all others, equal to each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.workspace import checkpoint_root

NULL_BUCKET = -1


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (a NULL group is still a group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    rank_col: str = "rank",
    buckets: int = 64,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows in the same group with a greater ``value``."""
    groups = list(groups)
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    quantiles = [i / buckets for i in range(1, buckets)]
    if quantiles:
        bounds = df.groupBy(*groups).agg(
            F.percentile_approx(F.col(value), quantiles, accuracy).alias("_bounds")
        )
        below = F.filter("_bounds", lambda b: b < F.col(value))
        position = F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(F.size(below))
        bucketed = _join_null_safe(df, bounds, groups)
    else:
        position = F.lit(0)
        bucketed = df.withColumn("_bounds", F.lit(None))
    bucketed = bucketed.withColumn(
        "_bucket", F.when(F.col(value).isNull(), F.lit(NULL_BUCKET)).otherwise(position)
    ).drop("_bounds")
    per_bucket = bucketed.groupBy(*groups, "_bucket").agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.min(value).eqNullSafe(F.max(value))).alias("_constant"),
    )
    higher_first = Window.partitionBy(*groups).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *groups,
        "_bucket",
        "_constant",
        F.coalesce(F.sum("_rows").over(higher_first), F.lit(0)).alias("_offset"),
    )
    placed = _join_null_safe(bucketed, offsets, [*groups, "_bucket"])
    constant = placed.filter(F.col("_constant")).withColumn(
        rank_col, (F.col("_offset") + 1).cast("int")
    )
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(F.col(value).desc())
    mixed = placed.filter(~F.col("_constant")).withColumn(
        rank_col, (F.col("_offset") + F.rank().over(in_bucket)).cast("int")
    )
    return constant.unionByName(mixed).drop("_bucket", "_constant", "_offset")
