"""Multiplicative store level x week-of-year seasonal index, fitted by alternating refits.

Model: sales(store, week) ~ level(store) * season(week of year). Each round
refits the seasonal index given the levels, then the levels given the index,
each by least squares over the observed store-weeks, and rescales so that the
index averages 1. Rounds stop when no index value moves by more than ``tol``
(relative); a fit that has not settled after ``max_rounds`` is an error.

The index has at most 53 values, so it travels to the driver and back as a
literal each round; the levels grow with the number of stores and stay
distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.models.observations import store_week_totals
from shelfstat.workspace import checkpoint_root


def _with_levels(stores: DataFrame, season: dict[int, float]) -> DataFrame:
    """Stores with the level that fits their weeks best, given the index."""
    known = F.create_map(*[x for week, index in sorted(season.items()) for x in (F.lit(week), F.lit(index))])

    def total(part) -> Column:
        return F.aggregate(F.transform("weeks", part), F.lit(0.0), lambda a, b: a + b)

    above = total(lambda w: w["total"] * known[w["week"]])
    below = total(lambda w: w["n"] * known[w["week"]] * known[w["week"]])
    return stores.withColumn("level", above / below)


def fit_seasonal_index(
    spark: SparkSession, current: DataFrame, max_rounds: int = 50, tol: float = 1e-6
) -> tuple[DataFrame, dict[int, float], int]:
    """Return (levels per store, index per week of year, rounds used).

    A store is one row with its sums and counts per week of the year, so a round is one pass
    over the stores without a join. Raises RuntimeError if the fit has not settled after
    ``max_rounds``.
    """
    checkpoint_root(spark)
    y = F.col("y").cast("double")
    stores = (
        store_week_totals(current)
        .groupBy("store", F.weekofyear("date").alias("week"))
        .agg(F.coalesce(F.sum(y), F.lit(0.0)).alias("total"), F.count(y).cast("double").alias("n"))
        .where("n > 0")
        .groupBy("store")
        .agg(F.collect_list(F.struct("week", "total", "n")).alias("weeks"), (F.sum("total") / F.sum("n")).alias("level"))
        .checkpoint()
    )
    levels, season = stores, {}
    for rounds in range(1, max_rounds + 1):
        weeks = levels.select("level", F.inline("weeks")).groupBy("week")
        fitted = weeks.agg(
            F.try_divide(F.sum(F.col("total") * F.col("level")), F.sum(F.col("n") * F.col("level") * F.col("level"))).alias("s")
        ).collect()
        new = {r.week: float(r.s) for r in fitted if r.s is not None}
        if not new:
            return levels.select("store", "level"), {}, rounds
        mean = sum(new.values()) / len(new)
        new = {w: s / mean for w, s in new.items()}
        levels = _with_levels(stores, new)
        if season and all(abs(new[w] - season.get(w, 0.0)) <= tol * max(1.0, abs(new[w])) for w in new):
            return levels.select("store", "level"), new, rounds
        season = new
    raise RuntimeError(f"the seasonal index has not settled after {max_rounds} rounds")


def seasonal_index_table(spark: SparkSession, current: DataFrame, max_rounds: int = 50, tol: float = 1e-6) -> DataFrame:
    """The fitted model as rows: component ('level' or 'season'), key, value, rounds."""
    levels, season, rounds = fit_seasonal_index(spark, current, max_rounds, tol)
    season_rows = spark.createDataFrame(
        [("season", int(w), float(s)) for w, s in sorted(season.items())], "component string, key bigint, value double"
    )
    level_rows = levels.select(
        F.lit("level").alias("component"), F.col("store").alias("key"), F.col("level").alias("value")
    )
    return level_rows.unionByName(season_rows).withColumn("rounds", F.lit(rounds))
