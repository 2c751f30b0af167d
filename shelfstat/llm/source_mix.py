"""Mix the sources of a corpus to target weights by fitting documents to word budgets.

Each source gets a budget. Whole passes over a source fill most of it; for the rest, the
documents are counted by exact length and a bounded knapsack decides how many of each
length to take once more. Which ones is settled by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.llm.expressions import words_of
from shelfstat.workspace import checkpoint_root

# Documents of one length in one source are ordered slice by slice, so that no task has to
# order them all; the slice is the top ten bits of a document's seeded hash.
_SLICE_SHIFT = 54


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``name``, ``source_size`` and ``target``.

    Sources take ``weights`` in turn, ordered by name with NULL last, and divide ``share``
    times all words among them. No target exceeds ``most`` times its source: what is over
    goes to the other sources by weight. Once some sources are held at their limit, the
    others get one common amount per unit of weight; the right amount is the first that
    leaves the next source under its limit. The windows see one row per source.
    """
    if share > most:
        raise ValueError("share must not exceed most, or the sources cannot hold it")
    every = Window.orderBy(F.col("name").asc_nulls_last())
    turn = F.get(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(every) - 1) % len(weights))
    limited = totals.withColumn("weight", turn).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("name").asc_nulls_last())
    whole = Window.partitionBy()
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    unit = (
        F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    fits = limited.withColumn("unit", unit).withColumn(
        "settled", F.when(F.col("unit") * F.col("weight") <= F.col("limit"), F.col("unit"))
    )
    # Among amounts that fit, the first in order is also the largest.
    return fits.select(
        "name",
        "source_size",
        F.least("limit", F.coalesce(F.max("settled").over(whole) * F.col("weight"), F.col("limit"))).alias("target"),
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that they come closest to the budget from below.

    Every length first gives its even share. Going down from the longest, one more document
    is taken wherever it fits, which leaves less than the longest length. The longest taken
    document is then put back, to leave room for choice, and a knapsack over that rest with
    all documents still there ends as soon as it is met exactly.
    """
    taken = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return taken
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total if size else 0 for c, size in zip(counts, lengths)], np.int64)
    rest = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths):
        if 0 < lengths[i] <= rest and taken[i] < counts[i]:
            taken[i] += 1
            rest -= int(lengths[i])
    if rest and taken.any():
        longest = int(np.where(taken > 0, lengths, -1).argmax())
        taken[longest] -= 1
        rest += int(lengths[longest])

    # reached[s] is the item that first made the sum s possible; items are 1, 2, 4, ... documents.
    reached = np.full(rest + 1, -1, np.int64)
    reached[0] = 0
    items = [(-1, 0)]
    for i in np.argsort(-lengths):
        spare, pack = int(counts[i] - taken[i]), 1
        while lengths[i] > 0 and spare > 0 and pack * lengths[i] <= rest and reached[rest] < 0:
            pack = min(pack, spare)
            weight = pack * int(lengths[i])
            if weight > rest:
                break
            new = weight + np.flatnonzero((reached[weight:] < 0) & (reached[: rest + 1 - weight] >= 0))
            reached[new] = len(items)
            items.append((i, pack))
            spare, pack = spare - pack, pack * 2
    at = int(np.flatnonzero(reached >= 0).max())
    while at:
        i, pack = items[reached[at]]
        taken[i] += pack
        at -= pack * int(lengths[i])
    return taken


def _fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
    """Passes and single documents to take, for every length of one source."""
    size, target = int(histogram["source_size"].iloc[0]), float(histogram["target"].iloc[0])
    passes = int(target // size) if size else 0
    budget = round(target - passes * size)
    once_more = fit_budget(histogram["size"].to_numpy(), histogram["n"].to_numpy(), budget)
    return histogram[["source_key", "size"]].assign(passes=passes, once_more=once_more)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often to take every document: ``key``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are words; NULL and empty texts have none and are taken only by whole passes.
    NULL is a source of its own, last in order. Repeated rows count as documents of their
    own and may get different copies. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("name"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key"),
        F.size(words_of(F.col(text))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("ticket"),
    ).checkpoint()
    histogram = sized.groupBy("source_key", "name", "size").agg(F.count("*").alias("n"))
    totals = histogram.groupBy("source_key", "name").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("name")), F.lit("")).alias("source_key"), "source_size", "target"
    )
    fitted = (
        histogram.join(targets, "source_key")
        .groupBy("source_key")
        .applyInPandas(_fit_source, "source_key string, size long, passes int, once_more long")
    )

    group = ["source_key", "size"]
    sliced = sized.withColumn("slice", F.shiftrightunsigned("ticket", _SLICE_SHIFT))
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy(*group, "slice")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(fitted, group)
        .join(targets, "source_key")
        .drop("n")
    )
    place = F.row_number().over(Window.partitionBy(*group, "slice").orderBy("ticket", "key"))
    return (
        sliced.withColumn("place", place)
        .join(slices, [*group, "slice"])
        .select(
            F.col("key").alias(key),
            "size",
            "source_size",
            "target",
            (F.col("passes") + (F.col("before") + F.col("place") <= F.col("once_more")).cast("int")).alias("copies"),
        )
    )


def keep_mixed(docs: DataFrame, key: str = "doc_id", **mix: object) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``copies``: how often to read each.

    A column of that name is replaced. Rows that repeat a key are read equally often.
    """
    taken = mix_sources(docs, key=key, **mix).where("copies > 0").groupBy(key).agg(F.max("copies").alias("times"))
    taken = taken.select(F.col(key).alias("taken"), "times")
    columns = [docs[c] for c in docs.columns if c != "copies"]
    return docs.join(taken, docs[key].eqNullSafe(taken["taken"])).select(*columns, taken["times"].alias("copies"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix over all documents, with the words it takes from each."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
