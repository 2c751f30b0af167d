"""Audit how the vocabulary of every source differs from the other sources of its language.

Terms are counted per language and source. For a block of terms, every source and count level
that occurs becomes an indicator column: 1 for the terms that the source has that often. The
product of these columns with their transpose is a joint table for every two sources: how many
terms the one has at one level and the other at another. Since a term's weight depends on its
level alone, pricing the tables gives the exact divergence of all pairs of sources.

All arithmetic is exact: an entry of a product counts the terms of one block, and a term's price is
a whole number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.llm.storage import brief_shuffles
from shelfstat.workspace import checkpoint_root, new_work_dir

# Letters of the alphabet and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# Distinct terms that a task counts before it passes them on.
HELD_TERMS = 500_000
# Characters of a long text that are split into terms at once.
STRETCH = 1 << 20
# Rows of an indicator matrix, and the columns that are multiplied at once.
TERMS_AT_ONCE, LEVELS_AT_ONCE = 256, 2048
# A term's weight is its share of this many parts, after adding 2 to its count.
PARTS = 1_000_000_000


def terms_of(text: str) -> Iterator[list[str]]:
    """The terms of a text in order, A-Z in lower case, in lists of bounded length."""
    start = 0
    while start < len(text):
        # A stretch ends behind a term, never within one.
        end = start + STRETCH
        if end < len(text):
            last = TERM.match(text, end)
            end = last.end() if last else end
        yield TERM.findall(text[start:end].encode().translate(_LOWER).decode())
        start = end


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs`` (the number of documents with the term).

    NULL in any of the three columns is read as an empty string. Repeated rows count each.
    """

    names = ["lang", "source", "term", "count", "docs"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = {}

        def held() -> Iterator[pa.RecordBatch]:
            for group, (counts, docs) in groups.items():
                same = [pa.repeat(pa.scalar(name, pa.string()), len(counts)) for name in group]
                values = [pa.array(list(values), pa.int64()) for values in (counts.values(), map(docs.get, counts))]
                yield pa.RecordBatch.from_arrays([*same, pa.array(list(counts), pa.string()), *values], names=names)
            groups.clear()

        for batch in batches:
            for whole, *group in zip(*[column.to_pylist() for column in batch.columns]):
                counts, docs = groups.setdefault(tuple(group), (Counter(), Counter()))
                found = set()
                for terms in terms_of(whole):
                    counts.update(terms)
                    found.update(terms)
                docs.update(found)
            if sum(len(counts) for counts, _ in groups.values()) >= HELD_TERMS:
                yield from held()
        yield from held()

    read = docs.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))]
    )
    partial = read.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    # A task has counted its terms already. Dealt by term, the sums per source need no second shuffle.
    return partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")
    )


def _weight(count: Column | str, total: str, vocabulary: str) -> Column:
    """1 + floor(PARTS * (count + 2) / (total + 2 * vocabulary)), exact; NULL without a vocabulary."""
    above = PARTS * (F.col(count) if isinstance(count, str) else count).cast("decimal(27,0)") + 2 * PARTS
    below = (F.col(total) + 2 * F.col(vocabulary)).cast("decimal(38,0)")
    return F.lit(1) + F.call_function("div", above.cast("decimal(38,0)"), F.nullif(below, F.lit(0)))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def joint_divergence(weights: np.ndarray) -> np.ndarray:
    """The divergence of every two columns, summed over the rows.

    ``weights`` holds a row per term and a column per source. The levels of a column are its
    distinct weights. Columns are taken in tiles, so that no indicator matrix grows large.
    """
    n_terms, n_sources = weights.shape
    levels, places = zip(*[np.unique(weights[:, s], return_inverse=True) for s in range(n_sources)])
    tiles, first = [], 0
    for s in range(1, n_sources + 1):
        if s == n_sources or sum(map(len, levels[first : s + 1])) > LEVELS_AT_ONCE:
            starts = np.cumsum([0, *map(len, levels[first:s])])
            # float32 holds whole numbers up to 2**24 exactly, far above the number of terms.
            indicator = np.zeros((n_terms, starts[-1]), np.float32)
            for start, place in zip(starts, places[first:s]):
                indicator[np.arange(n_terms), start + place] = 1
            tiles.append((slice(first, s), starts[:-1], np.concatenate(levels[first:s]), indicator))
            first = s
    total = np.zeros((n_sources, n_sources), np.int64)
    for i, (rows, row_starts, p, a) in enumerate(tiles):
        for columns, column_starts, q, b in tiles[i:]:
            joint = (a.T @ b).astype(np.int64)
            apart, both = p[:, None] - q, p[:, None] + q
            priced = joint * (apart * apart // both)
            total[rows, columns] = np.add.reduceat(np.add.reduceat(priced, row_starts, 0), column_starts, 1)
            total[columns, rows] = total[rows, columns].T
    return total


def audit_sources(
    docs: DataFrame,
    least_docs: int = 10,
    ranks: int = 10,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """How far every source is from the others of its language, and by which terms.

    A language keeps the terms found in at least ``least_docs`` of its documents. Rows:
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, highest value first, then
    by item). Part ``pair`` has every other source of the language with the divergence of the two.
    Part ``term`` has the ``ranks`` terms that set a source apart most among those it uses more than
    its language does. NULL is read as an empty string in all three columns, so a missing source is a
    source; a source without terms is compared as well, and a language without kept terms gives
    zeros. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = new_work_dir(spark, "term-counts")
    of_term = Window.partitionBy("lang", "term")
    in_lang = {"lang_count": F.sum("count").over(of_term), "lang_docs": F.sum("docs").over(of_term)}
    with brief_shuffles(spark):
        counts = count_terms(docs, text, lang, source).withColumns(in_lang)
        counts.where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs").write.parquet(folder)
    used = spark.read.parquet(folder)
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    # Every kept term occurs in some source, and its rows share one count for the language.
    langs = used.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count("*").alias("terms")
    )
    groups = (
        docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))])
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "lang_total", "terms"])
        .checkpoint()
    )
    weighed = used.join(groups, ["lang", "source"]).withColumns(
        {"p": _weight("count", "total", "terms"), "q": _weight("lang_count", "lang_total", "terms")}
    )
    pairs = _source_pairs(groups, weighed)
    terms = weighed.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= ranks))


def _source_pairs(groups: DataFrame, weighed: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language, over all kept terms."""
    # Terms are dealt into blocks by hash, so a frequent language is spread over many tasks.
    n_blocks = F.ceil(F.col("terms") / TERMS_AT_ONCE)
    block = F.pmod(F.xxhash64("term"), n_blocks).cast("int").alias("block")
    present = weighed.select("lang", block, "term", "source", "p")
    absent = groups.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0), n_blocks.cast("int") - 1)).alias("block"), "source",
        _weight(F.lit(0), "total", "terms").alias("p"),
    )

    def compare(present: pd.DataFrame, absent: pd.DataFrame) -> pd.DataFrame:
        if present.empty:
            return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
        row, terms = pd.factorize(present["term"])
        absent = absent.sort_values("source")
        sources = absent["source"].to_numpy(object)
        weights = np.tile(absent["p"].to_numpy(np.int64), (len(terms), 1))
        weights[row, pd.Index(sources).get_indexer(present["source"])] = present["p"]
        value = sum(joint_divergence(weights[i : i + 2 * TERMS_AT_ONCE]) for i in range(0, len(terms), 2 * TERMS_AT_ONCE))
        one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
        return pd.DataFrame(
            {"lang": absent["lang"].iloc[0], "source": sources[one], "item": sources[other], "value": value[one, other]}
        )

    parts = (
        present.groupBy("lang", "block")
        .cogroup(absent.groupBy("lang", "block"))
        .applyInPandas(compare, "lang string, source string, item string, value long")
    )
    silent = groups.where("terms = 0").select("lang", "source")
    zeros = silent.join(silent.withColumnRenamed("source", "item"), "lang").where("source != item")
    every = parts.unionByName(zeros.withColumn("value", F.lit(0).cast("long")))
    total = every.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return total.select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def document_source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vocabulary of every source in ``documents`` against the other sources of its language."""
    return audit_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
