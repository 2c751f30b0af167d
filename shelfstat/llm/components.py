"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.workspace import checkpoint_root


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component: ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Each round moves links towards smaller nodes,
    first from larger neighbours and then from smaller ones, until every node links to the
    smallest of its component. Long chains shrink fast, and a node with very many links
    costs one partial minimum per task and a join that Spark can split.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.where("b > a")
            .join(_least_neighbour(both), "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        least = _least_neighbour(larger)
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )
        seen = state
