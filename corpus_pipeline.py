"""Prepare a corpus for training: five stages from raw documents to a weighted mix.

Run it with ``spark-submit corpus_pipeline.py INPUT OUTPUT``, where INPUT holds the tables
``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.benchmark_leaks import drop_leaking_documents
from shelfstat.llm.line_dedup import drop_repeated_lines
from shelfstat.llm.quality_rules import keep_good_documents
from shelfstat.llm.shingle_join import keep_one_of_similar
from shelfstat.llm.source_mix import keep_mixed
from shelfstat.workspace import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of texts that resemble a line of an earlier document."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_similar(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weigh the sources; ``copies`` tells how often training reads a document."""
    return keep_mixed(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written out before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


if __name__ == "__main__":
    source, target = sys.argv[1:]
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, source).write.parquet(target)
    session.stop()
