"""Writers for the published layouts of a report.

Every writer replaces its target directory whole (``mode("overwrite")``), so a
rerun never mixes old and new part files. Partitioned writes pin
``partitionOverwriteMode=static`` on the writer itself, without touching the
session: the whole directory is replaced and a partition value that disappeared
leaves no stale folder behind. Spark commits a job's files only when every task
has finished and then writes ``_SUCCESS``, so an interrupted write is never
marked complete. Partition folders on a file system that is mounted as local
are written beside the target and take its place when all are complete.

``files`` optionally fixes the number of part files (a shuffle); by default
the writers keep the input's partitioning, which adaptive execution has
already sized, and never force a single file.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# On a local disk Hadoop adds a checksum file to every file and starts a process to set its permissions. With
# a folder per value that takes a quarter of the time. Parquet pages hold checksums of their own.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_VALUES = "_partition_values"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _writer(df: DataFrame, files: int | None, by: Sequence[str] = ()) -> DataFrameWriter:
    if files is not None:
        df = df.repartition(files, *by) if by else df.repartition(files)
    return df.write.mode("overwrite")


def sink_csv(df: DataFrame, path: str, header: bool = False, files: int | None = None) -> None:
    """CSV without a header by default; NULL is an empty field."""
    _writer(df, files).option("header", header).csv(path)


def sink_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Parquet."""
    _writer(df, files).parquet(path)


def sink_orc(df: DataFrame, path: str, files: int | None = None) -> None:
    """ORC."""
    _writer(df, files).orc(path)


def sink_partitioned(df: DataFrame, path: str, cols: Sequence[str] | str, files: int | None = None) -> None:
    """Parquet with one directory per value of ``cols`` (nested in the given order).

    NULL values go to Hive's default partition folder. With ``files`` set, rows
    are hash-distributed on the partition columns first, so each partition
    folder gets its rows from few tasks.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    local = _local_path(df.sparkSession, path)
    if local is None:
        _write_partitioned(df, path, cols, files, "static")
    else:
        _replace_local_folders(df, path, local, cols, files)


def _local_path(spark: SparkSession, path: str) -> str | None:
    """Where the machines find ``path`` among their own files; None if it is on other storage."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _replace_local_folders(df: DataFrame, path: str, local: str, cols: list[str], files: int | None) -> None:
    """Write partition folders as plain files.

    Hadoop starts two processes for every folder on a local disk, to set permissions. With a folder for
    each of many values, that and the set-up of Spark's writer take nearly all the time.
    """
    # The values as Spark names folders by them; NULL and empty text share a folder.
    values = F.concat_ws("\0", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    rows = df.withColumn(_VALUES, values)
    rows = rows if files is None else rows.repartition(files, _VALUES)
    rows = rows.sortWithinPartitions(_VALUES).drop(*cols)
    draft = f"{os.path.dirname(local)}/_{os.path.basename(local)}-{uuid.uuid4().hex}"
    os.makedirs(draft)
    try:
        written = rows.mapInArrow(lambda batches: _write_folders(batches, draft, cols), "folders long")
        written.write.format("noop").mode("overwrite").save()
        open(f"{draft}/_SUCCESS", "w").close()
        # Spark empties the target; a folder can take the place of an empty one in a single step.
        emptied = df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        emptied.option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path)
        os.rename(draft, local)
    except BaseException:
        shutil.rmtree(draft, ignore_errors=True)
        raise


def _write_folders(batches: Iterator[pa.RecordBatch], root: str, cols: list[str]) -> Iterator[pa.RecordBatch]:
    """Write rows, sorted by their partition values, to a file in the folder of each value."""
    task = TaskContext.get()
    name = f"part-{task.partitionId():05d}.parquet"
    count = 0
    for values, pieces in groupby(_pieces(batches), key=lambda piece: piece[0]):
        parts = zip(cols, values.split("\0"))
        folder = "/".join([root, *(f"{_folder_text(c)}={_folder_text(v) or _NULL_FOLDER}" for c, v in parts)])
        os.makedirs(folder, exist_ok=True)
        # A repeated task replaces the file as a whole.
        unfinished = f"{folder}/_{task.taskAttemptId()}-{name}"
        first = next(pieces)
        with pq.ParquetWriter(unfinished, first[1].schema) as writer:
            for _, rows in chain([first], pieces):
                writer.write_batch(rows)
        os.replace(unfinished, f"{folder}/{name}")
        count += 1
    yield pa.RecordBatch.from_pydict({"folders": [count]})


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Runs of rows with the same partition values."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column(_VALUES))
        rows, start = batch.drop_columns([_VALUES]), 0
        for values, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield values, rows.slice(start, end - start)
            start = end


def _folder_text(text: str) -> str:
    """Text as it stands in the names of partition folders."""
    return re.sub(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", text)


def _write_partitioned(df: DataFrame, path: str, cols: list[str], files: int | None, mode: str) -> None:
    writer = _writer(df, files, cols).options(**_NO_CHECKSUM_FILES)
    writer.option("partitionOverwriteMode", mode).partitionBy(*cols).parquet(path)


def update_partitioned(df: DataFrame, before: DataFrame, path: str, cols: Sequence[str], files: int | None = None) -> None:
    """Bring a directory that holds the rows ``before`` to those of ``df``, writing only folders that differ.

    If a partition value has disappeared, the whole directory is replaced.
    """
    cols = list(cols)
    sides = df.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(-1)))
    rows = sides.groupBy(*df.columns).agg(F.sum("side").alias("more"), F.max("side").alias("side"))
    values = rows.groupBy(*cols).agg(F.max(F.col("more") != 0).alias("differs"), F.max("side").alias("side"))
    with cached(values.where("differs")) as differing:
        if differing.where("side < 0").isEmpty():
            same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols]
            changed = df.alias("a").join(differing.alias("b"), same, "left_semi")
            _write_partitioned(changed, path, cols, files, "dynamic")
        else:
            sink_partitioned(df, path, cols, files)


def sink_partitioned_nested(df: DataFrame, path: str, cols: Sequence[str] = ("year", "month")) -> None:
    """Parquet in nested folders, e.g. ``year=2022/month=7``."""
    sink_partitioned(df, path, list(cols))


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark lists many folders in a few tasks for each core.

    By default it starts up to 10,000 tasks, which take longer to set up than to list their folders.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_published(
    spark: SparkSession, path: str, layout: str, schema: StructType, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a published layout back with the report's schema and column order.

    Partition values are folder names, so a boolean or numeric partition column
    would otherwise come back as text; the explicit schema restores its type.
    """
    names = [f.name for f in schema.fields]
    if layout == "csv":
        return spark.read.schema(schema).csv(path)
    if layout == "parquet":
        return spark.read.parquet(path).select(*names)
    if layout == "orc":
        return spark.read.orc(path).select(*names)
    if layout == "partitioned":
        data = [f for f in schema.fields if f.name not in partition_cols]
        parts = [schema[c] for c in partition_cols]
        with _few_listing_tasks(spark):
            return spark.read.schema(StructType(data + parts)).parquet(path).select(*names)
    raise ValueError(f"unknown layout {layout!r}")


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for several actions and release it afterwards, even on error.

    A lost executor only loses cached blocks; Spark recomputes them from the
    plan, so the result stays correct.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
