"""Shared working folders for jobs that must write intermediate or final data.

Jobs that cut lineage, keep streaming progress or publish outputs without an
explicit location use a folder under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage. Only when
the session names none does the library fall back to a folder under the
session's warehouse directory, and it records that choice as the session's
checkpoint directory so that ``DataFrame.checkpoint`` works as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_made_here: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        on_one_machine = sc.master.startswith("local") and not sc.master.startswith("local-cluster")
        if not on_one_machine and (":" not in warehouse or warehouse.startswith("file:")):
            raise ValueError(
                "spark.checkpoint.dir is not set and the warehouse is a local folder, which the "
                "machines of a cluster do not share; set spark.checkpoint.dir to shared storage"
            )
        configured = f"{warehouse.rstrip('/')}/_shelfstat_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run of one job."""
    folder = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    _made_here.add(folder)
    return folder


def remove_work_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``new_work_dir`` named in this process, once its results are no longer read."""
    if folder not in _made_here:
        raise ValueError(f"{folder} is not a work folder of this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _made_here.discard(folder)


def stored(df: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table, by default in a fresh work folder, and read it back."""
    folder = folder or new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)
