"""Each export layout reads back equal to its report."""

from __future__ import annotations

import datetime
import os

import pytest
from shelfstat.sinks.writers import read_published, sink_partitioned, update_partitioned
from tests.oracle import assert_same_rows, spark_rows


def _folders(path):
    return {name: os.listdir(f"{path}/{name}") for name in os.listdir(path) if "=" in name}


def test_a_partition_folder_holds_a_single_file(spark, scratch_dir):
    sink_partitioned(spark.range(5).selectExpr("id", "id / 4 AS part"), scratch_dir, "part", files=2)
    assert len(_folders(scratch_dir)) == 5
    assert all(len(files) == 1 for files in _folders(scratch_dir).values())


def test_folders_are_written_without_a_process_for_each(spark, scratch_dir):
    def started():
        with open("/proc/stat") as stat:
            return next(int(line.split()[1]) for line in stat if line.startswith("processes"))

    before = started()
    sink_partitioned(spark.range(2000).selectExpr("id", "id / 4 AS part"), scratch_dir, "part", files=4)
    assert started() - before < 2000
    assert len(_folders(scratch_dir)) == 2000


def test_partition_values_of_all_kinds_read_back(spark, scratch_dir):
    schema = "value array<string>, name string, day date, flag boolean, amount double"
    rows = [
        (["a", None], "50% / a=b: {x} [y]^ \\ '\"?*#", datetime.date(2012, 2, 3), True, -0.5),
        (None, "春 眠", None, False, 1e300),
        ([], None, datetime.date(1, 1, 1), None, None),
        (["b"], "tab\tand\nline", None, None, float("nan")),
    ]
    table = spark.createDataFrame(rows * 3, schema)
    sink_partitioned(table, scratch_dir, ["name", "day", "flag", "amount"])
    back = spark.read.schema(schema).parquet(scratch_dir).select(table.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


def test_a_failed_write_leaves_the_earlier_folders(spark, scratch_dir):
    folder = f"{scratch_dir}/table"
    sink_partitioned(spark.range(5).selectExpr("id", "id AS part"), folder, "part")
    failing = spark.range(9).selectExpr("id", "IF(id = 8, CAST(raise_error('made to fail') AS BIGINT), id) AS part")
    with pytest.raises(Exception, match="made to fail"):
        sink_partitioned(failing, folder, "part")
    assert spark.read.parquet(folder).count() == 5
    assert os.listdir(scratch_dir) == ["table"]


def test_many_folders_are_listed_in_few_tasks(spark, scratch_dir):
    table = spark.range(300).selectExpr("id", "id AS part")
    sink_partitioned(table, scratch_dir, "part", files=2)
    sc, group = spark.sparkContext, "listing of many folders"
    sc.setJobGroup(group, group)
    try:
        back = read_published(spark, scratch_dir, "partitioned", table.schema, ["part"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [status.getStageInfo(i) for job in status.getJobIdsForGroup(group) for i in status.getJobInfo(job).stageIds]
    assert 0 < sum(stage.numTasks for stage in stages) <= 4 * sc.defaultParallelism
    assert_same_rows(spark_rows(back), spark_rows(table))


def test_updated_partitions_equal_a_full_write(spark, scratch_dir):
    schema = "part double, value long"
    table = lambda rows: spark.createDataFrame(rows, schema)
    before = [(None, 1), (0.5, 1), (0.5, 1), (1.5, 2)]
    sink_partitioned(table(before), scratch_dir, "part")
    # A new value, a changed NULL one, and one copy less; then a value that has disappeared.
    for rows in ([(None, 2), (0.5, 1), (1.5, 2), (2.5, None)], [(None, 2), (1.5, 3)]):
        update_partitioned(table(rows), table(before), scratch_dir, ["part"], files=2)
        back = spark.read.schema(schema).parquet(scratch_dir).select("part", "value")
        assert_same_rows(spark_rows(back), spark_rows(table(rows)))
        before = rows
    assert len(_folders(scratch_dir)) == 2
