"""Tests that stages which buffer their input scale by task count rather than task size."""

import uuid

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from lendfeed.analytics.deliveries import txn_cell_quality
from lendfeed.session import overriding
from lendfeed.sources.scratch import ScratchFolder, materialize_in_small_splits

MAX_ROWS_PER_TASK = 500_000


@pytest.fixture
def task_counts(spark):
    """Yield a function that runs an action and returns its result and the task count per stage."""

    def run_and_count_tasks(action):
        job_group_id = uuid.uuid4().hex
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        result = action()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return result, [
            tracker.getStageInfo(stage_id).numTasks
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    yield run_and_count_tasks
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_cell_quality_sizes_tasks_by_row_count_regardless_of_compression(
    spark, task_counts
):
    min_tasks = 2 * spark.sparkContext.defaultParallelism
    row_count = min_tasks * MAX_ROWS_PER_TASK
    input_df = spark.range(row_count, numPartitions=4 * min_tasks).select(
        lit(1).alias("sheet_id"),
        (col("id") % 100).cast("string").alias("mt_acct"),
        when(col("id") % 2 == 0, "-1").alias("txn_amount"),
        lit("11").alias("emi_prop_decile"),
    )
    with ScratchFolder(spark) as scratch, overriding(
        spark, {"spark.sql.files.openCostInBytes": "0"}
    ):
        cells_df = scratch.keep(input_df)
        conf_before = spark.conf.getAll
        sheet_metrics, tasks_per_stage = task_counts(
            lambda: txn_cell_quality(cells_df).collect()
        )
        assert spark.conf.getAll == conf_before
    assert list(map(tuple, sheet_metrics)) == [
        (1, row_count, 0, row_count // 2, 0, row_count // 2, row_count, row_count - 100)
    ]
    assert max(tasks_per_stage) >= min_tasks


def test_small_splits_distribute_one_file_across_tasks_and_restore_conf(
    spark, task_counts
):
    numbers_df = spark.range(2_500_000, numPartitions=1).select(
        xxhash64("id").alias("number")
    )
    with ScratchFolder(spark) as scratch, overriding(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ):
        input_20mb_df = scratch.keep(numbers_df, row_group_bytes=1024 * 1024)
        conf_before = spark.conf.getAll
        materialized_df, tasks_per_stage = task_counts(
            lambda: materialize_in_small_splits(input_20mb_df)
        )
        assert spark.conf.getAll == conf_before
    assert (materialized_df.count(), tasks_per_stage) == (2_500_000, [3])
