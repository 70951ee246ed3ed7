import time

import pytest

from lendfeed.session import run_in_parallel, overriding


def test_run_in_parallel_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_in_parallel(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, slow_action)
    assert completed


def test_overridden_conf_is_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    with overriding(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
    assert {name: spark.conf.get(name, None) for name in overrides} == original_conf
