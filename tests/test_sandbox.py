"""Test replaying a table as a stream of micro-batches."""

import time
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, udf

from lendfeed.queries.sandbox import Sandbox
from lendfeed.streaming.runner import start_stream

ROWS = 90_000


def test_task_writes_micro_batch_files_before_reading_all_rows(
    spark, tmp_path, monkeypatch
):
    sandbox = Sandbox(spark, str(tmp_path))
    folder = sandbox.scratch.folder

    @udf("int")
    def wait_for_output_files(row_id):
        """Block on the last row until three Parquet files exist or the timeout expires, and return the count seen."""
        file_count, deadline = 0, time.monotonic() + 20
        while row_id == ROWS - 1 and file_count < 3 and time.monotonic() < deadline:
            time.sleep(0.05)
            file_count = sum(
                name.endswith(".parquet") for name in folder.entries(recursive=True)
            )
        return file_count

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            tuple(
                batch_df.agg(collect_set(batch_key), count("*"), F.max("files")).first()
            )
        )

    source_df = spark.range(ROWS, numPartitions=1).withColumn(
        "files", wait_for_output_files("id")
    )
    monkeypatch.setattr(sandbox, "read", lambda _: source_df)
    batch_key, batch_stats = col("id") % 3, []
    sandbox.stream(
        "txn_rows",
        batch_key,
        partial(start_stream, apply=record_batch_stats, checkpoint=sandbox.checkpoint),
    )
    assert batch_stats == [
        ([0], ROWS // 3, 0),
        ([1], ROWS // 3, 0),
        ([2], ROWS // 3, 3),
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
