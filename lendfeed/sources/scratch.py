"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lendfeed.session import overriding
from lendfeed.sources.folder import Folder

ROWS_PER_TASK = 500_000

_TASK_SIZING_LOCK = Lock()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="lendfeed-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class ScratchFolder:
    """A new folder of one run's own under ``spark.checkpoint.dir``.

    Used in a ``with`` block it is removed at the end. Otherwise it stays, for results that are read later.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = (
            Folder.at(spark, _get_checkpoint_root(spark))
            / f"lendfeed-{uuid.uuid4().hex}"
        )

    def keep(self, df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage and giving the planner size statistics."""
        location = (self.folder / uuid.uuid4().hex).uri
        options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        df.write.options(**options).parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder.uri)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize an input to a lazy result. Cleanup is left to the checkpoint directory's retention policy."""
    return ScratchFolder(df.sparkSession).keep(df)


def materialize_in_small_tasks(
    df: DataFrame, input_row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Materialize ``df`` with about ``rows_per_task`` input rows per scan and shuffle task.

    Spark sizes tasks by compressed bytes, which makes them far too large when they hold nearly every input row in
    memory, as when grouping by high-cardinality keys. Scan tasks still read whole Parquet row groups.
    """
    spark = df.sparkSession
    num_partitions = str(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(input_row_count / rows_per_task),
        )
    )
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        # Prevent AQE from coalescing the shuffle partitions back into large ones.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    with _TASK_SIZING_LOCK, overriding(spark, settings):
        return materialize(df)


def materialize_in_small_splits(df: DataFrame) -> DataFrame:
    """Like ``materialize_in_small_tasks``, but size tasks by bytes to avoid counting the input first.

    When collecting sets for many keys, each task sorts all of its input rows. Small splits keep that sort small.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    with _TASK_SIZING_LOCK, overriding(df.sparkSession, settings):
        return materialize(df)
