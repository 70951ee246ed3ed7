"""An isolated environment for running jobs on a dataset without modifying it.

A dataset holds the existing tables and the pending deliveries as Parquet. The sandbox provides what a job has in
production: a warehouse seeded with those tables, a real drop folder, a receiver, and a streaming source.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, sha2, when, width_bucket
from pyspark.sql.streaming import StreamingQuery

from lendfeed.operators.workbooks import FeedRules, loan_rules, txn_rules
from lendfeed.plans.intake import IntakeResult, ingest_files
from lendfeed.plans.steps import Step, StepListener
from lendfeed.session import run_in_parallel, overriding
from lendfeed.sinks.receivers import FolderReceiver
from lendfeed.sources.control import read_watermark
from lendfeed.sources.dataset import read_table, table_location
from lendfeed.sources.drop_folder import DropFolder, for_each_file
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.warehouse import Warehouse

# Default processing date for a dataset's pending deliveries.
RUN_DATE = date(2025, 4, 1)

# Matches relative paths that are portable across file systems and safe from path traversal.
_SAFE_PATH_PATTERN = r"\A(?:[\w -]{1,100}/){0,8}[\w ()~$.-]{0,200}\.\w{1,9}\z"

# Parquet row group size: a task's write buffer per micro-batch, and the smallest unit a streaming task can read.
_MICRO_BATCH_ROW_GROUP_BYTES = 8 * 1024 * 1024

_MICRO_BATCH_LOCK = Lock()


class TableBackedDropFolder(DropFolder):
    """A drop folder populated from a table of workbooks.

    Rewriting a file loses its arrival time and listed size, so this metadata comes from the table. So does the
    original path: a file with an unsafe path, which could allow path traversal, is stored under the path's hash.
    """

    def __init__(self, workbooks_df: DataFrame, location: str, processed_location: str):
        super().__init__(
            workbooks_df.sparkSession, location, processed_location, recursive=True
        )
        self.folder.create()
        storage_path = when(
            col("path").rlike(_SAFE_PATH_PATTERN), col("path")
        ).otherwise(sha2("path", 256))
        self.workbooks = workbooks_df.withColumn("stored_as", storage_path)

    def deliver(self, predicate: Column | None = None) -> None:
        """Write the files to the drop folder, optionally filtered by ``predicate``."""
        folder = self.folder

        def write_file(stored_as: str, content: bytes | None) -> None:
            folder.write(stored_as, content or b"")

        files_df = (
            self.workbooks if predicate is None else self.workbooks.filter(predicate)
        )
        for_each_file(files_df.select("stored_as", "content"), write_file)

    def describe(self, listing_df: DataFrame) -> DataFrame:
        metadata_df = super().describe(listing_df)
        return (
            metadata_df.select("stored_as", "stored_bytes")
            .join(self.workbooks, "stored_as")
            .select(metadata_df.columns)
        )


class Sandbox:
    """A new warehouse under the checkpoint folder, with ``seed_tables`` initialized from the dataset.

    With ``in_catalog``, the tables are copied into a new schema in the session catalog, also stored in the sandbox.
    """

    def __init__(
        self,
        spark: SparkSession,
        sf_dir: str,
        *seed_tables: str,
        in_catalog: bool = False,
    ):
        self.spark = spark
        self.sf_dir = sf_dir
        self.scratch = ScratchFolder(spark)
        self.warehouse = Warehouse(
            spark,
            self._location("warehouse"),
            self._new_schema() if in_catalog else None,
        )
        self.checkpoint = self._location("checkpoint")
        if seed_tables:
            run_in_parallel(
                spark,
                *[partial(self._start_table, table_name) for table_name in seed_tables],
            )

    def _new_schema(self) -> str:
        schema_name = f"lendfeed_sandbox_{uuid.uuid4().hex}"
        location = self._location("catalog").replace("'", "\\'")
        self.spark.sql(f"CREATE SCHEMA {schema_name} LOCATION '{location}'")
        return schema_name

    def _start_table(self, name: str) -> None:
        if name == "loan_control":
            if watermark := self.watermark():
                self.warehouse.loan_control.write(watermark, "sandbox")
        elif self.warehouse.schema:
            self.warehouse.tables[name].adopt(table_location(self.sf_dir, name))
        else:
            self.warehouse.tables[name].adopt(
                table_location(self.sf_dir, name), as_declared=True
            )

    def _location(self, name: str) -> str:
        return (self.scratch.folder / name).uri

    def read(self, name: str) -> DataFrame:
        """Read a table from the source dataset, unaffected by any job run."""
        return read_table(self.spark, self.sf_dir, name)

    def watermark(self) -> date | None:
        """Return the source dataset's watermark, unaffected by any job run."""
        return read_watermark(self.read("loan_control"))

    def receiver(self) -> FolderReceiver:
        """Return a receiver that writes exports to a sandbox folder."""
        return FolderReceiver(self.scratch.folder / "delivered")

    def empty_drop_folder(self, name: str) -> TableBackedDropFolder:
        """Create a drop folder backed by a workbook table, without delivering any files yet."""
        return TableBackedDropFolder(
            self.read(name),
            self._location(f"drop/{name}"),
            self._location(f"processed/{name}"),
        )

    def drop_folder(self, name: str) -> TableBackedDropFolder:
        """Create a drop folder populated with all files from a workbook table."""
        drop_folder = self.empty_drop_folder(name)
        drop_folder.deliver()
        return drop_folder

    def txn_intake(self, run_date: date) -> IntakeResult:
        """Validate and parse all transaction workbooks without loading them."""
        drop_folder = self.drop_folder("txn_workbooks")
        return ingest_files(
            drop_folder,
            drop_folder.files(),
            txn_rules(run_date),
            self.warehouse.txn_files.checked,
            self.scratch,
        )

    def loan_intake(self, rules: FeedRules | None = None) -> IntakeResult:
        """Validate and parse all loan workbooks without loading them. ``rules`` defaults to the loan job's rules."""
        drop_folder = self.drop_folder("loan_workbooks")
        rules = rules or loan_rules(self.watermark())
        return ingest_files(
            drop_folder,
            drop_folder.files(),
            rules,
            self.warehouse.loan_files.checked,
            self.scratch,
        )

    def stream(
        self,
        name: str,
        order_by: Column,
        start_query: Callable[[DataFrame], StreamingQuery],
        num_batches: int = 3,
    ) -> None:
        """Replay a table as micro-batches in ascending ``order_by`` order, restarting the streaming query for each.

        Rows with the same ``order_by`` value share a batch, and nulls go in the first batch.
        """
        source_df = self.read(name)
        sort_key = order_by.cast("double")
        bucket = width_bucket(
            sort_key,
            source_df.agg(F.min(sort_key)).scalar(),
            source_df.agg(F.max(sort_key)).scalar(),
            num_batches,
        )
        pending_folder = self.scratch.folder / "waiting"
        input_folder = self.scratch.folder / "arrived"
        batched_df = source_df.withColumn(
            "portion", least(coalesce(bucket, lit(1)), lit(num_batches))
        )
        writer = batched_df.write.option(
            "parquet.block.size", _MICRO_BATCH_ROW_GROUP_BYTES
        ).partitionBy("portion")
        # Allow more concurrent writers than batches, or each task buffers all its rows to sort by the partition column.
        with _MICRO_BATCH_LOCK, overriding(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)},
        ):
            writer.parquet(pending_folder.uri)

        input_folder.create()
        stream_df = (
            self.spark.readStream.schema(source_df.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_folder.uri)
        )
        for batch_number in range(1, num_batches + 1):
            pending_folder.move(f"portion={batch_number}", input_folder)
            start_query(stream_df).awaitTermination()


class _InjectedFailure(Exception):
    pass


@contextmanager
def stopping_after(last_step: Step) -> Iterator[StepListener]:
    """Yield a step listener that aborts the job and exits the ``with`` block after ``last_step``, to test restarts."""

    def inject_failure(step: Step) -> None:
        if step == last_step:
            raise _InjectedFailure(step)

    with suppress(_InjectedFailure):
        yield inject_failure
