"""List the workbooks in a feed's drop folder, and read and archive them in parallel across the cluster."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    least,
    lit,
    pmod,
    timestamp_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendfeed.functions.dates import to_utc_ntz
from lendfeed.sources.folder import Folder
from lendfeed.sources.xlsx import Workbook

# Compressed bytes read per task. A workbook decompresses to about ten times its size.
MIN_TASK_BYTES = 64 * 1024
MAX_TASK_BYTES = 32 * 1024 * 1024
MAX_TASKS_PER_FILE = 32

# Estimated cost of opening a workbook, as the number of bytes that could be parsed in the same time.
_OPEN_COST_BYTES = 1024

LISTING_SCHEMA = "stored_as string, modified_micros long, stored_bytes long"
_BLOCK_SCHEMA = (
    "sheet_no int, sheet_name string, header array<string>, "
    "rows array<struct<row_no: int, cells: array<string>>>, problem string"
)


class ListedFile(NamedTuple):
    """An entry in a storage listing. Modification time and size distinguish deliveries with the same name."""

    stored_as: str
    modified_micros: int
    stored_bytes: int


class DropFolder:
    """A drop folder and the processed folder where its files are archived after loading.

    All files are included, even empty files and names starting with ``_`` or ``.``, which Spark's built-in sources
    skip. Subfolders are ignored unless ``recursive`` is set, so a file can be excluded by moving it into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        processed_location: str,
        recursive: bool = False,
    ):
        self.spark = spark
        self.recursive = recursive
        self.folder = Folder.at(spark, location)
        self.processed = Folder.at(spark, processed_location)
        if f"{self.processed.uri}/".startswith(f"{self.folder.uri}/"):
            raise ValueError("the processed folder must lie outside the drop folder")
        if not self.folder.shares_store_with(self.processed):
            raise ValueError(
                "the processed folder must be in the same file system or bucket as the drop folder"
            )

    def list_files(self) -> list[ListedFile]:
        """List files directly from storage. A missing folder raises instead of being treated as empty."""
        entries = self.folder.entries(self.recursive)
        if not entries and not self.folder.has(""):
            raise FileNotFoundError(f"there is no drop folder {self.folder.uri}")
        return [
            ListedFile(path, file.mtime_ns // 1000, file.size)
            for path, file in entries.items()
            if file.is_file
        ]

    def files(self) -> DataFrame:
        """Return the current file listing as a DataFrame."""
        schema = StructType.fromDDL(LISTING_SCHEMA)
        listing = pa.Table.from_pylist(
            [file._asdict() for file in self.list_files()], to_arrow_schema(schema)
        )
        return self.describe(self.spark.createDataFrame(listing, schema))

    def describe(self, listing_df: DataFrame) -> DataFrame:
        """Convert a storage listing to the file metadata columns used by the jobs.

        Validation uses path, modification_time and length, while reads use stored_as and stored_bytes. The two sets
        differ only when the folder holds copies of files that were listed elsewhere.
        """
        return listing_df.select(
            col("stored_as").alias("path"),
            to_utc_ntz(timestamp_micros("modified_micros")).alias("modification_time"),
            col("stored_bytes").alias("length"),
            "stored_as",
            "stored_bytes",
        )

    def read_blocks(
        self, files_df: DataFrame, wanted: Column | None = None
    ) -> DataFrame:
        """Read workbooks into blocks of rows: the columns of ``files_df`` plus sheet_no, sheet_name, header and rows.

        Only files matching ``wanted`` are opened. Every file, opened or not, also yields at least one trailer record
        with no sheet. If the file could not be fully read, the trailer's ``problem`` column holds the error.

        Only the listing is shuffled; tasks open the files themselves. A file larger than the target task size is
        split across several tasks, with its blocks assigned round-robin.
        """
        cost = col("stored_bytes") + _OPEN_COST_BYTES
        if wanted is not None:
            cost = when(wanted, cost).otherwise(0)
        schema = StructType(
            [*files_df.schema.toNullable(), *StructType.fromDDL(_BLOCK_SCHEMA)]
        )
        folder = self.folder
        arrow_schema = to_arrow_schema(schema)

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                record
                for batch in batches
                for file in batch.to_pylist()
                for record in _read_file_records(folder, file)
            )
            for output_batch in _batch_records(records):
                yield pa.RecordBatch.from_pylist(output_batch, arrow_schema)

        return _partition_files_by_cost(files_df.withColumn("cost", cost)).mapInArrow(
            read_partition, schema
        )

    def archive(self, files_df: DataFrame) -> None:
        """Move files to the processed folder. ``files_df`` must be materialized, not a live listing of the folder."""
        folder = self.folder
        processed_folder = self.processed
        paths_df = files_df.select("stored_as").repartition(
            self.spark.sparkContext.defaultParallelism
        )
        for_each_file(
            paths_df, lambda stored_as: folder.move(stored_as, processed_folder)
        )


def _partition_files_by_cost(files_df: DataFrame) -> DataFrame:
    """Partition files into tasks of roughly equal ``cost`` in bytes, with one row per file split (``share``).

    Each file's offset is a prefix sum of the costs, and each task covers an equal range of offsets. To avoid a global
    sort, files are hashed into buckets, and each bucket's offset is the total cost of the preceding buckets.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    files_df = files_df.withColumn("bucket", pmod(F.hash("path"), lit(parallelism)))
    bucket_costs = dict(files_df.groupBy("bucket").sum("cost").collect())
    *bucket_offsets, total_bytes = accumulate(
        (bucket_costs.get(bucket, 0) for bucket in range(parallelism)), initial=0
    )
    task_bytes = min(
        max(math.ceil(total_bytes / parallelism), MIN_TASK_BYTES), MAX_TASK_BYTES
    )

    bucket_offset = expr(f"array({', '.join(map(str, bucket_offsets))})[bucket]")
    file_offset = (
        bucket_offset
        + F.sum("cost").over(Window.partitionBy("bucket").orderBy("path"))
        - col("cost")
    )
    num_splits = least(ceil(col("cost") / task_bytes), lit(MAX_TASKS_PER_FILE))
    split_midpoint = expr("start + (share + 0.5) * cost / greatest(shares, 1)")
    return (
        files_df.withColumns({"start": file_offset, "shares": num_splits})
        .withColumn("share", expr("explode(sequence(0, greatest(shares - 1, 0)))"))
        .repartitionById(
            max(1, math.ceil(total_bytes / task_bytes)),
            (split_midpoint / task_bytes).cast("int"),
        )
    )


def for_each_file(files_df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` on the executors with each row as keyword arguments. It must be idempotent, as tasks may retry.

    Unlike ``foreach``, this reuses the Python workers that parse the workbooks instead of starting new ones.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                action(**file)
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df.mapInArrow(process_partition, "files long").write.format("noop").mode(
        "append"
    ).save()


def _read_file_records(folder: Folder, file: dict) -> Iterator[dict]:
    """Yield the blocks of one file split, followed by a trailer record. A file with no splits is not opened."""
    if not file["shares"]:
        yield file
        return
    # Fetch before parsing, so other storage errors trigger a task retry instead of marking the file as unreadable.
    try:
        content = folder.read(file["stored_as"])
    except FileNotFoundError:
        yield file | {"problem": "the file has gone since it was listed"}
        return
    try:
        for block in Workbook(content).blocks(file["share"], file["shares"]):
            yield file | block
    except MemoryError:
        raise
    except Exception as error:
        yield file | {"problem": f"{type(error).__name__}: {error}"}
    else:
        yield file


def _batch_records(
    records: Iterable[dict], rows_per_batch: int = 2000
) -> Iterator[list[dict]]:
    """Group blocks from small sheets to amortize the fixed overhead of each Arrow batch."""
    batch, num_rows = [], 0
    for record in records:
        batch.append(record)
        num_rows += 1 + len(record.get("rows", ()))
        if num_rows >= rows_per_batch:
            yield batch
            batch, num_rows = [], 0
    if batch:
        yield batch
