"""Directory-based Parquet tables for logs, streaming state and warehouses without a catalog.

Overwriting a Parquet directory deletes it first, so a job cannot overwrite its own input. Instead, each write is a
plain ``DataFrame.write`` to a new numbered directory, committed by a marker file::

    snapshot_history/write=000001-dates/file_date=2025-03-30/part-....parquet
    snapshot_history/write=000001-dates/_DONE

A table consists of its latest full snapshot plus all later commits, discovered with a single listing. Nothing is
deleted, so a DataFrame read before a write can still be recomputed afterwards. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from lendfeed.functions.dates import is_in_dates
from lendfeed.sources.dataset import create_empty_df, read_external, cast_to_schema
from lendfeed.sources.folder import Folder

_DONE = "_DONE"
_ADOPTED = "_ADOPTED"
_ADDED_COLUMNS = "_ADDED_COLUMNS"
_WRITE_FOLDER_PATTERN = re.compile(r"write=(\d+)-(whole|append|dates|upsert)(?:-(.+))?")

# Compaction is due when incremental writes exceed both this size and half the base size, or writes exceed this count.
MIN_COMPACTED_BYTES = 1024 * 1024
MAX_PENDING_WRITES = 250


class _Write(NamedTuple):
    number: int
    kind: str
    label: str | None
    folder: str
    entries: set[str]
    size: int


class Table:
    """A table that supports appends and full overwrites. It reads as empty until the first write.

    Writes match columns by name and return the written rows. Columns outside the table schema, such as row IDs,
    are kept in the files for auditing but excluded from ``read``. A ``label`` acts as an idempotency key:
    repeating a labeled write returns the originally written rows, so micro-batches are safe to replay.
    """

    partition_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: Folder, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def exists(self) -> bool:
        return self.version() != ""

    def version(self) -> str:
        """Return a version identifier that changes with every write."""
        writes = self._live_writes()
        return (
            writes[-1].folder
            if writes
            else _ADOPTED if self.folder.has(_ADOPTED) else ""
        )

    def adopt(self, source: str, as_declared: bool = False) -> None:
        """Initialize the table from a Parquet path or catalog table, which is read in place and never modified.

        Source columns are validated now and cast on every read. Set ``as_declared`` to skip both for Parquet data
        known to match the declared schema.
        """
        if self.exists():
            raise ValueError(f"{self.folder.uri} already holds a table")
        record = {
            "source": Folder.at(self.spark, source).uri if "/" in source else source,
            "as_declared": as_declared,
        }
        self._read_source(**record)
        self.folder.write(_ADOPTED, json.dumps(record).encode())

    def added_columns(self) -> StructType:
        """Return the columns added to the declared schema through schema evolution."""
        schema_json = self.folder.read_json(_ADDED_COLUMNS)
        return StructType.fromJson(schema_json) if schema_json else StructType()

    def add_columns(self, columns: StructType) -> None:
        """Add any missing columns to the table. They are null for existing rows and rows written without them."""
        added_schema = self.added_columns()
        if new_fields := [
            field
            for field in columns
            if field.name not in self.schema.names + added_schema.names
        ]:
            self.folder.write(
                _ADDED_COLUMNS, StructType([*added_schema, *new_fields]).json().encode()
            )

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        writes = self._live_writes()
        return self._combine(self._adopted_rows(writes), writes)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return self._write(df, "append", label)

    def replace(self, df: DataFrame) -> DataFrame:
        return self._write(df, "whole")

    def compact(self) -> None:
        """Rewrite the table's columns as one full snapshot, independent of earlier writes and any adopted source."""
        self.replace(self.read())

    def is_fragmented(self) -> bool:
        """Return whether enough has changed since the last full snapshot to justify compaction."""
        writes = self._live_writes()
        new_size = sum(write.size for write in writes[1:])
        return len(writes) > MAX_PENDING_WRITES or (
            new_size > MIN_COMPACTED_BYTES and 2 * new_size > writes[0].size
        )

    def written(self, label: str | None) -> DataFrame | None:
        """Return the rows committed under ``label``, or None if there is no such write."""
        write = _find_committed_write(self._started_writes(), label)
        return self._scan([write.folder]) if write else None

    def live_folders(self) -> list[str]:
        """List the directories that ``read`` scans. The rest hold old versions or failed writes and can be expired."""
        return self._folders(self._live_writes())

    def audit_trail(self, extra_columns_ddl: str) -> DataFrame:
        """Read the written rows with undeclared columns stored alongside them, such as ``row_id bigint``."""
        return self._scan(
            self.live_folders(),
            StructType([*self.schema, *StructType.fromDDL(extra_columns_ddl)]),
        )

    def _combine(self, adopted_df: DataFrame | None, writes: list[_Write]) -> DataFrame:
        written_df = self._scan(self._folders(writes))
        return (
            written_df
            if adopted_df is None
            else written_df.unionByName(adopted_df, allowMissingColumns=True)
        )

    def _folders(self, writes: list[_Write]) -> list[str]:
        return [write.folder for write in writes]

    def _started_writes(self) -> list[_Write]:
        entries = defaultdict(set)
        sizes = defaultdict(int)
        for path, entry in self.folder.entries(recursive=True).items():
            name, *subpath_parts = path.split("/")
            entries[name].update(subpath_parts[:1])
            sizes[name] += entry.size or 0
        writes = []
        for name in entries:
            if match := _WRITE_FOLDER_PATTERN.fullmatch(name):
                writes.append(
                    _Write(
                        int(match[1]),
                        match[2],
                        match[3],
                        name,
                        entries[name],
                        sizes[name],
                    )
                )
            elif not name.startswith(("_", ".")):
                raise ValueError(
                    f"{self.folder.uri} holds other data ({name}); adopt it into a new location"
                )
        return sorted(writes, key=lambda write: write.number)

    def _live_writes(self) -> list[_Write]:
        """Return the committed writes from the latest full snapshot onward, oldest first."""
        committed = [
            write for write in self._started_writes() if _DONE in write.entries
        ]
        return committed[
            max(
                (i for i, write in enumerate(committed) if write.kind == "whole"),
                default=0,
            ) :
        ]

    def _adopted_rows(self, writes: list[_Write]) -> DataFrame | None:
        record = (
            None
            if writes and writes[0].kind == "whole"
            else self.folder.read_json(_ADOPTED)
        )
        return record and self._read_source(**record)

    def _read_source(self, source: str, as_declared: bool) -> DataFrame:
        if as_declared:
            return self.spark.read.schema(self.schema).parquet(source)
        return read_external(self.spark, source, self.schema)

    def _stored_names(self) -> dict[str, str]:
        """Map added columns to physical names, prefixed so external names cannot collide with internal ones."""
        return {name: f"added-{name}" for name in self.added_columns().names}

    def _scan(
        self, folders: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or StructType([*self.schema, *self.added_columns()])
        if not folders:
            return create_empty_df(self.spark, schema)
        renames = self._stored_names()
        file_schema = StructType(
            [
                StructField(renames.get(field.name, field.name), field.dataType)
                for field in schema
            ]
        )
        reader = self.spark.read.schema(file_schema).option("basePath", self.folder.uri)
        df = reader.parquet(*[(self.folder / name).uri for name in folders])
        return df.selectExpr(
            [f"`{renames.get(name, name)}` AS `{name}`" for name in schema.names]
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None = None,
        partitions: Collection[str] = (),
    ) -> DataFrame:
        df = cast_to_schema(df, self.schema, self.added_columns())
        started_writes = self._started_writes()
        if committed_write := _find_committed_write(started_writes, label):
            return self._scan([committed_write.folder], df.schema)

        write_number = max((write.number for write in started_writes), default=0) + 1
        folder = f"write={write_number:06d}-{kind}" + (f"-{label}" if label else "")
        output_df = df.withColumnsRenamed(self._stored_names())
        if self.partition_columns and len(partitions) != 1:
            # Rebalance to avoid one file per task per date. Small partitions are coalesced and large ones are split.
            output_df = output_df.hint("rebalance", *self.partition_columns)
        output_df.write.partitionBy(*self.partition_columns).parquet(
            (self.folder / folder).uri
        )
        for partition in partitions:
            self.folder.create(f"{folder}/{partition}")
        self.folder.write(f"{folder}/{_DONE}", b"")
        return self._scan([folder], df.schema)


def _find_committed_write(writes: list[_Write], label: str | None) -> _Write | None:
    return next(
        (
            write
            for write in writes
            if label and write.label == label and _DONE in write.entries
        ),
        None,
    )


class DatedTable(Table):
    """A table partitioned by a non-null date column, with support for overwriting individual partitions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        schema: StructType,
        date_column: str = "file_date",
    ):
        super().__init__(spark, folder, schema)
        self.date_column = date_column
        self.partition_columns = (date_column,)

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the given dates. Other partitions are pruned up front, so Spark never lists them."""
        partitions = set(self._partitions(dates))
        writes = [
            write._replace(entries=write.entries & partitions)
            for write in self._live_writes()
        ]
        return self._combine(self._adopted_rows(writes), writes).filter(
            is_in_dates(self.date_column, dates)
        )

    def replace_dates(
        self, df: DataFrame, dates: Collection[date] = (), label: str | None = None
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``, plus those in ``dates`` even if ``df`` has no rows for them."""
        return self._write(df, "dates", label, self._partitions(dates))

    def _partitions(self, dates: Collection[date]) -> list[str]:
        return [f"{self.date_column}={day}" for day in dates]

    def _dates(self, write: _Write) -> set[date]:
        prefix = f"{self.date_column}="
        return {
            date.fromisoformat(name.removeprefix(prefix))
            for name in write.entries
            if name.startswith(prefix)
        }

    def _folders(self, writes: list[_Write]) -> list[str]:
        folders, replaced = [], set()
        for write in reversed(writes):
            folders += [
                f"{write.folder}/{name}"
                for name in self._partitions(sorted(self._dates(write) - replaced))
            ]
            if write.kind == "dates":
                replaced |= self._dates(write)
        return folders

    def _combine(self, adopted_df: DataFrame | None, writes: list[_Write]) -> DataFrame:
        replaced = {
            day
            for write in writes
            if write.kind == "dates"
            for day in self._dates(write)
        }
        if adopted_df is not None and replaced:
            adopted_df = adopted_df.filter(~is_in_dates(self.date_column, replaced))
        return super()._combine(adopted_df, writes)


class KeyedTable(Table):
    """A table with a unique, non-null key that supports row-level upserts."""

    def __init__(
        self, spark: SparkSession, folder: Folder, schema: StructType, key: str
    ):
        super().__init__(spark, folder, schema)
        self.key = key

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``df``, which must have one row per key. Only these rows are written unless compaction is due."""
        if self.is_fragmented():
            self.compact()
        return self._write(df, "upsert", label)

    def _combine(self, adopted_df: DataFrame | None, writes: list[_Write]) -> DataFrame:
        base_df = super()._combine(
            adopted_df, [write for write in writes if write.kind != "upsert"]
        )
        upsert_folders = [write.folder for write in writes if write.kind == "upsert"]
        if not upsert_folders:
            return base_df
        changes_df = self._scan(
            upsert_folders,
            StructType([*base_df.schema, StructField("write", StringType())]),
        )
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        if len(upsert_folders) > 1:
            window = Window.partitionBy(self.key).orderBy(
                substring_index("write", "-", 1).cast("long").desc()
            )
            changes_df = changes_df.withColumn(
                "_age", row_number().over(window)
            ).filter("_age = 1")
        return changes_df.drop("write", "_age").unionByName(unchanged_df)
