"""Output tables in the Spark catalog, queryable by name as soon as a job has written them."""

import json
from collections.abc import Collection
from datetime import date
from hashlib import sha256
from itertools import dropwhile, takewhile
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from lendfeed.functions.dates import is_in_dates
from lendfeed.operators.dates import distinct_dates
from lendfeed.operators.joins import filter_by_keys
from lendfeed.session import overriding
from lendfeed.sources.dataset import create_empty_df, read_external, cast_to_schema
from lendfeed.sources.scratch import ScratchFolder, materialize

_UNFINISHED_OVERWRITE_PROPERTY = "lendfeed.unfinished_overwrite"

# The partition overwrite mode is a session-wide setting, so no other thread may restore it during a write.
_OVERWRITE_LOCK = Lock()


class CatalogTable:
    """A Parquet catalog table with the same interface as the folder tables. New tables are partitioned by file_date.

    Overwrites replace only the affected partitions and retain no previous versions; an existing unpartitioned table
    is rewritten in full. New rows are first staged in the checkpoint folder, and their location is recorded in a
    table property. If an overwrite is interrupted, the next job to access the table completes it.

    Labels are ignored because the jobs' writes to these tables are already idempotent.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, key: str | None = None
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.key = key

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def version(self) -> str:
        """Return a hash of the table's file paths, which changes on every write, including external ones."""
        return sha256("\n".join(sorted(self.read().inputFiles())).encode()).hexdigest()

    def adopt(self, source: str) -> None:
        """Initialize the table by copying from a Parquet path or another catalog table."""
        if self.exists():
            raise ValueError(f"{self.name} already exists")
        self._insert(read_external(self.spark, source, self.schema))

    def added_columns(self) -> StructType:
        fields = self.spark.table(self.name).schema if self.exists() else []
        return StructType(
            [field for field in fields if field.name.lower() not in self.schema.names]
        )

    def add_columns(self, columns: StructType) -> None:
        self._create()
        existing_columns = {
            name.lower() for name in self.spark.table(self.name).columns
        }
        if new_fields := [
            field for field in columns if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def read(self) -> DataFrame:
        """Read the current table contents. The DataFrame is only valid until the next overwrite."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        self._finish_overwrite()
        self.spark.catalog.refreshTable(self.name)
        return cast_to_schema(self.spark.table(self.name), self.schema)

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        return self.read().filter(is_in_dates("file_date", dates))

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        df = materialize(df)
        self._finish_overwrite()
        self._insert(df)
        return df

    def replace(self, df: DataFrame) -> DataFrame:
        self._overwrite(df, None)
        return self.read()

    def replace_dates(
        self, df: DataFrame, dates: Collection[date], label: str | None = None
    ) -> DataFrame:
        """Overwrite the given dates with ``df``. ``dates`` must include every file_date in ``df``."""
        if self._is_partitioned():
            self._overwrite(df, dates)
        else:
            unchanged_df = self.read().filter(
                ~is_in_dates("file_date", dates).eqNullSafe(True)
            )
            self._overwrite(
                unchanged_df.unionByName(df, allowMissingColumns=True), None
            )
        return self.read_dates(dates)

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Insert or replace rows, one per key. Only dates with old or new rows for these keys are rewritten."""
        df = materialize(df)
        matched_df = filter_by_keys(self.read(), df, self.key)
        affected_dates = distinct_dates(
            matched_df.select("file_date").union(df.select("file_date"))
        )
        unchanged_df = self.read_dates(affected_dates).join(df, self.key, "left_anti")
        self.replace_dates(
            unchanged_df.unionByName(df, allowMissingColumns=True), affected_dates
        )
        return df

    def _create(self) -> None:
        columns_ddl = self.schema.toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet PARTITIONED BY (file_date)"
        )

    def _is_partitioned(self) -> bool:
        """Check partitioning with a metadata-only DESCRIBE, as ``listColumns`` runs up to one Spark job per column."""
        self._create()
        describe_rows = self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        section = list(
            dropwhile(
                lambda row: row.col_name != "# Partition Information", describe_rows
            )
        )
        # Partition columns follow the section title and header, and end at the first row without a data type.
        partition_columns = [
            row.col_name.lower()
            for row in takewhile(lambda row: row.data_type, section[2:])
        ]
        if partition_columns not in ([], ["file_date"]):
            raise ValueError(
                f"{self.name} must be partitioned by file_date alone, or not at all"
            )
        return bool(partition_columns)

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        self._create()
        ordered_columns = [f"`{name}`" for name in self.spark.table(self.name).columns]
        df = cast_to_schema(df, self.schema, self.added_columns()).select(
            ordered_columns
        )
        df.hint("rebalance", "file_date").write.insertInto(self.name, overwrite)
        self.spark.catalog.refreshTable(self.name)

    def _overwrite(self, df: DataFrame, dates: Collection[date] | None) -> None:
        """Overwrite the given dates, or the whole table if None. On failure, the staged rows are kept for recovery."""
        self._finish_overwrite()
        scratch = ScratchFolder(self.spark)
        observation = Observation()
        df = cast_to_schema(df, self.schema)
        df.observe(observation, collect_set("file_date").alias("dates")).write.parquet(
            scratch.folder.uri
        )
        target_dates = None if dates is None else list(map(str, dates))
        recovery_info = json.dumps({"rows": scratch.folder.uri, "dates": target_dates})
        literal = recovery_info.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_UNFINISHED_OVERWRITE_PROPERTY}' = '{literal}')"
        )
        self._put_in_place(
            self.spark.read.schema(df.schema).parquet(scratch.folder.uri),
            observation.get["dates"],
            target_dates,
        )
        scratch.remove()

    def _finish_overwrite(self) -> None:
        self._create()
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if _UNFINISHED_OVERWRITE_PROPERTY not in properties:
            return
        recovery_info = json.loads(properties[_UNFINISHED_OVERWRITE_PROPERTY])
        staged_df = self.spark.read.parquet(recovery_info["rows"])
        self._put_in_place(staged_df, distinct_dates(staged_df), recovery_info["dates"])

    def _put_in_place(
        self,
        df: DataFrame,
        staged_dates: Collection[date],
        target_dates: Collection[str] | None,
    ) -> None:
        """Overwrite the target dates (all if None) with the staged rows, dropping those with no staged rows."""
        with _OVERWRITE_LOCK, overriding(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            self._insert(df, overwrite=True)
        if self._is_partitioned():
            table_dates = {
                row[0].partition("=")[2]
                for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            }
            replaced_dates = (
                table_dates
                if target_dates is None
                else table_dates.intersection(target_dates)
            )
            for partition_date in replaced_dates.difference(map(str, staged_dates)):
                self._empty_partition(partition_date)
        self.spark.sql(
            f"ALTER TABLE {self.name} UNSET TBLPROPERTIES ('{_UNFINISHED_OVERWRITE_PROPERTY}')"
        )

    def _empty_partition(self, partition_date: str) -> None:
        """Empty and then drop a partition, since dropping alone would leave an external table's files behind."""
        partition_spec = f"PARTITION (file_date = '{partition_date}')"
        nulls = ", ".join("NULL" for _ in self.spark.table(self.name).columns[1:])
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} {partition_spec} SELECT {nulls} LIMIT 0"
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")
