"""Helpers for creating small DataFrames and temporary drop folders."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendfeed.sources.drop_folder import DropFolder


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class TempDropFolder:
    """A drop folder backed by a test's temporary directory."""

    def __init__(self, spark: SparkSession, root: Path):
        self.location = root / "drop box"
        self.processed_location = root / "processed"
        self.location.mkdir()
        self.drop = DropFolder(spark, str(self.location), str(self.processed_location))
        self._clock = 1_740_000_000

    def put(self, name: str, content: bytes) -> None:
        """Write a file with a modification time one second later than the previous file's."""
        self._clock += 1
        (self.location / name).write_bytes(content)
        os.utime(self.location / name, (self._clock, self._clock))

    def waiting(self) -> list[str]:
        return sorted(file.name for file in self.location.glob("*"))

    def processed(self) -> list[str]:
        return sorted(file.name for file in self.processed_location.glob("*"))
