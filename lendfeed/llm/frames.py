"""DataFrame transformations shared by several operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from lendfeed.operators.joins import join_lookup
from lendfeed.session import overriding
from lendfeed.sources.scratch import ScratchFolder


class ScratchTables(ScratchFolder):
    """Scratch tables for jobs whose shuffles are as large as the corpus.

    A materialized step no longer needs its shuffle files, so they are deleted immediately instead of at a later garbage
    collection. Peak disk usage is then that of the largest step rather than the sum of all steps.
    """

    SETTINGS = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }

    def keep(self, df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
        with overriding(self.spark, self.SETTINGS):
            return super().keep(df, row_group_bytes)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Materialize data that a lazy result depends on. Cleanup is left to the checkpoint folder's retention policy."""
    return ScratchTables(df.sparkSession).keep(df)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def wrap_rows(df: DataFrame, key: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``key`` to avoid name collisions with intermediate columns."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def unwrap_rows(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing any existing columns with the same names."""
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    columns = {name: col("row")[name] for name in retained_names} | dict(new_columns)
    return df.select([column.alias(name) for name, column in columns.items()])


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    scratch: ScratchTables,
) -> DataFrame:
    """Add global cumulative sums without moving all rows to a single partition. ``order_by`` must have no ties.

    Rows are range-partitioned, which also splits a skewed leading key. Each partition sums its own rows, offset by the
    total of the preceding ones. The partitions are materialized first because their sampled bounds vary between runs.
    """
    partitioned_df = scratch.keep(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offsets = {f"_{name}": value for name, value in totals.items()}

    # This unpartitioned window only processes one row per shuffle partition.
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums_df = partitioned_df.groupBy("_range").agg(
        *[F.sum(value).alias(name) for name, value in offsets.items()]
    )
    offsets_df = sums_df.withColumns(
        {name: coalesce(F.sum(name).over(offset_window), lit(0)) for name in offsets}
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {
        name: col(f"_{name}") + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        join_lookup(partitioned_df, broadcast(offsets_df), ["_range"])
        .withColumns(columns)
        .drop("_range", *offsets)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample up to ``rows_per_class`` ids per class, returning ``text``, ``label`` and the sampling hash ``draw``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and labels with no matching document,
    are ignored. An id with both labels is assigned label 1.
    """
    valid_df = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_df = valid_df.join(
        documents.select("doc_id").distinct(), "doc_id"
    ).withColumn("draw", xxhash64("doc_id"))
    neg_df, pos_df = (
        matched_df.filter(col("label") == y).orderBy("draw").limit(rows_per_class)
        for y in (0, 1)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(neg_df.union(pos_df)), "doc_id")
        .drop("doc_id")
    )
