"""Serialization of profiles into numbered batches of JSON documents."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
)

from lendfeed.sources.scratch import ScratchFolder

BATCH_SIZE = 1000

# Maps spend and loan profile columns to the destination's property names. Only streamed spend profiles have a date.
PROPERTIES = {
    "eligible_spend": "EligibleSpend",
    "eligible_txns": "EligibleTxns",
    "prop_decile": "PropDecile",
    "file_date": "AsOfDate",
    **{
        name: name
        for name in ("loans", "loan_id", "stage_no", "stage_date", "latest_status")
    },
}


def add_row_positions(df: DataFrame, scratch: ScratchFolder) -> tuple[DataFrame, int]:
    """Add a contiguous zero-based ``position`` in arbitrary order, and return the result with its row count.

    A global ``row_number`` would run in a single task. Instead, rows are numbered per partition and offset by the row
    count of the preceding partitions. The ids are materialized first so that recomputing a task cannot change them.
    """
    with_ids = scratch.keep(
        df.withColumns(
            {"_task": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # One row per partition regardless of input size, so this is safe to collect and broadcast.
    partition_stats = (
        with_ids.groupBy("_task")
        .agg(count("*").alias("rows"), F.min("_id").alias("first_id"))
        .collect()
    )
    partition_stats.sort()
    *starts, total = accumulate((stats.rows for stats in partition_stats), initial=0)
    offsets = pa.table(
        {
            "_task": pa.array(
                [stats["_task"] for stats in partition_stats], pa.int32()
            ),
            "_shift": pa.array(
                [
                    start - stats.first_id
                    for start, stats in zip(starts, partition_stats)
                ],
                pa.int64(),
            ),
        }
    )
    with_offsets = with_ids.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_task"
    )
    return (
        with_offsets.select(
            *df.columns, (col("_id") + col("_shift")).alias("position")
        ),
        total,
    )


def build_json_batches(
    profiles: DataFrame, num_partitions: int, size: int = BATCH_SIZE, prefix: str = ""
) -> DataFrame:
    """Batch profiles by ``position`` across ``num_partitions``, returning batch_no (1-based), profiles (count) and body.

    Each body has the form ``{"d": [{"identity": ..., "type": "profile", "profileData": {...}}, ...]}``.
    """
    properties = [
        col(name).alias(prefix + alias)
        for name, alias in PROPERTIES.items()
        if name in profiles.columns
    ]
    document = struct(
        "identity",
        lit("profile").alias("type"),
        struct(*properties).alias("profileData"),
    )
    documents = sort_array(
        collect_list(struct("position", document.alias("document")))
    )["document"]
    return (
        profiles.withColumn("batch_no", expr(f"position div {size:d} + 1"))
        .repartition(num_partitions, "batch_no")
        .groupBy("batch_no")
        .agg(
            count("*").cast("int").alias("profiles"),
            to_json(struct(documents.alias("d")), {"ignoreNullFields": "false"}).alias(
                "body"
            ),
        )
    )
