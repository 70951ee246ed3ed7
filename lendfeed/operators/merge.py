"""Insert-only merge: each key keeps the rows from its first delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from lendfeed.operators.joins import join_lookup


def rows_to_insert(
    source: DataFrame, target: DataFrame, key: str, sheet_order: Column
) -> DataFrame:
    """For each key and file_date not in ``target``, return its rows from the first sheet containing it, with duplicates.

    ``sheet_order`` orders the sheets within a date. Only the key columns of ``target`` are read, and only the incoming
    dates matter, so the caller can prune other partitions. A single aggregation over both sides resolves every key.
    """
    incoming = source.withColumn("_sheet", sheet_order)
    all_keys = incoming.select(
        key, "file_date", "_sheet", lit(False).alias("stored")
    ).unionByName(
        target.select(key, "file_date", lit(True).alias("stored")),
        allowMissingColumns=True,
    )
    first_sheets = (
        all_keys.groupBy(key, "file_date")
        .agg(F.min("_sheet").alias("_sheet"), bool_or("stored").alias("stored"))
        .filter(~col("stored"))
    )
    return join_lookup(
        incoming, first_sheets, [key, "file_date", "_sheet"], "left_semi"
    ).drop("_sheet")
