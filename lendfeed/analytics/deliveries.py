"""Data quality checks on the lender's deliveries: unparseable cells, duplicate sheets, and missing or late data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from lendfeed.functions.numbers import parse_money, null_to_zero, parse_integer
from lendfeed.operators.containment import contained_sheets
from lendfeed.operators.transactions import cleaned_account
from lendfeed.schemas import TXN_SHEET_COLUMNS
from lendfeed.sources.scratch import ROWS_PER_TASK, materialize_in_small_tasks


def txn_cell_quality(cells: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Count rows per sheet with quality issues, such as values that cleaning would silently zero or never match."""
    # Deduplicate with counts first, so each distinct row is parsed only once.
    deduped = cells.groupBy("sheet_id", *TXN_SHEET_COLUMNS).agg(
        count("*").alias("copies")
    )
    parsed = deduped.withColumns(
        {
            "amount": parse_money("txn_amount"),
            "decile": parse_integer("emi_prop_decile"),
        }
    )

    def count_rows_where(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0)).alias(name)

    sheet_stats = parsed.groupBy("sheet_id").agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(
            col("mt_acct").isNull() | (cleaned_account() == ""), "no_account"
        ),
        count_rows_where(col("amount").isNull(), "bad_amount"),
        count_rows_where(col("decile").isNull(), "bad_decile"),
        count_rows_where(col("amount") < 0, "negative_amount"),
        count_rows_where(~col("decile").between(1, 10), "odd_decile"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
    )
    return materialize_in_small_tasks(sheet_stats, cells.count(), rows_per_task)


def resent_sheets(cells: DataFrame, min_percent: int = 90) -> DataFrame:
    """Pair each sheet with every earlier sheet containing at least ``min_percent`` of its raw rows."""
    return contained_sheets(cells, TXN_SHEET_COLUMNS, min_percent)


def delivery_calendar(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report sheet count, row count and arrival time per feed and date, filling gaps. Undated rows get a null date."""
    delivery_cols = ["file_date", "sheet_id", "received_at"]
    tagged_feeds = [
        df.select(lit(name).alias("feed"), *delivery_cols) for name, df in feeds.items()
    ]
    deliveries = (
        reduce(DataFrame.unionByName, tagged_feeds)
        .groupBy("feed", col("file_date").alias("delivery_date"))
        .agg(
            count_distinct("sheet_id").alias("sheets"),
            count("*").alias("row_count"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    # Fill date gaps by exploding each delivery into one row per day until the next delivery.
    gap = datediff(
        lead("delivery_date").over(Window.partitionBy("feed").orderBy("delivery_date")),
        "delivery_date",
    )
    calendar = deliveries.withColumn("empty_days", null_to_zero(gap - 1))
    calendar = calendar.withColumn("offset", explode(sequence(lit(0), "empty_days")))

    def when_delivered(name: str) -> Column:
        return when(col("offset") == 0, col(name))

    return calendar.select(
        "feed",
        date_add("delivery_date", "offset").alias("file_date"),
        null_to_zero(when_delivered("sheets")).alias("sheets"),
        null_to_zero(when_delivered("row_count")).alias("row_count"),
        when_delivered("first_received_at").alias("first_received_at"),
        datediff(
            when_delivered("first_received_at").cast("date"), "delivery_date"
        ).alias("days_to_arrive"),
    )
