"""Daily snapshots: every mapped account with its daily metrics, or defaults if it is missing from the feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from lendfeed.functions.dates import date_array, is_in_dates
from lendfeed.functions.numbers import to_money, null_to_zero
from lendfeed.operators.joins import join_lookup
from lendfeed.operators.transactions import get_latest_rollups
from lendfeed.schemas import SNAPSHOT

NOT_DELIVERED = -1


def _cast_snapshot_column(name: str, value: Column) -> Column:
    return value.cast(SNAPSHOT[name].dataType).alias(name)


def build_snapshots(
    account_map: DataFrame, rollups: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build one row per date and mapping row, including duplicates and nulls. Unmapped accounts are excluded.

    Rollups are collected per account, so the mapping is joined once before it is exploded by date.
    """
    metrics = struct("total_spends", "number_of_transactions", "emi_prop_decile_count")
    by_date = map_from_entries(collect_list(struct("file_date", metrics))).alias(
        "by_date"
    )
    account_metrics = (
        rollups.filter(is_in_dates("file_date", dates))
        .groupBy("account_num")
        .agg(by_date)
    )
    accounts = join_lookup(
        account_map.select("account_num", "user_id"), account_metrics, ["account_num"]
    )
    account_dates = accounts.withColumn("file_date", explode(date_array(dates)))
    return account_dates.withColumn(
        "day", try_element_at("by_date", "file_date")
    ).select(
        "account_num",
        "user_id",
        _cast_snapshot_column("total_spends", null_to_zero("day.total_spends")),
        _cast_snapshot_column(
            "number_of_transactions", null_to_zero("day.number_of_transactions")
        ),
        _cast_snapshot_column(
            "emi_prop_decile_count",
            coalesce("day.emi_prop_decile_count", lit(NOT_DELIVERED)),
        ),
        "file_date",
    )


def update_matched(snapshot: DataFrame, rollups: DataFrame) -> DataFrame:
    """Update each snapshot row with its account's latest metrics, unless they are older than the row."""
    update_columns = [
        "total_spends",
        "number_of_transactions",
        "emi_prop_decile_count",
        "file_date",
    ]
    latest = get_latest_rollups(rollups, "account_num").select(
        "account_num", struct(*update_columns).alias("new")
    )
    should_update = col("new.file_date") >= col("file_date")
    return join_lookup(snapshot, latest, ["account_num"]).select(
        "account_num",
        "user_id",
        *[
            _cast_snapshot_column(
                name, when(should_update, col(f"new.{name}")).otherwise(col(name))
            )
            for name in update_columns
        ],
    )


def summarize_dates(snapshots: DataFrame) -> DataFrame:
    """Count the rows present in and missing from the workbook per date, with transaction and spend totals."""
    decile = col("emi_prop_decile_count")
    return snapshots.groupBy("file_date").agg(
        count("*").alias("total_users"),
        count_if(decile >= 0).alias("users_in_excel"),
        count_if(decile == NOT_DELIVERED).alias("users_not_in_excel"),
        F.sum(null_to_zero("number_of_transactions")).alias("transactions"),
        F.sum(to_money("total_spends")).cast("double").alias("total_spends"),
    )


def coverage(snapshots: DataFrame) -> DataFrame:
    """Count the rows present in and missing from the workbook per date."""
    return summarize_dates(snapshots).drop("transactions", "total_spends")


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Keep the row with the most transactions per date, account and user, adding a copy count and a conflict flag."""
    metrics = struct("number_of_transactions", "total_spends", "emi_prop_decile_count")
    deduplicated = history.groupBy("file_date", "account_num", "user_id").agg(
        F.max(metrics).alias("kept"),
        count("*").alias("copies"),
        (F.min(metrics) != F.max(metrics)).alias("conflicting"),
    )
    return deduplicated.select("*", "kept.*").select(
        *SNAPSHOT.names, "copies", "conflicting"
    )
