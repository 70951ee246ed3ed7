"""Export user profile updates as transactions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, struct, when
from pyspark.sql.streaming import StreamingQuery

from lendfeed.functions.numbers import null_to_zero
from lendfeed.operators.joins import join_lookup, filter_by_keys
from lendfeed.operators.transactions import (
    combine_rollups,
    get_latest_rollups,
    roll_up_dated_cells,
)
from lendfeed.plans.profile_export import ExportOptions, export_profiles
from lendfeed.sinks.receivers import Receiver
from lendfeed.sources.scratch import ScratchFolder, materialize
from lendfeed.sources.warehouse import Warehouse
from lendfeed.streaming.runner import start_stream


def push_profile_updates(
    cells: DataFrame,
    account_map: DataFrame,
    receiver: Receiver,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
    options: ExportOptions = ExportOptions(),
) -> StreamingQuery:
    """Export the profiles changed by each micro-batch. A profile holds a user's metrics for their latest date.

    Changes are committed before export, so a replay sends the same profiles and never double-counts a transaction.
    Each micro-batch's account and user rollups are materialized so the planner knows they are small and can join them
    to the account map and the profiles table without shuffling either.
    """
    account_users_df = materialize(account_map.dropna().distinct())
    profiles_table = warehouse.live_profiles

    def process_batch(batch_df: DataFrame, label: str) -> None:
        first_attempt = profiles_table.written(label) is None
        with ScratchFolder(warehouse.spark) as scratch:
            # Only an account's latest date can be its user's latest, so drop older dates before the join fans out.
            account_rollups_df = scratch.keep(
                get_latest_rollups(roll_up_dated_cells(batch_df), "account_num")
            )
            user_rollups_df = scratch.keep(
                _get_latest_user_rollups(account_rollups_df, account_users_df)
            )
            updates = profiles_table.upsert(
                merge_profiles(user_rollups_df, profiles_table.read()), label
            )
        export_profiles(
            updates,
            receiver,
            warehouse.export_log,
            options,
            export_id=label,
            first_attempt=first_attempt,
        )

    return start_stream(cells, process_batch, checkpoint, interval)


def _get_latest_user_rollups(
    rollups_df: DataFrame, account_map: DataFrame
) -> DataFrame:
    daily_df = combine_rollups(
        join_lookup(account_map, rollups_df, ["account_num"], "inner"),
        "user_id",
        "file_date",
    )
    return get_latest_rollups(daily_df, "user_id").withColumnRenamed(
        "user_id", "identity"
    )


def merge_profiles(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return updated profiles: newer dates replace the metrics, equal dates add to them and older dates are ignored."""
    existing_df = filter_by_keys(existing_df, incoming_df, "identity")
    return (
        incoming_df.join(
            existing_df.select("identity", struct("*").alias("old")), "identity", "left"
        )
        .filter(col("old").isNull() | (col("old.file_date") <= col("file_date")))
        .withColumn("old", when(col("old.file_date") == col("file_date"), col("old")))
        .select(
            "identity",
            "file_date",
            (col("total_spends") + null_to_zero("old.eligible_spend")).alias(
                "eligible_spend"
            ),
            (col("number_of_transactions") + null_to_zero("old.eligible_txns")).alias(
                "eligible_txns"
            ),
            greatest("emi_prop_decile_count", "old.prop_decile").alias("prop_decile"),
        )
    )
