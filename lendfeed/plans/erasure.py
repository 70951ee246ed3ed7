"""Erase users from the output tables, which would otherwise retain their data indefinitely."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, regexp_replace

from lendfeed.functions.dates import is_in_dates
from lendfeed.functions.text import strip
from lendfeed.operators.dates import distinct_dates
from lendfeed.operators.joins import join_lookup
from lendfeed.session import run_in_parallel
from lendfeed.sources.scratch import ScratchFolder, materialize
from lendfeed.sources.warehouse import Warehouse


def departed_users(warehouse: Warehouse, account_map: DataFrame) -> DataFrame:
    """Return each ``user_id`` that appears in a snapshot but is no longer in the account map."""
    active, history = (
        table.read().select("user_id")
        for table in (warehouse.active_snapshot, warehouse.snapshot_history)
    )
    return (
        active.union(history)
        .dropna()
        .distinct()
        .join(account_map.select("user_id").distinct(), "user_id", "left_anti")
    )


def erase_users(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Delete the snapshot rows of the given ``user_id`` values, and all rows of loans that list one as the customer.

    Only affected date partitions are rewritten. Returns erased_rows and kept_rows per table_name and file_date.
    A failure never loses unrelated rows, and a rerun completes the erasure. Logs in the warehouse folder are not
    modified, so they need their own retention policy.
    """
    if warehouse.schema is None:
        raise ValueError(
            "erasure needs tables in a catalog schema, since folder tables keep their older versions"
        )

    def erase_rows(table_name: str, keys: DataFrame) -> DataFrame:
        table = warehouse.tables[table_name]
        flagged = join_lookup(
            table.read(), keys.withColumn("_erased", lit(True)), keys.columns
        )
        is_retained = col("_erased").isNull()
        counts = flagged.groupBy("file_date").agg(
            count_if(~is_retained).alias("erased_rows"),
            count_if(is_retained).alias("kept_rows"),
        )
        counts = materialize(counts.select(lit(table_name).alias("table_name"), "*"))
        if dates := distinct_dates(counts.filter(col("erased_rows") > 0)):
            table.replace_dates(
                flagged.filter(is_retained & is_in_dates("file_date", dates)).drop(
                    "_erased"
                ),
                dates,
            )
        return counts

    with ScratchFolder(warehouse.spark) as scratch:
        users = scratch.keep(users.select("user_id").dropna().distinct())

        def erase_loans() -> DataFrame:
            # Erase from the stage table last: it maps loans to users, so a rerun needs it to find the loans.
            loans = scratch.keep(_get_user_loans(users, warehouse.loan_stage.read()))
            return erase_rows("final_funnel", loans).union(
                erase_rows("loan_stage", loans)
            )

        snapshot_tasks = (lambda: erase_rows("active_snapshot", users)), (
            lambda: erase_rows("snapshot_history", users)
        )
        return reduce(
            DataFrame.union,
            run_in_parallel(warehouse.spark, *snapshot_tasks, erase_loans),
        )


def _get_user_loans(users: DataFrame, stage: DataFrame) -> DataFrame:
    """Return the users' loan IDs, matching on the normalized customer ID.

    Spreadsheets zero-pad IDs and convert them to decimals, so ``007`` and ``7.0`` both match user 7.
    """
    normalized_id = regexp_replace(
        regexp_replace(strip("customer_id"), r"\.0\z", ""), r"\A0+", ""
    )
    customers = stage.select("loan_id", normalized_id.alias("digits")).distinct()
    user_keys = users.select(col("user_id").cast("string").alias("digits"))
    return (
        join_lookup(customers, user_keys, ["digits"], "left_semi")
        .select("loan_id")
        .distinct()
    )
