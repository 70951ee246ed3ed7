"""Queries for the card spend jobs and their individual steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendfeed.functions.dates import is_in_dates
from lendfeed.operators import snapshots
from lendfeed.operators.transactions import clean_transactions, roll_up_accounts
from lendfeed.plans import spend_snapshot as jobs
from lendfeed.plans.steps import Step
from lendfeed.queries.sandbox import RUN_DATE, Sandbox, stopping_after
from lendfeed.sources.dataset import read_table


def spend_snapshot_job(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job on the latest transaction workbook. Return the new snapshot, or no rows if nothing loaded."""
    sandbox = Sandbox(spark, sf_dir, "active_snapshot", "snapshot_history")
    load_result = jobs.run_spend_snapshot(
        sandbox.drop_folder("txn_workbooks"),
        sandbox.read("account_map"),
        sandbox.warehouse,
        run_date,
    )
    return sandbox.warehouse.active_snapshot.read().filter(lit(bool(load_result.days)))


def spend_snapshot_restart(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate a failure before the daily job archives its workbook, then rerun it. Return history totals by date."""
    sandbox = Sandbox(spark, sf_dir, "active_snapshot", "snapshot_history")
    job_args = (
        sandbox.drop_folder("txn_workbooks"),
        sandbox.read("account_map"),
        sandbox.warehouse,
        run_date,
    )
    with stopping_after(Step.HISTORY_WRITTEN) as inject_failure:
        jobs.run_spend_snapshot(*job_args, on_step=inject_failure)
    jobs.run_spend_snapshot(*job_args)
    return snapshots.summarize_dates(sandbox.warehouse.snapshot_history.read()).drop(
        "users_not_in_excel"
    )


def spend_backlog_job(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load all pending transaction workbooks in one run and return the snapshots for the loaded dates."""
    sandbox = Sandbox(spark, sf_dir, "snapshot_history")
    load_result = jobs.run_spend_backlog(
        sandbox.drop_folder("txn_workbooks"),
        sandbox.read("account_map"),
        sandbox.warehouse,
        run_date,
    )
    return sandbox.warehouse.snapshot_history.read().filter(
        is_in_dates("file_date", [day.file_date for day in load_result.days])
    )


def txn_cell_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the extracted transactions into typed columns, keeping leading zeros and setting invalid numbers to 0."""
    transactions_df = clean_transactions(read_table(spark, sf_dir, "txn_rows"))
    return transactions_df.select(
        "row_id", "file_date", "account_num", col("amount").cast("double"), "decile"
    )


def account_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact total spend, transaction count and maximum decile per delivery date and account."""
    rollups_df = roll_up_accounts(
        clean_transactions(read_table(spark, sf_dir, "txn_rows"))
    )
    return rollups_df.withColumn("total_spends", col("total_spends").cast("double"))


def daily_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a snapshot of all mapped accounts for each date in the extracted transactions."""
    sandbox = Sandbox(spark, sf_dir, "snapshot_history")
    return jobs.load_daily_snapshots(
        sandbox.read("txn_rows"), sandbox.read("account_map"), sandbox.warehouse
    )


def snapshot_metric_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the active snapshot with each account's latest metrics and return the table."""
    sandbox = Sandbox(spark, sf_dir, "active_snapshot")
    return jobs.refresh_active_metrics(sandbox.read("txn_rows"), sandbox.warehouse)


def history_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the active snapshot to the history table, overwriting matching dates, and return the full history."""
    warehouse = Sandbox(spark, sf_dir, "active_snapshot", "snapshot_history").warehouse
    jobs.add_active_to_history(warehouse)
    return warehouse.snapshot_history.read()


def snapshot_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users present in and missing from the workbook for each snapshot date."""
    return snapshots.coverage(read_table(spark, sf_dir, "snapshot_history"))


def history_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the history table after reruns. Return each retained row with its original number of copies."""
    return jobs.repair_history(Sandbox(spark, sf_dir, "snapshot_history").warehouse)
