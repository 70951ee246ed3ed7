"""Card spend jobs: build the active snapshot and snapshot history from transactions.

Safe to rerun after any interruption: each snapshot overwrites its own date, and files are archived after all writes.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendfeed.functions.dates import is_in_dates
from lendfeed.operators import snapshots, workbooks
from lendfeed.operators.dates import distinct_dates
from lendfeed.operators.transactions import roll_up_dated_cells
from lendfeed.plans.intake import ingest_files
from lendfeed.plans.steps import Step, StepListener, log_step
from lendfeed.session import run_in_parallel
from lendfeed.sources.drop_folder import DropFolder
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class SnapshotCoverage(NamedTuple):
    """Counts of users present in and missing from the workbooks for a loaded date."""

    file_date: date
    total_users: int = 0
    users_in_excel: int = 0
    users_not_in_excel: int = 0


class WorkbookRefused(Exception):
    """Raised when a workbook arrived but could not be loaded, leaving the snapshot stale."""


class SnapshotLoadResult(NamedTuple):
    """Result of a run: coverage for each loaded date and rejected file counts by reason."""

    days: list[SnapshotCoverage]
    refusals: dict[str, int]

    def raise_if_refused(self) -> None:
        """Raise if any workbook was rejected, so a scheduler can distinguish rejected input from no input."""
        if self.refusals:
            raise WorkbookRefused(
                f"workbook refused as {', '.join(self.refusals)}; see the table checked_txn_files"
            )


def run_spend_snapshot(
    drop_folder: DropFolder,
    account_map: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    max_bytes: int = workbooks.MAX_TXN_WORKBOOK_BYTES,
    on_step: StepListener = log_step,
) -> SnapshotLoadResult:
    """Run the daily job: load the latest workbook into the active snapshot and history, then archive the file.

    If there is no workbook, or the latest is rejected, neither table changes and no date is reported.
    """
    files = drop_folder.files()
    # Collect the single row to the driver so downstream steps do not rescan the file listing.
    latest_file = drop_folder.spark.createDataFrame(
        workbooks.get_latest_workbook(files).toArrow(), files.schema
    )
    return _load_workbooks(
        drop_folder,
        latest_file,
        workbooks.txn_rules(run_date, max_bytes),
        account_map,
        warehouse,
        on_step,
    )


def run_spend_backlog(
    drop_folder: DropFolder,
    account_map: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    max_bytes: int = workbooks.MAX_TXN_WORKBOOK_BYTES,
    on_step: StepListener = log_step,
) -> SnapshotLoadResult:
    """Backfill all valid workbooks, combining those with the same date. The latest date becomes the active snapshot."""
    _finish_archiving(drop_folder, warehouse)
    return _load_workbooks(
        drop_folder,
        drop_folder.files(),
        workbooks.txn_rules(run_date, max_bytes),
        account_map,
        warehouse,
        on_step,
    )


def _finish_archiving(drop_folder: DropFolder, warehouse: Warehouse) -> None:
    """Archive files loaded by an interrupted run. Reloading them would overwrite their dates with partial data."""
    load_log = warehouse.txn_files.loaded
    if load_log.exists():
        unarchived_files = drop_folder.files().join(
            load_log.read(), ["path", "modification_time", "length"], "left_semi"
        )
        with ScratchFolder(drop_folder.spark) as scratch:
            drop_folder.archive(scratch.keep(unarchived_files))


def _load_workbooks(
    drop_folder: DropFolder,
    files: DataFrame,
    rules: workbooks.FeedRules,
    account_map: DataFrame,
    warehouse: Warehouse,
    on_step: StepListener,
) -> SnapshotLoadResult:
    with ScratchFolder(drop_folder.spark) as scratch:
        ingest_result = ingest_files(
            drop_folder, files, rules, warehouse.txn_files.checked, scratch
        )
        dates = ingest_result.dates
        if not dates:
            logger.warning("no sound workbook to load in %s", drop_folder.folder.uri)
            return SnapshotLoadResult([], ingest_result.refusals)
        rollups = roll_up_dated_cells(workbooks.txn_cells(ingest_result.blocks))
        daily_snapshots = warehouse.snapshot_history.replace_dates(
            snapshots.build_snapshots(account_map, rollups, dates), dates
        )
    on_step(Step.HISTORY_WRITTEN)

    def publish_and_archive() -> None:
        warehouse.active_snapshot.replace(
            daily_snapshots.filter(is_in_dates("file_date", dates[-1:]))
        )
        on_step(Step.SNAPSHOT_WRITTEN)
        loaded_files = warehouse.txn_files.loaded.append(ingest_result.accepted)
        on_step(Step.LOAD_RECORDED)
        drop_folder.archive(loaded_files)
        on_step(Step.FILES_ARCHIVED)

    _, coverage = run_in_parallel(
        drop_folder.spark,
        publish_and_archive,
        lambda: _report_coverage(daily_snapshots, dates),
    )
    return SnapshotLoadResult(coverage, ingest_result.refusals)


def _report_coverage(
    daily_snapshots: DataFrame, dates: list[date]
) -> list[SnapshotCoverage]:
    coverage_by_date = {
        row.file_date: SnapshotCoverage(**row.asDict())
        for row in snapshots.coverage(daily_snapshots).collect()
    }
    report = [
        coverage_by_date.get(file_date, SnapshotCoverage(file_date))
        for file_date in dates
    ]
    for coverage in report:
        logger.info("%s: %d users, %d in the workbook, %d not", *coverage)
    return report


def load_daily_snapshots(
    txn_rows: DataFrame, account_map: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write a snapshot to the history for each date in the extracted transactions, and return those snapshots.

    Rows with a null file_date are written to the rejected rows table instead.
    """

    def write_snapshots() -> DataFrame:
        dates = distinct_dates(txn_rows)
        daily_snapshots = snapshots.build_snapshots(
            account_map, roll_up_dated_cells(txn_rows), dates
        )
        return warehouse.snapshot_history.replace_dates(daily_snapshots, dates)

    undated_rows = txn_rows.filter(col("file_date").isNull()).withColumn(
        "reason", lit("undated")
    )
    daily_snapshots, _ = run_in_parallel(
        warehouse.spark,
        write_snapshots,
        lambda: warehouse.rejected_txn_rows.append(undated_rows),
    )
    return daily_snapshots


def refresh_active_metrics(txn_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the active snapshot in place with each account's latest metrics, and return it."""
    active_table = warehouse.active_snapshot
    return active_table.replace(
        snapshots.update_matched(active_table.read(), roll_up_dated_cells(txn_rows))
    )


def add_active_to_history(warehouse: Warehouse) -> None:
    """Write the active snapshot to the history, overwriting any existing rows for its dates."""
    active_snapshot = warehouse.active_snapshot.read()
    warehouse.snapshot_history.replace_dates(
        active_snapshot, distinct_dates(active_snapshot)
    )


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the history in place by date, account and user, and return it with the deduplication findings."""
    history_table = warehouse.snapshot_history
    return history_table.replace(snapshots.deduplicate_history(history_table.read()))
