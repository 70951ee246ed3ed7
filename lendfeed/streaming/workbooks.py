"""Streaming ingestion from the transaction and loan drop folders."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendfeed.operators.transactions import combine_rollups, roll_up_dated_cells
from lendfeed.operators.workbooks import FeedRules, loan_rules, txn_cells, txn_rules
from lendfeed.plans.intake import IntakeResult, ingest_files
from lendfeed.plans.loan_funnel import (
    ensure_final_funnel,
    load_workbooks,
    upsert_final_funnel,
)
from lendfeed.sources.drop_folder import DropFolder
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.warehouse import FileLogs, Warehouse
from lendfeed.streaming.arrivals import MAX_FILES_PER_BATCH, FileArrivalTracker
from lendfeed.streaming.runner import start_stream


def watch_txn_workbooks(
    drop: DropFolder,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
    run_date: date | None = None,
    files_per_wave: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Merge each valid transaction workbook exactly once into the daily account metrics, overwriting only its dates.

    Dates in file names are checked against ``run_date``, which defaults to the day the file is loaded.
    """
    metrics = warehouse.account_days

    def get_rules() -> FeedRules:
        return txn_rules(run_date or date.today())

    def load(intake: IntakeResult, batch_label: str, is_replay: bool) -> None:
        combined_df = metrics.read_dates(intake.dates).unionByName(
            roll_up_dated_cells(txn_cells(intake.blocks))
        )
        metrics.replace_dates(
            combine_rollups(combined_df, "file_date", "account_num"),
            intake.dates,
            batch_label,
        )

    return _watch(
        FileArrivalTracker(drop, checkpoint, files_per_wave),
        get_rules,
        load,
        warehouse.txn_files,
        checkpoint,
        interval,
    )


def watch_loan_workbooks(
    drop: DropFolder,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
    files_per_wave: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Load loan workbooks as the batch loan job does, and upsert the affected loans into the final funnel.

    The watermark is fixed when the stream first starts and never advances, so a date may span several micro-batches.
    """
    watermark = warehouse.loan_control.starting_watermark(checkpoint)
    ensure_final_funnel(warehouse)

    def get_rules() -> FeedRules:
        return loan_rules(watermark)

    def load(intake: IntakeResult, batch_label: str, is_replay: bool) -> None:
        def refresh_funnel(inserted_df: DataFrame) -> None:
            # On replay, the batch's rows may already be in the staging table but not yet in the final funnel.
            upsert_final_funnel(
                (
                    warehouse.loan_stage.read_dates(intake.dates)
                    if is_replay
                    else inserted_df
                ),
                warehouse,
            )

        load_workbooks(intake, warehouse, refresh_funnel, batch_label)

    return _watch(
        FileArrivalTracker(drop, checkpoint, files_per_wave),
        get_rules,
        load,
        warehouse.loan_files,
        checkpoint,
        interval,
    )


def _watch(
    tracker: FileArrivalTracker,
    get_rules: Callable[[], FeedRules],
    load: Callable[[IntakeResult, str, bool], None],
    logs: FileLogs,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Load and archive the files in each micro-batch. Replaying a batch logged as loaded only finishes archiving it."""
    drop = tracker.drop

    def load_and_archive(files_df: DataFrame, batch_label: str) -> None:
        loaded_files = logs.loaded.written(batch_label)
        if loaded_files is None:
            is_replay = logs.checked.written(batch_label) is not None
            with ScratchFolder(drop.spark) as scratch:
                intake = ingest_files(
                    drop,
                    drop.describe(files_df),
                    get_rules(),
                    logs.checked,
                    scratch,
                    batch_label,
                )
                load(intake, batch_label, is_replay)
            loaded_files = logs.loaded.append(intake.accepted, batch_label)
        drop.archive(loaded_files)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        files_df = batch_df.dropna(subset="stored_as")
        if not files_df.isEmpty():
            load_and_archive(files_df, batch_label)
        tracker.announce()

    tracker.announce()
    stream_df = tracker.stream()
    if interval:
        # Emit one heartbeat row per trigger so the folder is polled even when no files are queued.
        heartbeat_df = (
            drop.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        stream_df = stream_df.unionByName(heartbeat_df, allowMissingColumns=True)
    return start_stream(stream_df, process_batch, checkpoint, interval)
