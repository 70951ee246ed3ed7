"""The daily pipeline: the spend snapshot with its export, and the loan job."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendfeed.operators.workbooks import MAX_TXN_WORKBOOK_BYTES
from lendfeed.plans.loan_funnel import run_loan_funnel
from lendfeed.plans.profile_export import (
    ExportOptions,
    ExportReport,
    run_snapshot_and_export,
)
from lendfeed.plans.spend_snapshot import SnapshotLoadResult
from lendfeed.session import run_in_parallel
from lendfeed.sinks.receivers import Receiver
from lendfeed.sources.drop_folder import DropFolder
from lendfeed.sources.warehouse import Warehouse


class DailyRunResult(NamedTuple):
    snapshot: SnapshotLoadResult
    export: ExportReport | None
    watermark: date | None


def run_daily_feeds(
    spend_drop: DropFolder,
    loan_drop: DropFolder,
    account_map: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    receiver: Receiver,
    options: ExportOptions = ExportOptions(),
    max_bytes: int = MAX_TXN_WORKBOOK_BYTES,
) -> DailyRunResult:
    """Run both feeds in parallel. They share no tables, so if one fails, the other still runs to completion."""

    def run_spend_feed() -> tuple[SnapshotLoadResult, ExportReport | None]:
        # Create both tables up front so they can be queried before the first workbook arrives.
        for table in (warehouse.active_snapshot, warehouse.snapshot_history):
            if not table.exists():
                table.replace(table.read())
        return run_snapshot_and_export(
            spend_drop, account_map, warehouse, run_date, receiver, options, max_bytes
        )

    spend_result, watermark = run_in_parallel(
        warehouse.spark, run_spend_feed, lambda: run_loan_funnel(loan_drop, warehouse)
    )
    return DailyRunResult(*spend_result, watermark)
