"""Profile export job: send profiles to the receiver in batches and log every attempted batch."""

import logging
import math
import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2

from lendfeed.operators.batches import BATCH_SIZE, build_json_batches, add_row_positions
from lendfeed.operators.dates import last_date
from lendfeed.operators.profiles import (
    changed_profiles,
    build_row_profiles,
    user_profiles,
)
from lendfeed.operators.workbooks import MAX_TXN_WORKBOOK_BYTES
from lendfeed.plans.spend_snapshot import SnapshotLoadResult, run_spend_snapshot
from lendfeed.sinks.delivery import SENT, Failures, RetryPolicy, send_batches
from lendfeed.sinks.receivers import Receiver
from lendfeed.sources.drop_folder import DropFolder
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.tables import Table
from lendfeed.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Limits how many batches are resent when a task is lost and retried.
_MAX_BATCHES_PER_TASK = 1000


class Scope(StrEnum):
    """Which profiles the daily export sends: one per snapshot row, one per user, or only changed user profiles."""

    ROWS = "rows"
    USERS = "users"
    CHANGES = "changes"


@dataclass(frozen=True)
class ExportOptions:
    """``prefix`` is prepended to each property name. ``max_senders`` caps concurrent tasks calling the receiver."""

    prefix: str = ""
    batch_size: int = BATCH_SIZE
    retry: RetryPolicy = RetryPolicy()
    max_senders: int | None = None
    scope: Scope = Scope.ROWS


class ExportReport(NamedTuple):
    export_id: str
    run_id: str
    profiles: int
    batches: int
    batches_sent: int


class ExportFailed(Exception):
    """Raised when a batch fails its final attempt. Batches already delivered are not rolled back."""

    def __init__(self, report: ExportReport, batch_no: int, last_answer: str):
        super().__init__(
            f"batch {batch_no} failed for good ({last_answer}); {report.batches_sent} of {report.batches} batches "
            f"were sent in this run; run again with export id {report.export_id} to send the rest"
        )
        self.report = report
        self.batch_no = batch_no


def plan_batches(
    profiles: DataFrame, options: ExportOptions, scratch: ScratchFolder
) -> tuple[DataFrame, int]:
    """Return the export batches (batch_no, profiles, body, digest) and the total profile count."""
    indexed_profiles, num_profiles = add_row_positions(profiles, scratch)
    num_batches = math.ceil(num_profiles / options.batch_size)
    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    num_tasks = options.max_senders or max(
        parallelism, math.ceil(num_batches / _MAX_BATCHES_PER_TASK)
    )
    batches = build_json_batches(
        indexed_profiles,
        max(1, min(num_tasks, num_batches)),
        options.batch_size,
        options.prefix,
    )
    return batches.withColumn("digest", sha2("body", 256)), num_profiles


def export_profiles(
    profiles: DataFrame,
    receiver: Receiver,
    export_log: Table,
    options: ExportOptions = ExportOptions(),
    export_id: str | None = None,
    first_attempt: bool = False,
) -> ExportReport:
    """Deliver every profile at least once, or raise ``ExportFailed`` on the first permanent batch failure.

    Reusing an ``export_id`` resumes that export, skipping batches already delivered with identical content.
    Set ``first_attempt`` when the ID is known to have no previous runs, to avoid reading the export log.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    is_resuming = export_id is not None and not first_attempt
    export_id = export_id or run_id
    with ScratchFolder(profiles.sparkSession) as scratch:
        batches, num_profiles = plan_batches(profiles, options, scratch)
        if is_resuming:
            delivered_batches = export_log.read().filter(
                (col("export_id") == export_id) & (col("status") == SENT)
            )
            batches = batches.join(
                delivered_batches, ["batch_no", "digest"], "left_anti"
            )
        if options.max_senders:
            batches = batches.coalesce(options.max_senders)
        batches_with_ids = batches.withColumns(
            {"export_id": lit(export_id), "run_id": lit(run_id)}
        )
        failures = Failures(scratch.folder / "failures")
        attempted_batches = export_log.append(
            send_batches(batches_with_ids, receiver, options.retry, failures)
        )
        first_failure = failures.first()

    num_sent = attempted_batches.filter(col("status") == SENT).count()
    report = ExportReport(
        export_id,
        run_id,
        num_profiles,
        math.ceil(num_profiles / options.batch_size),
        num_sent,
    )
    if first_failure:
        raise ExportFailed(report, *first_failure)
    logger.info("%s", report)
    return report


def run_profile_export(
    warehouse: Warehouse,
    receiver: Receiver,
    options: ExportOptions = ExportOptions(),
    export_id: str | None = None,
) -> ExportReport:
    """Run the daily export of the active snapshot."""
    return export_profiles(
        _build_profiles(warehouse, options.scope),
        receiver,
        warehouse.export_log,
        options,
        export_id,
    )


def _build_profiles(warehouse: Warehouse, scope: Scope) -> DataFrame:
    active_snapshot = warehouse.active_snapshot.read()
    match Scope(scope):
        case Scope.ROWS:
            return build_row_profiles(active_snapshot)
        case Scope.USERS:
            return user_profiles(active_snapshot)
        case Scope.CHANGES:
            # The snapshot job has already written the active date to the history, so compare with the previous date.
            prior_snapshots = warehouse.snapshot_history.read().filter(
                col("file_date") < last_date(active_snapshot)
            )
            return changed_profiles(active_snapshot, prior_snapshots)


def run_snapshot_and_export(
    drop_folder: DropFolder,
    account_map: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    receiver: Receiver,
    options: ExportOptions = ExportOptions(),
    max_bytes: int = MAX_TXN_WORKBOOK_BYTES,
) -> tuple[SnapshotLoadResult, ExportReport | None]:
    """Load and export the daily snapshot. Skip the export if nothing was loaded, to avoid sending stale profiles."""
    load_result = run_spend_snapshot(
        drop_folder, account_map, warehouse, run_date, max_bytes
    )
    return load_result, (
        run_profile_export(warehouse, receiver, options) if load_result.days else None
    )
