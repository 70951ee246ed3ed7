"""Profile export queries: the daily job, per-user variants and receiver failure simulations."""

import logging
import math
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from lendfeed.operators.profiles import (
    METRICS,
    changed_profiles,
    build_row_profiles,
    user_profiles,
)
from lendfeed.plans import profile_export as jobs
from lendfeed.plans.loan_progress import export_loan_progress
from lendfeed.queries.sandbox import RUN_DATE, Sandbox
from lendfeed.sinks.delivery import RetryPolicy
from lendfeed.sinks.receivers import URL_ENV_VAR, Batch, HttpReceiver

logger = logging.getLogger(__name__)

_NO_WAITING = jobs.ExportOptions(retry=RetryPolicy(wait_seconds=0))
_UNAVAILABLE = 503
_STATUS_COLUMNS = ("batch_no", "profiles", "tries", "status")


def _read_received_profiles(sandbox: Sandbox) -> DataFrame:
    """Read profiles delivered to the sandbox receiver, casting transaction counts to the snapshot's 32-bit type."""
    return (
        sandbox.receiver()
        .received(sandbox.spark)
        .withColumn("eligible_txns", col("eligible_txns").cast("int"))
    )


def _export_to_sandbox(sandbox: Sandbox, profiles: DataFrame) -> DataFrame:
    profiles = sandbox.scratch.keep(profiles)
    jobs.export_profiles(profiles, sandbox.receiver(), sandbox.warehouse.export_log)
    return profiles


def profile_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the active snapshot to a folder in batches of 1000. Returns the delivered profiles."""
    sandbox = Sandbox(spark, sf_dir, "active_snapshot")
    jobs.run_profile_export(sandbox.warehouse, sandbox.receiver())
    return _read_received_profiles(sandbox).select(
        "batch_no", "identity", "type", *METRICS
    )


def profile_export_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a receiver that fails each batch's first (batch number mod 3) attempts. Returns the export log."""
    sandbox = Sandbox(spark, sf_dir, "active_snapshot")
    folder_receiver = sandbox.receiver()
    attempts = Counter()

    def flaky_receiver(batch: Batch) -> int:
        attempts[batch.number] += 1
        if attempts[batch.number] > batch.number % 3:
            return folder_receiver(batch)
        if attempts[batch.number] == 1:
            return _UNAVAILABLE
        raise ConnectionError("the receiver hung up")

    jobs.run_profile_export(sandbox.warehouse, flaky_receiver, _NO_WAITING)
    return sandbox.warehouse.export_log.read().select(*_STATUS_COLUMNS)


def profile_export_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate permanent failure of the middle batch, then resume. Returns expected and received counts per profile."""
    sandbox = Sandbox(spark, sf_dir, "active_snapshot")
    expected_profiles = build_row_profiles(sandbox.read("active_snapshot"))
    folder_receiver = sandbox.receiver()
    middle_batch_no = math.ceil(expected_profiles.count() / _NO_WAITING.batch_size / 2)

    def failing_receiver(batch: Batch) -> int:
        return (
            _UNAVAILABLE if batch.number == middle_batch_no else folder_receiver(batch)
        )

    try:
        jobs.run_profile_export(sandbox.warehouse, failing_receiver, _NO_WAITING)
    except jobs.ExportFailed as failure:
        logger.warning("%s", failure)
        jobs.run_profile_export(
            sandbox.warehouse, folder_receiver, _NO_WAITING, failure.report.export_id
        )

    profile_columns = ["identity", *METRICS]
    combined_profiles = expected_profiles.withColumn("due", lit(True)).unionByName(
        _read_received_profiles(sandbox).select(
            *profile_columns, lit(False).alias("due")
        )
    )
    return combined_profiles.groupBy(*profile_columns).agg(
        count_if("due").alias("snapshot_rows"),
        count_if(~col("due")).alias("times_received"),
    )


def profile_batch_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export's JSON payloads for inspection, one row per batch, without sending them."""
    sandbox = Sandbox(spark, sf_dir)
    batches, _ = jobs.plan_batches(
        build_row_profiles(sandbox.read("active_snapshot")),
        jobs.ExportOptions(),
        sandbox.scratch,
    )
    return batches.select("batch_no", "profiles", "body")


def profile_upload_remote(
    spark: SparkSession, sf_dir: str, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Upload the active snapshot to the endpoint configured in the environment. Returns the export log.

    If no endpoint is configured, nothing is sent: the batches are listed with 0 tries and the status ``not_sent``.
    """
    receiver = HttpReceiver.from_environment()
    if receiver is None:
        logger.warning("%s is not set, so no profile is uploaded", URL_ENV_VAR)
        not_sent_columns = {"tries": lit(0), "status": lit("not_sent")}
        return (
            profile_batch_preview(spark, sf_dir)
            .withColumns(not_sent_columns)
            .select(*_STATUS_COLUMNS)
        )
    warehouse = Sandbox(spark, sf_dir, "active_snapshot").warehouse
    jobs.run_profile_export(warehouse, receiver, jobs.ExportOptions(retry=retry))
    return warehouse.export_log.read().select(*_STATUS_COLUMNS)


def snapshot_to_profiles_job(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily snapshot job followed by the export. Returns the delivered profiles."""
    sandbox = Sandbox(spark, sf_dir, "active_snapshot", "snapshot_history")
    drop_folder = sandbox.drop_folder("txn_workbooks")
    jobs.run_snapshot_and_export(
        drop_folder,
        sandbox.read("account_map"),
        sandbox.warehouse,
        run_date,
        sandbox.receiver(),
    )
    return _read_received_profiles(sandbox).select("identity", *METRICS)


def user_profile_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return one profile per user, so a user's accounts do not overwrite each other at the receiver."""
    sandbox = Sandbox(spark, sf_dir)
    return _export_to_sandbox(sandbox, user_profiles(sandbox.read("active_snapshot")))


def changed_profile_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return only the user profiles that changed since the latest snapshot in the history."""
    sandbox = Sandbox(spark, sf_dir)
    return _export_to_sandbox(
        sandbox,
        changed_profiles(
            sandbox.read("active_snapshot"), sandbox.read("snapshot_history")
        ),
    )


def loan_progress_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each known user's loan funnel stage. Returns the delivered profiles."""
    sandbox = Sandbox(spark, sf_dir, "loan_stage")
    export_loan_progress(
        sandbox.warehouse, sandbox.read("account_map"), sandbox.receiver()
    )
    return _read_received_profiles(sandbox).select(
        "identity",
        "batch_no",
        "loans",
        "loan_id",
        "stage_no",
        "stage_date",
        "latest_status",
    )
