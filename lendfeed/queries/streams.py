"""Streaming job queries that replay a table in chunks, restarting from the checkpoint between chunks."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, max_by, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from lendfeed.functions.dates import iso_date_from_filename
from lendfeed.operators.profiles import METRICS
from lendfeed.queries.loans import GATED_ROW, STORED_TABLES
from lendfeed.queries.sandbox import RUN_DATE, Sandbox
from lendfeed.schemas import FUNNEL_STAGE
from lendfeed.streaming import loans, profiles, workbooks

STAGE_ROWS_PER_PARTITION = 5_000_000


def _stream_rows(
    sandbox: Sandbox, name: str, order_by: Column, job: Callable[..., StreamingQuery]
) -> None:
    sandbox.stream(
        name,
        order_by,
        partial(job, warehouse=sandbox.warehouse, checkpoint=sandbox.checkpoint),
    )


def _stream_files(
    sandbox: Sandbox,
    name: str,
    day: Column,
    start_stream: Callable[..., StreamingQuery],
) -> None:
    """Stream the workbooks in two batches: those up to and including their mean date, then the rest."""
    drop_folder = sandbox.empty_drop_folder(name)
    epoch_day = coalesce(unix_date(day), lit(-(2**31)))
    mean_epoch_day = drop_folder.workbooks.agg(
        coalesce(avg(unix_date(day)), lit(0))
    ).scalar()
    for batch_filter in (epoch_day <= mean_epoch_day, epoch_day > mean_epoch_day):
        drop_folder.deliver(batch_filter)
        start_stream(
            drop_folder, sandbox.warehouse, sandbox.checkpoint
        ).awaitTermination()


def stream_loan_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream loan workbooks from the drop folder in date order and return the final funnel."""
    sandbox = Sandbox(spark, sf_dir, *STORED_TABLES)
    _stream_files(
        sandbox,
        "loan_workbooks",
        iso_date_from_filename("path"),
        workbooks.watch_loan_workbooks,
    )
    return sandbox.warehouse.final_funnel.read()


def stream_txn_workbooks(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream transaction workbooks from the drop folder and return the metrics per date and account."""
    sandbox = Sandbox(spark, sf_dir)
    arrival_date = col("modification_time").cast("date")
    _stream_files(
        sandbox,
        "txn_workbooks",
        arrival_date,
        partial(workbooks.watch_txn_workbooks, run_date=run_date),
    )
    return sandbox.warehouse.account_days.read().withColumn(
        "total_spends", col("total_spends").cast("double")
    )


def stream_status_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream customer rows through the status filter and return those inserted into the staging table."""
    sandbox = Sandbox(spark, sf_dir, "loan_stage", "loan_control")
    _stream_rows(sandbox, "loan_rows", unix_date("file_date"), loans.gate_arriving_rows)
    return sandbox.warehouse.loan_stage.audit_trail("row_id bigint").select(*GATED_ROW)


def stream_funnel_insert_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the lender's metrics into the funnel staging table as they arrive and return the inserted rows."""
    sandbox = Sandbox(spark, sf_dir, "funnel_stage")
    _stream_rows(sandbox, "funnel_rows", col("sheet_id"), loans.merge_arriving_figures)
    return sandbox.warehouse.funnel_stage.audit_trail("row_id bigint").select(
        "row_id", *FUNNEL_STAGE.names
    )


def stream_final_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the final funnel from a stream of staging rows and return it."""
    sandbox = Sandbox(spark, sf_dir)
    # The state partition count cannot change later, so base it on data volume as well as current parallelism.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        sandbox.read("loan_stage").count() // STAGE_ROWS_PER_PARTITION,
    )
    funnel_job = partial(loans.maintain_final_funnel, state_partitions=num_partitions)
    _stream_rows(sandbox, "loan_stage", unix_date("file_date"), funnel_job)
    return sandbox.warehouse.final_funnel.read()


def stream_profile_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Push profile updates to a folder as transactions arrive and return each user's last delivered profile."""
    sandbox = Sandbox(spark, sf_dir)
    push_job = partial(
        profiles.push_profile_updates,
        account_map=sandbox.read("account_map"),
        receiver=sandbox.receiver(),
    )
    _stream_rows(sandbox, "txn_rows", col("sheet_id"), push_job)
    latest = max_by(struct("file_date", *METRICS), "run_id")
    return (
        sandbox.receiver()
        .received(spark)
        .groupBy("identity")
        .agg(latest.alias("last"))
        .select("identity", "last.*")
    )


def stream_booking_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream customer rows, count bookings in hourly event-time windows and return the hourly table."""
    sandbox = Sandbox(spark, sf_dir)
    _stream_rows(sandbox, "loan_rows", col("sheet_id"), loans.count_hourly_bookings)
    return sandbox.warehouse.booking_hours.read()
