"""The loan job: load dated workbooks through the status gate into the stage tables and the final funnel.

The job is safe to rerun after a failure at any step. Both merges are insert-only and therefore idempotent; files are
archived only after their rows are stored; and the watermark is written last, derived from the log of loaded files.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendfeed.functions.dates import is_in_dates
from lendfeed.operators import loan_rows, workbooks
from lendfeed.operators.added_columns import infer_extra_schema, expand_extra_columns
from lendfeed.operators.final_funnel import changed_loans, aggregate_final_funnel
from lendfeed.operators.joins import filter_by_keys
from lendfeed.operators.merge import rows_to_insert
from lendfeed.plans.intake import IntakeResult, ingest_files
from lendfeed.plans.loan_gate import append_admitted_rows
from lendfeed.plans.steps import Step, StepListener, log_step
from lendfeed.schemas import (
    CUSTOMER_SHEET_COLUMNS,
    FUNNEL_SHEET_COLUMNS,
    POSITION_COLUMNS,
)
from lendfeed.session import run_in_parallel
from lendfeed.sources.drop_folder import DropFolder
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.tables import Table
from lendfeed.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

JOB_NAME = "loan_funnel"


def run_loan_funnel(
    drop: DropFolder,
    warehouse: Warehouse,
    on_step: StepListener = log_step,
    incremental: bool = False,
    add_columns: bool = False,
) -> date | None:
    """Load every valid workbook dated after the watermark, rebuild the final funnel, and return the new watermark.

    ``incremental`` avoids a full rebuild from a large stage by upserting only loans with rows after the old watermark.
    The result is the same unless another writer has added older rows to the stage without updating the final funnel.
    ``add_columns`` enables schema evolution: each column the lender has added becomes a typed stage table column.
    """
    watermark = warehouse.loan_control.watermark()
    logs = warehouse.loan_files

    def refresh_final_funnel() -> None:
        if incremental and warehouse.final_funnel.exists():
            # Use all rows after the watermark, not just this run's inserts: an interrupted run may have stored others.
            upsert_final_funnel(
                warehouse.loan_stage.read().filter(~loan_rows.is_late(watermark)),
                warehouse,
            )
        else:
            rebuild_final_funnel(warehouse)
        on_step(Step.FINAL_FUNNEL_WRITTEN)

    with ScratchFolder(drop.spark) as scratch:
        intake = ingest_files(
            drop, drop.files(), workbooks.loan_rules(watermark), logs.checked, scratch
        )
        if add_columns:
            add_sheet_columns(intake, warehouse)
        # On the first run, load even when there is no input so that the tables are created.
        if intake.dates or not (
            warehouse.loan_stage.exists() and warehouse.funnel_stage.exists()
        ):
            load_workbooks(
                intake,
                warehouse,
                lambda inserted: refresh_final_funnel(),
                on_step=on_step,
            )
            loaded_files = logs.loaded.append(intake.accepted)
            on_step(Step.LOAD_RECORDED)
            drop.archive(loaded_files)
            on_step(Step.FILES_ARCHIVED)
        else:
            refresh_final_funnel()

    # Exclude micro-batches: a stream shares this log, but may still receive more files for dates it has loaded.
    max_loaded_date = (
        logs.loaded.read()
        .filter(col("micro_batch").isNull())
        .agg(F.max("file_date"))
        .first()[0]
    )
    if max_loaded_date and (watermark is None or max_loaded_date > watermark):
        watermark = max_loaded_date
        warehouse.loan_control.write(watermark, JOB_NAME)
    logger.info("loans are loaded up to %s", watermark)
    return watermark


def load_workbooks(
    intake: IntakeResult,
    warehouse: Warehouse,
    refresh_final_funnel: Callable[[DataFrame], object],
    label: str | None = None,
    on_step: StepListener = log_step,
) -> None:
    """Load all data from the accepted workbooks. ``refresh_final_funnel`` is called with the new customer stage rows.

    Customer sheets, funnel sheets and unknown columns go to different tables, so they are loaded in parallel.
    """

    def load_customers() -> None:
        inserted = load_customer_sheets(intake, warehouse, label)
        on_step(Step.LOAN_STAGE_WRITTEN)
        refresh_final_funnel(inserted)

    def load_funnel_metrics() -> None:
        load_funnel_sheets(intake, warehouse, label)
        on_step(Step.FUNNEL_STAGE_WRITTEN)

    logger.info("loading %d rows of %d dates", intake.data_rows, len(intake.dates))
    run_in_parallel(
        warehouse.spark,
        load_customers,
        load_funnel_metrics,
        lambda: store_extra_cells(intake, warehouse),
    )


def load_customer_sheets(
    intake: IntakeResult, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Stage the customer rows that pass the status gate and return the inserted rows. Rows without a key are logged."""
    cells = workbooks.customer_cells(
        intake.blocks, warehouse.loan_stage.added_columns().names
    )

    def insert_valid_rows() -> DataFrame:
        return append_admitted_rows(
            loan_rows.valid_stage_rows(cells), workbooks.sheet_order(), warehouse, label
        )

    def log_rejected_rows() -> None:
        rejects = _with_cells_as_json(
            loan_rows.rejected_customer_rows(cells), CUSTOMER_SHEET_COLUMNS
        )
        _append_log_idempotent(warehouse.rejected_customer_lines, rejects, intake.dates)

    return run_in_parallel(warehouse.spark, insert_valid_rows, log_rejected_rows)[0]


def load_funnel_sheets(
    intake: IntakeResult, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Merge funnel sheets into the funnel stage and return the inserted rows. Rows without a source are logged."""
    stage = warehouse.funnel_stage
    extra_schema = stage.added_columns()
    cells = workbooks.funnel_cells(intake.blocks, extra_schema.names)

    def insert_valid_rows() -> DataFrame:
        rows = loan_rows.to_funnel_metrics(loan_rows.valid_funnel_rows(cells))
        new_rows = rows_to_insert(
            rows, stage.read_dates(intake.dates), "source", workbooks.sheet_order()
        )
        return stage.append(expand_extra_columns(new_rows, extra_schema), label)

    def log_rejected_rows() -> None:
        rejects = _with_cells_as_json(
            loan_rows.rejected_funnel_rows(cells), FUNNEL_SHEET_COLUMNS
        )
        _append_log_idempotent(warehouse.rejected_funnel_lines, rejects, intake.dates)

    return run_in_parallel(warehouse.spark, insert_valid_rows, log_rejected_rows)[0]


def add_sheet_columns(intake: IntakeResult, warehouse: Warehouse) -> None:
    """Add new sheet columns to the schemas of both stage tables. A column keeps the type first inferred for it."""
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.loan_stage.add_columns(
            infer_extra_schema(intake.blocks, "customer")
        ),
        lambda: warehouse.funnel_stage.add_columns(
            infer_extra_schema(intake.blocks, "funnel")
        ),
    )


def store_extra_cells(intake: IntakeResult, warehouse: Warehouse) -> None:
    """Store the cells of lender-added columns as text, whether or not a stage table includes those columns."""
    _append_log_idempotent(
        warehouse.extra_cells, workbooks.extra_cells(intake.blocks), intake.dates
    )


def _with_cells_as_json(rejects: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rejects.selectExpr(
        *POSITION_COLUMNS,
        "file_date",
        "reason",
        f"to_json(struct({', '.join(columns)})) AS cells",
    )


def _append_log_idempotent(log: Table, rows: DataFrame, dates: Sequence[date]) -> None:
    """Append rows to a log, skipping sheets already logged by an interrupted run."""
    logged_sheets = (
        log.read()
        .filter(is_in_dates("file_date", dates))
        .select("path", "sheet_no")
        .distinct()
    )
    log.append(rows.join(logged_sheets, ["path", "sheet_no"], "left_anti"))


def rebuild_final_funnel(warehouse: Warehouse) -> DataFrame:
    """Overwrite the final funnel with an aggregate of the entire customer stage, and return it."""
    return warehouse.final_funnel.replace(
        aggregate_final_funnel(warehouse.loan_stage.read())
    )


def ensure_final_funnel(warehouse: Warehouse) -> None:
    """Build the final funnel if it does not exist, so that upserts start from a table with all stored loans."""
    if not warehouse.final_funnel.exists():
        rebuild_final_funnel(warehouse)


def upsert_final_funnel(new_stage_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert newly staged rows into the final funnel without reading the rest of the stage.

    Returns the loans that were written, with ``change`` set to inserted or updated.
    """
    existing = filter_by_keys(warehouse.final_funnel.read(), new_stage_rows, "loan_id")
    return warehouse.final_funnel.upsert(changed_loans(existing, new_stage_rows))
