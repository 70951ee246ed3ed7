"""Load loan deliveries whose cells were already extracted into tables. Sheets are ordered by sheet_id."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendfeed.operators import gate, loan_rows
from lendfeed.operators.dates import first_date
from lendfeed.operators.merge import rows_to_insert
from lendfeed.plans.loan_gate import append_admitted_rows, read_stored_reports
from lendfeed.session import run_in_parallel
from lendfeed.sources.tables import Table
from lendfeed.sources.warehouse import Warehouse


def ingest_customer_rows(cells: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Log customer rows that are missing a date or key, and return the valid ones as stage rows."""
    warehouse.rejected_loan_rows.append(loan_rows.rejected_customer_rows(cells))
    return loan_rows.valid_stage_rows(cells)


def gate_customer_rows(
    cells: DataFrame,
    warehouse: Warehouse,
    watermark: date | None,
    label: str | None = None,
) -> DataFrame:
    """Stage the customer rows dated after the watermark that pass the status gate, and return the inserted rows."""
    return append_admitted_rows(
        loan_rows.valid_stage_rows(cells, watermark), col("sheet_id"), warehouse, label
    )


def log_dropped_rows(
    cells: DataFrame, warehouse: Warehouse, watermark: date | None
) -> DataFrame:
    """Log and return the raw rows that ``gate_customer_rows`` will drop, each with its rejection reason."""
    rows = loan_rows.valid_stage_rows(
        cells.selectExpr("*", "struct(*) AS delivered"), watermark
    )
    outcomes = gate.replay_gate(
        rows, read_stored_reports(rows, warehouse), col("sheet_id")
    )
    rejected = outcomes.filter(col("outcome") != gate.INSERTED).selectExpr(
        "delivered.*", "outcome AS reason"
    )
    return warehouse.rejected_loan_rows.append(
        loan_rows.rejected_customer_rows(cells, watermark).unionByName(rejected)
    )


def merge_customer_rows(cells: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge customer rows into the stage (insert-only, bypassing the status gate) and return the inserted rows."""
    return _merge_into_stage(
        loan_rows.valid_stage_rows(cells), warehouse.loan_stage, "loan_id"
    )


def merge_funnel_rows(
    rows: DataFrame, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Merge the lender's metrics into the funnel stage (insert-only) and return the inserted rows."""
    inserted, _ = run_in_parallel(
        warehouse.spark,
        lambda: _merge_into_stage(
            loan_rows.valid_funnel_rows(rows), warehouse.funnel_stage, "source", label
        ),
        lambda: warehouse.rejected_funnel_rows.append(
            loan_rows.rejected_funnel_rows(rows), label
        ),
    )
    return inserted


def _merge_into_stage(
    rows: DataFrame, stage: Table, key: str, label: str | None = None
) -> DataFrame:
    existing = stage.read().filter(col("file_date") >= first_date(rows))
    return stage.append(rows_to_insert(rows, existing, key, col("sheet_id")), label)
