"""Backfill late-arriving loan deliveries, which the loan job rejects. The watermark is left unchanged.

A late row cannot simply be appended. Had it arrived on time, its status might have closed the loan and blocked rows
that were stored after it. The loan is therefore replayed through the status gate from the late row's first date.
The replay is idempotent, so an interrupted backfill can be rerun.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from lendfeed.functions.dates import is_in_dates
from lendfeed.operators import gate, loan_rows, workbooks
from lendfeed.operators.added_columns import expand_extra_columns
from lendfeed.operators.dates import distinct_dates
from lendfeed.operators.final_funnel import aggregate_final_funnel
from lendfeed.operators.joins import join_lookup
from lendfeed.plans import loan_funnel
from lendfeed.plans.intake import ingest_files
from lendfeed.session import run_in_parallel
from lendfeed.sources.drop_folder import DropFolder
from lendfeed.sources.scratch import ScratchFolder, materialize
from lendfeed.sources.warehouse import Warehouse

# No header normalizes to this name, so it cannot collide with a sheet column.
_LATE_SHEET_COLUMN = "late-sheet"


def backfill_late_workbooks(drop: DropFolder, warehouse: Warehouse) -> DataFrame:
    """Load and archive the valid workbooks dated at or before the watermark. Newer ones are left to the loan job.

    Returns the loans and dates whose customer row count changed, with stored_rows and rebuilt_rows.
    """
    rules = workbooks.loan_rules(watermark=None)
    logs = warehouse.loan_files
    late_files = drop.files().withColumn("file_date", rules.file_date)
    late_files = late_files.filter(
        loan_rows.is_late(warehouse.loan_control.watermark())
    )
    with ScratchFolder(drop.spark) as scratch:
        intake = ingest_files(drop, late_files, rules, logs.checked, scratch)
        cells = workbooks.customer_cells(
            intake.blocks, warehouse.loan_stage.added_columns().names
        )
        rows = loan_rows.valid_stage_rows(cells)
        changes, *_ = run_in_parallel(
            drop.spark,
            lambda: _apply_backfill(rows, workbooks.sheet_order(), warehouse, scratch),
            lambda: loan_funnel.load_funnel_sheets(intake, warehouse),
            lambda: loan_funnel.store_extra_cells(intake, warehouse),
        )
    drop.archive(logs.loaded.append(intake.accepted))
    return changes


def backfill_late_rows(cells: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Backfill extracted customer rows dated at or before the watermark, and return the changed row counts."""
    rows = loan_rows.valid_stage_rows(cells).filter(
        loan_rows.is_late(warehouse.loan_control.watermark())
    )
    with ScratchFolder(warehouse.spark) as scratch:
        return _apply_backfill(rows, col("sheet_id"), warehouse, scratch)


def _apply_backfill(
    late_rows: DataFrame,
    sheet_order: Column,
    warehouse: Warehouse,
    scratch: ScratchFolder,
) -> DataFrame:
    """Apply late rows to the customer stage and the final funnel. Only changed stage partitions are rewritten."""
    stage = warehouse.loan_stage
    late_rows = expand_extra_columns(
        late_rows.withColumn(_LATE_SHEET_COLUMN, sheet_order), stage.added_columns()
    )
    replayed, _ = run_in_parallel(
        warehouse.spark,
        lambda: scratch.keep(
            gate.replay_with_late_rows(stage.read(), late_rows, _LATE_SHEET_COLUMN)
        ),
        lambda: loan_funnel.ensure_final_funnel(warehouse),
    )
    was_stored = ~col("late")
    is_admitted = col("outcome") == gate.INSERTED
    rebuilt = replayed.filter(is_admitted).select("row.*")

    def rewrite_stage() -> None:
        if dates := distinct_dates(replayed.filter(was_stored != is_admitted)):
            unaffected = join_lookup(
                stage.read(),
                replayed.select("loan_id").distinct(),
                ["loan_id"],
                "left_anti",
            )
            stage.replace_dates(
                unaffected.unionByName(rebuilt).filter(is_in_dates("file_date", dates)),
                dates,
            )

    run_in_parallel(
        warehouse.spark,
        rewrite_stage,
        lambda: warehouse.final_funnel.upsert(aggregate_final_funnel(rebuilt)),
    )
    counts = replayed.groupBy("loan_id", "file_date").agg(
        count_if(was_stored).alias("stored_rows"),
        count_if(is_admitted).alias("rebuilt_rows"),
    )
    return materialize(counts.filter(col("stored_rows") != col("rebuilt_rows")))
