"""Queries over the two drop folders: file validation results, rows, sheets and headers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendfeed.operators import workbooks
from lendfeed.operators.loan_rows import to_stage_rows
from lendfeed.operators.transactions import clean_transactions
from lendfeed.queries.sandbox import RUN_DATE, Sandbox
from lendfeed.schemas import FINAL_FUNNEL, POSITION_COLUMNS


def txn_workbook_validation(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each transaction file's date, validation result and whether the daily job would select it."""
    results_df = Sandbox(spark, sf_dir).txn_intake(run_date).verdicts
    latest_path = workbooks.get_latest_workbook(results_df).select("path").scalar()
    return results_df.select(
        "path",
        "file_date",
        "verdict",
        col("path").eqNullSafe(latest_path).alias("is_newest"),
    )


def txn_workbook_scan(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return typed rows from all valid transaction workbooks, with their source file, sheet and row number."""
    txns_df = clean_transactions(
        workbooks.txn_cells(Sandbox(spark, sf_dir).txn_intake(run_date).blocks)
    )
    amount = col("amount").cast("double")
    return txns_df.select(
        "path", "sheet_no", "sheet_name", "row_no", "account_num", amount, "decile"
    )


def loan_workbook_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date and validation result of each file in the loan folder."""
    return (
        Sandbox(spark, sf_dir)
        .loan_intake()
        .verdicts.select("path", "file_date", "verdict")
    )


def customer_sheet_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return typed customer rows from all new, valid loan workbooks, before filtering, with their source positions."""
    customers_df = to_stage_rows(
        workbooks.customer_cells(Sandbox(spark, sf_dir).loan_intake().blocks)
    )
    return customers_df.select(*POSITION_COLUMNS, *FINAL_FUNNEL.names)


def sheet_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the routing of each sheet in the readable loan workbooks, including sheets the job ignores."""
    return workbooks.sheet_routes(
        Sandbox(spark, sf_dir).loan_intake(workbooks.readable_loan_rules()).blocks
    )


def header_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the header-to-column mapping of each readable loan workbook, with collisions flagged."""
    return workbooks.mapped_headers(
        Sandbox(spark, sf_dir).loan_intake(workbooks.readable_loan_rules()).blocks
    )


def passthrough_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per cell in the extra columns that the lender added to new loan workbooks."""
    return workbooks.extra_cells(Sandbox(spark, sf_dir).loan_intake().blocks).drop(
        "file_date"
    )
