"""Queries for the loan funnel job and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from lendfeed.functions.text import loan_key
from lendfeed.operators import gate
from lendfeed.operators.final_funnel import aggregate_final_funnel
from lendfeed.operators.loan_rows import valid_stage_rows
from lendfeed.plans import loan_backfill, loan_extracts, loan_funnel, loan_withdrawal
from lendfeed.plans.steps import Step
from lendfeed.queries.sandbox import Sandbox, stopping_after
from lendfeed.schemas import FINAL_FUNNEL
from lendfeed.session import run_in_parallel
from lendfeed.sources.dataset import read_table

STORED_TABLES = ("loan_stage", "funnel_stage", "loan_control")
GATED_ROW = ("row_id", "loan_id", "file_date", "booked_status")


def loan_funnel_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the loan job on the pending workbooks and return the final funnel."""
    sandbox = Sandbox(spark, sf_dir, *STORED_TABLES)
    loan_funnel.run_loan_funnel(
        sandbox.drop_folder("loan_workbooks"), sandbox.warehouse
    )
    return sandbox.warehouse.final_funnel.read()


def loan_funnel_first_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the loan job as an initial load, with no existing tables or control record, and return ``loan_stage``."""
    sandbox = Sandbox(spark, sf_dir)
    loan_funnel.run_loan_funnel(
        sandbox.drop_folder("loan_workbooks"), sandbox.warehouse
    )
    return sandbox.warehouse.loan_stage.read().select(FINAL_FUNNEL.names)


def loan_funnel_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a mid-load failure, restart the loan job, then replay the same delivery. Return row counts by date."""
    sandbox = Sandbox(spark, sf_dir, *STORED_TABLES)
    drop_folder = sandbox.drop_folder("loan_workbooks")
    warehouse = sandbox.warehouse
    with stopping_after(Step.LOAN_STAGE_WRITTEN) as inject_failure:
        loan_funnel.run_loan_funnel(drop_folder, warehouse, on_step=inject_failure)
    loan_funnel.run_loan_funnel(drop_folder, warehouse)
    drop_folder.deliver()
    loan_funnel.run_loan_funnel(drop_folder, warehouse)

    loan_stage_df = warehouse.loan_stage.read().select("file_date", "loan_id")
    funnel_stage_df = warehouse.funnel_stage.read().select("file_date", "source")
    return (
        loan_stage_df.unionByName(funnel_stage_df, allowMissingColumns=True)
        .groupBy("file_date")
        .agg(
            count("loan_id").alias("customer_stage_rows"),
            count_distinct("loan_id").alias("loans"),
            count("source").alias("funnel_stage_rows"),
        )
        .withColumn(
            "last_processed_date", lit(warehouse.loan_control.watermark()).cast("date")
        )
    )


def funnel_sheet_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only the funnel sheets of the pending workbooks and return the full ``funnel_stage`` table."""
    sandbox = Sandbox(spark, sf_dir, "funnel_stage")
    loan_funnel.load_funnel_sheets(sandbox.loan_intake(), sandbox.warehouse)
    return sandbox.warehouse.funnel_stage.read()


def customer_row_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the extracted customer rows to the staging schema, routing rows with no date or key to the rejects."""
    sandbox = Sandbox(spark, sf_dir)
    valid_df = loan_extracts.ingest_customer_rows(
        sandbox.read("loan_rows"), sandbox.warehouse
    )
    return valid_df.select("row_id", *FINAL_FUNNEL.names)


def latest_loan_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each staged loan's latest status and the resulting gate state: open, booked or closed."""
    return gate.latest_statuses(read_table(spark, sf_dir, "loan_stage"))


def status_gate_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the extracted customer rows that would pass the status gate, given the stored statuses."""
    valid_df = valid_stage_rows(read_table(spark, sf_dir, "loan_rows"))
    return gate.passing_rows(valid_df, read_table(spark, sf_dir, "loan_stage")).select(
        *GATED_ROW, "latest_status"
    )


def status_gate_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all extracted customer sheets as if sequentially and return the rows inserted into ``loan_stage``."""
    sandbox = Sandbox(spark, sf_dir, "loan_stage")
    return loan_extracts.gate_customer_rows(
        sandbox.read("loan_rows"), sandbox.warehouse, sandbox.watermark()
    ).select(*GATED_ROW)


def dropped_loan_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log and return the extracted customer rows that a load drops: undated, no_key, late, gated or duplicate."""
    sandbox = Sandbox(spark, sf_dir, "loan_stage")
    dropped_df = loan_extracts.log_dropped_rows(
        sandbox.read("loan_rows"), sandbox.warehouse, sandbox.watermark()
    )
    return dropped_df.select(
        "row_id",
        loan_key("source", "customer_id").alias("loan_id"),
        "file_date",
        "reason",
    )


def loan_stage_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the extracted customer rows on loan and date (insert-only, no status gate) and return ``loan_stage``."""
    sandbox = Sandbox(spark, sf_dir, "loan_stage")
    loan_extracts.merge_customer_rows(sandbox.read("loan_rows"), sandbox.warehouse)
    return sandbox.warehouse.loan_stage.read()


def funnel_stage_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the lender's funnel metrics on source and date (insert-only) and return ``funnel_stage``."""
    sandbox = Sandbox(spark, sf_dir, "funnel_stage")
    loan_extracts.merge_funnel_rows(sandbox.read("funnel_rows"), sandbox.warehouse)
    return sandbox.warehouse.funnel_stage.read()


def final_funnel_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and return the final funnel: one row per loan, with the first date of each stage."""
    return loan_funnel.rebuild_final_funnel(
        Sandbox(spark, sf_dir, "loan_stage").warehouse
    )


def final_funnel_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert newly staged rows into the final funnel and return it with each loan marked inserted, updated or kept."""
    sandbox = Sandbox(spark, sf_dir, "loan_stage")
    baseline_funnel_df = aggregate_final_funnel(sandbox.warehouse.loan_stage.read())
    _, inserted_df = run_in_parallel(
        spark,
        lambda: sandbox.warehouse.final_funnel.replace(baseline_funnel_df),
        lambda: loan_extracts.gate_customer_rows(
            sandbox.read("loan_rows"), sandbox.warehouse, sandbox.watermark()
        ),
    )
    changes_df = loan_funnel.upsert_final_funnel(inserted_df, sandbox.warehouse).select(
        "loan_id", "change"
    )
    return (
        sandbox.warehouse.final_funnel.read()
        .join(changes_df, "loan_id", "left")
        .fillna({"change": "kept"})
    )


def late_sheet_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill late-arriving sheets behind the watermark. Return the loans and dates whose row count changed."""
    sandbox = Sandbox(spark, sf_dir, "loan_stage", "loan_control")
    return loan_backfill.backfill_late_rows(
        sandbox.read("loan_rows"), sandbox.warehouse
    )


def late_workbook_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill workbooks that the loan job rejects as late. Return the loans and dates whose row count changed."""
    sandbox = Sandbox(spark, sf_dir, *STORED_TABLES)
    return loan_backfill.backfill_late_workbooks(
        sandbox.drop_folder("loan_workbooks"), sandbox.warehouse
    )


def loan_delivery_withdrawal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the extracted feeds, then roll back the first loaded delivery. Return the removed and added rows."""
    sandbox = Sandbox(spark, sf_dir, "loan_stage", "funnel_stage")
    load_args = (
        sandbox.read("loan_rows"),
        sandbox.read("funnel_rows"),
        sandbox.warehouse,
        sandbox.watermark(),
    )
    loan_withdrawal.load_deliveries(*load_args)
    first_sheet_id = (
        sandbox.warehouse.loan_stage.read().agg(F.min("sheet_id")).first()[0]
    )
    return loan_withdrawal.withdraw_delivery(*load_args, first_sheet_id)


def stage_schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the loan job with schema evolution on the staging tables. Return each value in the lender's added columns."""
    sandbox = Sandbox(spark, sf_dir, *STORED_TABLES)
    loan_funnel.run_loan_funnel(
        sandbox.drop_folder("loan_workbooks"), sandbox.warehouse, add_columns=True
    )
    return _unpivot_added_columns(sandbox, "loan_stage", "loan_id").union(
        _unpivot_added_columns(sandbox, "funnel_stage", "source")
    )


def _unpivot_added_columns(sandbox: Sandbox, name: str, key: str) -> DataFrame:
    """Unpivot the added columns to one row per non-null value, using the value column that matches its data type."""
    table = sandbox.warehouse.tables[name]
    value_types = {
        "number_value": "double",
        "time_value": "timestamp_ntz",
        "text_value": "string",
    }
    structs = []
    for field in table.added_columns():
        field_type, value = field.dataType.simpleString(), col(f"`{field.name}`")
        typed_values = [
            value if data_type == field_type else lit(None).cast(data_type)
            for data_type in value_types.values()
        ]
        struct_exprs = [lit(field.name), lit(field_type), *typed_values]
        structs.append(
            when(
                value.isNotNull(),
                struct(*[expr.alias(f"_{i}") for i, expr in enumerate(struct_exprs)]),
            )
        )
    value_ddl = ", ".join(
        f"{column} {data_type}" for column, data_type in value_types.items()
    )
    struct_array = array(*structs).cast(
        f"array<struct<column_name string, column_type string, {value_ddl}>>"
    )
    id_columns = lit(name).alias("table_name"), col(key).alias("row_key"), "file_date"
    return table.read().select(*id_columns, inline(array_compact(struct_array)))
