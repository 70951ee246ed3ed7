"""Roll back a bad loan delivery, which insert-only loads cannot correct.

A delivery is the set of customer and funnel rows with one sheet_id. Its rows may have blocked later inserts, so
deleting them is not enough: the affected loans and sources are reprocessed from the feeds with the delivery excluded.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lendfeed.operators import gate, loan_rows
from lendfeed.operators.dates import distinct_dates
from lendfeed.operators.final_funnel import aggregate_final_funnel
from lendfeed.operators.joins import join_lookup, filter_by_keys
from lendfeed.operators.merge import rows_to_insert
from lendfeed.plans import loan_extracts, loan_funnel
from lendfeed.schemas import LOAN_ROWS
from lendfeed.session import run_in_parallel
from lendfeed.sources.scratch import materialize
from lendfeed.sources.warehouse import Warehouse

# Lineage columns for the staging tables. Rows loaded any other way have null lineage and are never withdrawn.
LINEAGE_SCHEMA = StructType([LOAN_ROWS["row_id"], LOAN_ROWS["sheet_id"]])


def load_deliveries(
    customer_rows: DataFrame,
    funnel_rows: DataFrame,
    warehouse: Warehouse,
    watermark: date | None,
) -> None:
    """Load both extracted feeds with the lineage needed to withdraw a delivery, and rebuild the final funnel.

    Previously withdrawn deliveries are excluded, even if the feeds still contain them.
    """
    customer_rows, funnel_rows = _exclude_withdrawn_deliveries(
        customer_rows, warehouse
    ), _exclude_withdrawn_deliveries(funnel_rows, warehouse)

    def load_customers() -> None:
        loan_extracts.gate_customer_rows(customer_rows, warehouse, watermark)
        loan_funnel.rebuild_final_funnel(warehouse)

    warehouse.loan_stage.add_columns(LINEAGE_SCHEMA)
    warehouse.funnel_stage.add_columns(LINEAGE_SCHEMA)
    run_in_parallel(
        warehouse.spark,
        load_customers,
        lambda: loan_extracts.merge_funnel_rows(funnel_rows, warehouse),
    )


def withdraw_delivery(
    customer_rows: DataFrame,
    funnel_rows: DataFrame,
    warehouse: Warehouse,
    watermark: date | None,
    sheet_id: int | None,
) -> DataFrame:
    """Restore the tables to what ``load_deliveries`` would produce without this or any previously withdrawn delivery.

    Returns each ``removed`` or ``added`` feed row with its table_name and row_key. Each table is written once,
    and an interrupted withdrawal is safe to rerun. A sheet_id that matches no rows leaves the loaded data unchanged.
    """
    spark = warehouse.spark
    sheet_id_col = col("sheet_id")
    warehouse.withdrawn_deliveries.append(
        spark.range(1).select(lit(sheet_id).alias("sheet_id")).dropna()
    )
    customer_rows, funnel_rows = loan_rows.valid_stage_rows(
        customer_rows, watermark
    ), loan_rows.valid_funnel_rows(funnel_rows)

    def reprocess_table(
        table_name: str,
        feed: DataFrame,
        key: str,
        select_inserts: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        table = warehouse.tables[table_name]
        delivery = feed.filter(sheet_id_col == sheet_id)
        existing_rows = filter_by_keys(table.read(), delivery, key)
        replay_rows = _exclude_withdrawn_deliveries(
            filter_by_keys(feed, delivery, key), warehouse
        )
        before = existing_rows.dropna(subset="row_id")
        after = materialize(
            select_inserts(replay_rows, existing_rows.filter("row_id IS NULL"))
        )

        def diff_rows(left: DataFrame, right: DataFrame, change_type: str) -> DataFrame:
            columns = [
                f"'{table_name}' AS table_name",
                *LINEAGE_SCHEMA.names,
                f"{key} AS row_key",
                "file_date",
            ]
            return left.join(right, "row_id", "left_anti").selectExpr(
                *columns, f"'{change_type}' AS change"
            )

        changes = materialize(
            diff_rows(before, after, "removed").union(diff_rows(after, before, "added"))
        )
        if dates := distinct_dates(changes):
            partition_rows = table.read_dates(dates)
            unchanged_rows = partition_rows.dropna(subset="row_id").join(
                changes, "row_id", "left_anti"
            )
            retained_rows = partition_rows.filter("row_id IS NULL").unionByName(
                unchanged_rows
            )
            new_rows = after.join(changes, "row_id", "left_semi")
            table.replace_dates(
                retained_rows.unionByName(new_rows, allowMissingColumns=True), dates
            )
        return changes

    def reprocess_customer_rows() -> DataFrame:
        changes = reprocess_table(
            "loan_stage",
            customer_rows,
            "loan_id",
            lambda incoming, existing: gate.admitted_rows(
                incoming, existing, sheet_id_col
            ),
        )
        affected_loan_ids = (
            customer_rows.filter(sheet_id_col == sheet_id).select("loan_id").distinct()
        )
        unaffected_loans = warehouse.final_funnel.read().join(
            affected_loan_ids, "loan_id", "left_anti"
        )
        refreshed_loans = aggregate_final_funnel(
            filter_by_keys(warehouse.loan_stage.read(), affected_loan_ids, "loan_id")
        )
        warehouse.final_funnel.replace(
            unaffected_loans.unionByName(refreshed_loans, allowMissingColumns=True)
        )
        return changes

    def reprocess_funnel_rows() -> DataFrame:
        return reprocess_table(
            "funnel_stage",
            funnel_rows,
            "source",
            lambda incoming, existing: rows_to_insert(
                incoming, existing, "source", sheet_id_col
            ),
        )

    return DataFrame.union(
        *run_in_parallel(spark, reprocess_customer_rows, reprocess_funnel_rows)
    )


def _exclude_withdrawn_deliveries(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    return join_lookup(
        feed, warehouse.withdrawn_deliveries.read(), ["sheet_id"], "left_anti"
    )
