"""Jobs that run against catalog tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from lendfeed.functions.numbers import to_money, null_to_zero
from lendfeed.plans.daily_run import run_daily_feeds
from lendfeed.plans.erasure import departed_users, erase_users
from lendfeed.plans.loan_funnel import rebuild_final_funnel
from lendfeed.queries.sandbox import RUN_DATE, Sandbox

# Maps each output table to its (key column, amount column).
_SUMMED = {
    "active_snapshot": ("account_num", "total_spends"),
    "snapshot_history": ("account_num", "total_spends"),
    "loan_stage": ("loan_id", "booked_amount"),
    "funnel_stage": ("source", "booked_amount"),
    "final_funnel": ("loan_id", "booked_amount"),
}


def named_tables_job(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run all daily feeds against catalog tables.

    Return row counts, distinct key counts and total amounts by date, reading each table by its catalog name only.
    """
    seed_tables = (
        "active_snapshot",
        "snapshot_history",
        "loan_stage",
        "funnel_stage",
        "loan_control",
    )
    sandbox = Sandbox(spark, sf_dir, *seed_tables, in_catalog=True)
    schema = sandbox.warehouse.schema
    sandbox.read("account_map").write.saveAsTable(
        f"{schema}.account_map", format="parquet"
    )
    drop_folders = sandbox.drop_folder("txn_workbooks"), sandbox.drop_folder(
        "loan_workbooks"
    )
    run_daily_feeds(
        *drop_folders,
        spark.table(f"{schema}.account_map"),
        sandbox.warehouse,
        run_date,
        sandbox.receiver(),
    )

    def summarize_table(
        table_name: str, key_column: str, amount_column: str
    ) -> DataFrame:
        by_date = spark.table(f"{schema}.{table_name}").groupBy(
            lit(table_name).alias("table_name"), "file_date"
        )
        total_amount = (
            null_to_zero(F.sum(to_money(amount_column))).cast("double").alias("amount")
        )
        return by_date.agg(
            count("*").alias("row_count"),
            count_distinct(key_column).alias("distinct_keys"),
            total_amount,
        )

    return reduce(
        DataFrame.union,
        [
            summarize_table(table_name, *columns)
            for table_name, columns in _SUMMED.items()
        ],
    )


def departed_user_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase users who are no longer in the account map. Report the erased and retained rows by table and date."""
    sandbox = Sandbox(
        spark,
        sf_dir,
        "active_snapshot",
        "snapshot_history",
        "loan_stage",
        in_catalog=True,
    )
    rebuild_final_funnel(sandbox.warehouse)
    return erase_users(
        sandbox.warehouse,
        departed_users(sandbox.warehouse, sandbox.read("account_map")),
    )
