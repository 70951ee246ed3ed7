"""Data quality audits for records that the jobs' rules silently drop, overwrite or misdate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendfeed.analytics import blind_spots
from lendfeed.operators.loan_rows import valid_funnel_rows, valid_stage_rows
from lendfeed.operators.workbooks import readable_loan_rules
from lendfeed.queries.sandbox import RUN_DATE, Sandbox
from lendfeed.schemas import FUNNEL_STAGE
from lendfeed.sources.control import read_watermark
from lendfeed.sources.dataset import read_table


def final_status_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find loans whose final funnel status differs from their latest status, such as BOOKED after approval."""
    return blind_spots.final_status_mismatches(read_table(spark, sf_dir, "loan_stage"))


def gate_lost_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find loan stages reported only in rows rejected by the status gate or the insert-only rule."""
    watermark = read_watermark(read_table(spark, sf_dir, "loan_control"))
    valid_rows = valid_stage_rows(read_table(spark, sf_dir, "loan_rows"), watermark)
    return blind_spots.rejected_stage_progress(
        valid_rows, read_table(spark, sf_dir, "loan_stage"), col("sheet_id")
    )


def ignored_funnel_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lender corrections to daily metrics that funnel_stage ignores because it keeps the first values loaded."""
    valid_rows = valid_funnel_rows(read_table(spark, sf_dir, "funnel_rows"))
    ignored_rows = blind_spots.ignored_corrections(
        valid_rows, read_table(spark, sf_dir, "funnel_stage"), col("sheet_id")
    )
    return ignored_rows.select("row_id", *FUNNEL_STAGE.names)


def profile_overwrite_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users with conflicting profiles, whose final state at the receiver depends on batch order."""
    return blind_spots.overwritten_profiles(
        read_table(spark, sf_dir, "active_snapshot")
    )


def txn_name_date_audit(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find transaction workbooks whose filename date is missing or inconsistent with their arrival time."""
    return blind_spots.suspect_filename_dates(
        read_table(spark, sf_dir, "txn_workbooks"), run_date
    )


def header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the dates on which each loan sheet column appeared and how often its header spelling changed."""
    return blind_spots.header_drift(
        Sandbox(spark, sf_dir).loan_intake(readable_loan_rules()).blocks
    )
