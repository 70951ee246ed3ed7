"""Reports on the loan funnel."""

from pyspark.sql import DataFrame, SparkSession

from lendfeed.analytics import bookings, funnel, loan_audits
from lendfeed.operators.loan_rows import valid_stage_rows
from lendfeed.sources.dataset import read_table


def _read_loan_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "loan_stage")


def funnel_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count loans reaching each of the ten stages per source, with overall and step conversion rates."""
    return funnel.conversion(_read_loan_stage(spark, sf_dir))


def stalled_loans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List open, unbooked loans with no progress for a week, and the stage they stalled at, for follow-up."""
    return funnel.stalled_loans(_read_loan_stage(spark, sf_dir))


def stage_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the number of days between consecutive stages, per source."""
    return funnel.stage_durations(_read_loan_stage(spark, sf_dir))


def booking_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative booking rate by week for each weekly cohort of new loans."""
    return funnel.booking_cohorts(_read_loan_stage(spark, sf_dir))


def funnel_daily_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count loans at each funnel stage as of every historical date."""
    return funnel.daily_position(_read_loan_stage(spark, sf_dir))


def stage_order_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find skipped or out-of-order stages, which indicate tracking gaps."""
    return funnel.order_violations(_read_loan_stage(spark, sf_dir))


def booking_chance_by_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the probability that a loan is booked within 30 days, by source and stage."""
    return funnel.booking_chances(_read_loan_stage(spark, sf_dir))


def booking_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate booked loans, approvals and amounts by source and week, with subtotals and a grand total."""
    return bookings.booking_totals(_read_loan_stage(spark, sf_dir))


def source_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute customers' first bookings to sources using first-touch, last-touch and linear attribution."""
    return bookings.source_attribution(_read_loan_stage(spark, sf_dir))


def spend_at_application(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each loan to its customer's latest prior card metrics, to test whether decile predicts bookings."""
    return bookings.spend_at_application(
        _read_loan_stage(spark, sf_dir), read_table(spark, sf_dir, "snapshot_history")
    )


def decile_booking_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute lift over the overall booking rate, by customer decile at application."""
    return bookings.decile_booking_lift(
        _read_loan_stage(spark, sf_dir), read_table(spark, sf_dir, "snapshot_history")
    )


def approval_turnaround(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the time from booking to approval and the number of loans still pending, per source."""
    return bookings.approval_turnaround(_read_loan_stage(spark, sf_dir))


def funnel_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the lender's reported daily metrics against its customer rows, per source and day."""
    return loan_audits.funnel_reconciliation(
        read_table(spark, sf_dir, "funnel_stage"), _read_loan_stage(spark, sf_dir)
    )


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize status transitions between consecutive raw feed reports, including those the status gate rejects."""
    return loan_audits.status_transitions(
        valid_stage_rows(read_table(spark, sf_dir, "loan_rows"))
    )


def split_loan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find loans split across multiple loan_ids by inconsistent key formatting, and the canonical ID for each."""
    return loan_audits.split_loan_keys(_read_loan_stage(spark, sf_dir))
