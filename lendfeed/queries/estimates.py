"""Approximate aggregations and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from lendfeed.analytics import models, sketches
from lendfeed.operators.transactions import clean_transactions
from lendfeed.queries.sandbox import Sandbox
from lendfeed.sources.dataset import read_table


def _read_clean_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_transactions(read_table(spark, sf_dir, "txn_rows"))


def approx_active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert one sketch per date, then estimate daily, weekly and cumulative counts of accounts with spend."""
    sketch_table = Sandbox(spark, sf_dir).warehouse.account_sketches
    sketch_table.upsert(
        sketches.daily_account_sketches(_read_clean_transactions(spark, sf_dir))
    )
    return sketches.active_accounts(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of transaction amounts in each decile."""
    return sketches.amount_quantiles(read_table(spark, sf_dir, "txn_rows"))


def heavy_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: pooled or anomalous accounts with at least 0.1% of all transaction rows."""
    return sketches.heavy_accounts(_read_clean_transactions(spark, sf_dir))


def approx_funnel_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct customer count at each stage, per source and overall."""
    return sketches.funnel_reach(read_table(spark, sf_dir, "loan_stage"))


def approx_spend_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's approximate spend decile alongside the lender's decile."""
    return sketches.spend_deciles(_read_clean_transactions(spark, sf_dir))


def booking_propensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each loan's probability of booking within 14 days, using a model trained on loans' first reports."""
    return models.booking_propensity(read_table(spark, sf_dir, "loan_stage"))


def missing_decile_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate deciles from spend for accounts the lender never scored and, for validation, all other accounts."""
    return models.estimate_deciles(_read_clean_transactions(spark, sf_dir))


def spend_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accounts into five campaign segments by spend frequency and amount."""
    return models.spend_segments(_read_clean_transactions(spark, sf_dir))


def weekly_spend_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each account's weekly spend, backtested against the last week of the history."""
    return models.forecast_weekly_spend(read_table(spark, sf_dir, "snapshot_history"))
