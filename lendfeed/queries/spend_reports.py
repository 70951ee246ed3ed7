"""Reports on card spend, the account map and feed deliveries."""

from pyspark.sql import DataFrame, SparkSession

from lendfeed.analytics import accounts, deliveries, spend
from lendfeed.operators.transactions import clean_transactions
from lendfeed.sources.dataset import read_table


def unmapped_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return accounts with transactions but no mapping, which snapshots omit, along with any likely match."""
    transactions_df = clean_transactions(read_table(spark, sf_dir, "txn_rows"))
    return accounts.unmapped_accounts(
        transactions_df, read_table(spark, sf_dir, "account_map")
    )


def spend_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily delivered and snapshot spend, showing loss from missing mappings and fan-out from duplicates."""
    transactions_df = clean_transactions(read_table(spark, sf_dir, "txn_rows"))
    return accounts.spend_reconciliation(
        transactions_df, read_table(spark, sf_dir, "account_map")
    )


def account_map_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the account mappings that would duplicate, drop or overwrite profiles."""
    return accounts.audit_account_map(read_table(spark, sf_dir, "account_map"))


def linked_account_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group linked accounts into households (connected components) so that each household is contacted once."""
    return accounts.linked_account_groups(read_table(spark, sf_dir, "account_map"))


def txn_cell_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate rows and rows with missing, unparseable or out-of-range values per transaction sheet."""
    return deliveries.txn_cell_quality(read_table(spark, sf_dir, "txn_rows"))


def resent_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transaction sheets that are full or truncated copies of an earlier sheet and would double-count spend."""
    return deliveries.resent_sheets(read_table(spark, sf_dir, "txn_rows"))


def delivery_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily sheet count, row count and arrival delay for each of the three feeds."""
    feeds = {
        feed: read_table(spark, sf_dir, f"{feed}_rows")
        for feed in ("txn", "loan", "funnel")
    }
    return deliveries.delivery_calendar(feeds)


def rolling_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's rolling 7-day and 30-day spend and 30-day activity for every snapshot date."""
    return spend.rolling_spend(read_table(spark, sf_dir, "snapshot_history"))


def top_spenders_by_decile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten accounts by spend per decile and day, for offer targeting."""
    return spend.top_spenders(read_table(spark, sf_dir, "snapshot_history"))


def dormant_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return previously active accounts that are still mapped but have had no transactions for at least two weeks."""
    return spend.dormant_accounts(read_table(spark, sf_dir, "snapshot_history"))


def decile_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse each account's decile history into validity periods (SCD Type 2)."""
    return spend.decile_periods(read_table(spark, sf_dir, "snapshot_history"))


def decile_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return week-over-week account transitions between deciles."""
    return spend.decile_migration(read_table(spark, sf_dir, "snapshot_history"))


def decile_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure weekly drift in the decile distribution (population stability index) to detect scoring changes."""
    return spend.decile_drift(read_table(spark, sf_dir, "snapshot_history"))


def spend_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days on which an account spent more than ten times its trailing average per spending day."""
    return spend.spend_spikes(read_table(spark, sf_dir, "snapshot_history"))


def snapshot_population_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the accounts added to and removed from the snapshot on each date."""
    return spend.population_changes(read_table(spark, sf_dir, "snapshot_history"))
