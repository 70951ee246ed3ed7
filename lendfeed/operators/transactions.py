"""Card transactions: parse raw cells into typed rows and aggregate them per account and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct, trim, when

from lendfeed.functions.numbers import parse_money, null_to_zero, parse_integer
from lendfeed.schemas import TXN_SHEET_COLUMNS


def cleaned_account() -> Column:
    """Trim surrounding spaces from the account number. Leading zeros are significant and are preserved."""
    return trim("mt_acct")


def cleaned_decile() -> Column:
    """Parse the decile, truncating toward zero. Non-numeric values and 32-bit overflows become 0."""
    # Fast path: most cells hold a valid decile (1-10), which can be detected without a regular expression.
    cell = col("emi_prop_decile")
    is_valid = ((octet_length(cell) == 1) & cell.between("1", "9")) | (cell == "10")
    return null_to_zero(
        when(is_valid, cell.cast("int")).otherwise(
            parse_integer("emi_prop_decile").try_cast("int")
        )
    )


def clean_transactions(cells: DataFrame) -> DataFrame:
    """Parse the raw columns into account_num, an exact amount and a decile. Unparseable numbers become 0."""
    return cells.withColumns(
        {
            "account_num": cleaned_account(),
            "amount": null_to_zero(parse_money("txn_amount")),
            "decile": cleaned_decile(),
        }
    ).drop(*TXN_SHEET_COLUMNS)


def roll_up_accounts(transactions: DataFrame) -> DataFrame:
    """Aggregate exact total spend, transaction count and maximum decile per file_date and account.

    All three support partial aggregation, so a skewed key such as a pooled account shuffles one row per task and date.
    """
    return transactions.groupBy("file_date", "account_num").agg(
        F.sum("amount").alias("total_spends"),
        count("*").alias("number_of_transactions"),
        F.max("decile").alias("emi_prop_decile_count"),
    )


def roll_up_dated_cells(cells: DataFrame) -> DataFrame:
    """Clean and roll up the raw transaction rows that have a file_date."""
    return roll_up_accounts(
        clean_transactions(cells.filter(col("file_date").isNotNull()))
    )


def combine_rollups(rollups: DataFrame, *keys: str) -> DataFrame:
    """Merge partial rollups by the given keys. Equivalent to aggregating all their transactions at once."""
    return rollups.groupBy(*keys).agg(
        F.sum("total_spends").alias("total_spends"),
        F.sum("number_of_transactions").alias("number_of_transactions"),
        F.max("emi_prop_decile_count").alias("emi_prop_decile_count"),
    )


def get_latest_rollups(rollups: DataFrame, key: str) -> DataFrame:
    """Return the latest rollup for each key. Expects one input row per key and file_date."""
    row = struct(
        "file_date", "total_spends", "number_of_transactions", "emi_prop_decile_count"
    )
    return rollups.groupBy(key).agg(F.max(row).alias("newest")).select(key, "newest.*")
