"""User profiles exported to the engagement service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from lendfeed.functions.numbers import finite_or_null, to_money, null_to_zero
from lendfeed.operators.dates import last_date
from lendfeed.operators.snapshots import NOT_DELIVERED

METRICS = ("eligible_spend", "eligible_txns", "prop_decile")


def build_row_profiles(snapshot: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build one profile per snapshot row, including any ``passthrough_cols``.

    Null metrics become 0, as do NaN and infinity, which JSON cannot represent.
    """
    return snapshot.select(
        col("user_id").alias("identity"),
        *passthrough_cols,
        null_to_zero(finite_or_null(col("total_spends").cast("double"))).alias(
            "eligible_spend"
        ),
        null_to_zero("number_of_transactions").alias("eligible_txns"),
        null_to_zero("emi_prop_decile_count").alias("prop_decile"),
    )


def user_profiles(snapshot: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate accounts and aggregate them into one profile per user and any additional grouping ``keys``."""
    accounts = (
        build_row_profiles(
            snapshot.filter(col("user_id").isNotNull()), *keys, "account_num"
        )
        .groupBy("identity", *keys, "account_num")
        .agg(*[F.max(metric).alias(metric) for metric in METRICS])
    )
    return accounts.groupBy("identity", *keys).agg(
        count("*").alias("accounts"),
        F.sum(to_money("eligible_spend")).cast("double").alias("eligible_spend"),
        F.sum("eligible_txns").alias("eligible_txns"),
        F.max("prop_decile").alias("prop_decile"),
    )


def changed_profiles(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Return profiles that are new, changed or removed since the latest history date. Removed profiles get defaults."""
    previous_snapshot = history.filter(col("file_date") == last_date(history))
    current = user_profiles(snapshot).select("identity", struct(*METRICS).alias("now"))
    previous = user_profiles(previous_snapshot).select(
        "identity", struct(*METRICS).alias("then")
    )
    change_type = (
        when(col("then").isNull(), "new")
        .when(col("now").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        current.join(previous, "identity", "full")
        .filter(~col("now").eqNullSafe(col("then")))
        .select(
            "identity",
            change_type.alias("change"),
            null_to_zero("now.eligible_spend").alias("eligible_spend"),
            null_to_zero("now.eligible_txns").alias("eligible_txns"),
            coalesce("now.prop_decile", lit(NOT_DELIVERED)).alias("prop_decile"),
        )
    )
