"""Approximate aggregations that use mergeable sketches to avoid a full shuffle or sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    size,
    unix_date,
    when,
)

from lendfeed.analytics.bookings import identified_customers
from lendfeed.functions.numbers import parse_money
from lendfeed.operators.transactions import cleaned_decile
from lendfeed.schemas import STAGES
from lendfeed.sources.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5000


def daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Build an HLL sketch of active accounts per date. Union the sketches to estimate distinct accounts over a range."""
    account = nullif(col("account_num"), lit(""))
    dated_txns = transactions.filter(col("file_date").isNotNull())
    return dated_txns.groupBy("file_date").agg(
        hll_sketch_agg(account, HLL_BITS).alias("sketch")
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct accounts. The global window has only one row per date."""
    date_window = Window.orderBy("day_no")

    def estimate_distinct(frame_start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(frame_start, 0))
        )

    return sketches.withColumn("day_no", unix_date("file_date")).select(
        "file_date",
        hll_sketch_estimate("sketch").alias("accounts_day"),
        estimate_distinct(-6).alias("accounts_7d"),
        estimate_distinct(Window.unboundedPreceding).alias("accounts_to_date"),
    )


def amount_quantiles(raw_txns: DataFrame) -> DataFrame:
    """Return the count and approximate p50, p90 and p99 of the parseable amounts per decile."""
    deciles = (
        raw_txns.select(
            cleaned_decile().alias("decile"),
            parse_money("txn_amount").cast("double").alias("amount"),
        )
        .groupBy("decile")
        .agg(
            count("amount").alias("transactions"),
            percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantiles = [
        col("quantiles")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))
    ]
    return deciles.filter(col("transactions") > 0).select(
        "decile", "transactions", *quantiles
    )


def heavy_accounts(transactions: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return heavy hitters with at least ``1 / one_in`` of all rows. Partial aggregation keeps exact counts cheap."""
    account_txns = transactions.filter(col("account_num").isNotNull())
    counts = materialize(
        account_txns.groupBy("account_num").agg(count("*").alias("estimated_rows"))
    )
    return counts.filter(
        col("estimated_rows") * one_in >= counts.agg(F.sum("estimated_rows")).scalar()
    )


def funnel_reach(stage: DataFrame) -> DataFrame:
    """Estimate the distinct customers who reached each stage, per source. Rows with a null source are the totals."""
    stage_customers = [
        when(col(name).isNotNull(), col("customer_id")) for name in STAGES
    ]
    per_source = (
        identified_customers(stage)
        .groupBy("source")
        .agg(
            array(
                *[hll_sketch_agg(customer, HLL_BITS) for customer in stage_customers]
            ).alias("sketches")
        )
        .select("source", posexplode("sketches").alias("place", "sketch"))
        .filter(hll_sketch_estimate("sketch") > 0)
        .withColumn("stage_no", col("place") + 1)
    )
    # Each sketch contributes to its own source and to the total, where the union deduplicates customers.
    return (
        per_source.withColumn("source", explode(array("source", lit(None))))
        .groupBy("source", "stage_no")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))
    )


def spend_deciles(transactions: DataFrame) -> DataFrame:
    """Return each account's total spend, lender decile and spend decile. Approximate cut points avoid a global sort."""
    accounts = materialize(
        transactions.filter(col("account_num").isNotNull())
        .groupBy("account_num")
        .agg(
            F.sum("amount").cast("double").alias("total_spends"),
            F.max("decile").alias("lender_decile"),
        )
    )
    cuts = accounts.agg(
        percentile_approx(
            "total_spends", [i / 10 for i in range(1, 10)], QUANTILE_ACCURACY
        )
    )
    cuts_below = F.filter("cuts", lambda cut: cut < col("total_spends"))
    return (
        accounts.withColumn("cuts", cuts.scalar())
        .withColumn("spend_decile", size(cuts_below) + 1)
        .drop("cuts")
    )
