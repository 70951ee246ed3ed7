"""Audits for inconsistencies in the loan feed and details that the stage table does not show."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lead,
    lower,
    regexp_replace,
    struct,
    when,
)

from lendfeed.functions.numbers import null_to_zero
from lendfeed.functions.text import strip, strip_leading_zeros
from lendfeed.operators.gate import latest_report
from lendfeed.operators.joins import join_lookup

# Stages for which the lender also reports its own daily totals.
_REPORTED_METRICS = ("get_otp", "bookings")


def funnel_reconciliation(funnel_stage: DataFrame, loan_stage: DataFrame) -> DataFrame:
    """Reconcile the lender's reported totals with loan counts from the customer rows, per source and date."""
    keys = [strip("source").alias("source"), "file_date"]
    reported = funnel_stage.groupBy(*keys).agg(
        struct(*[F.max(s).alias(s) for s in _REPORTED_METRICS]).alias("reported")
    )
    counted = (
        loan_stage.filter(col("source").isNotNull())
        .groupBy(*keys, "loan_id")
        .agg(*[F.min(s).alias(s) for s in _REPORTED_METRICS])
        .groupBy("source", "file_date")
        .agg(struct(*[count(s).alias(s) for s in _REPORTED_METRICS]).alias("counted"))
    )
    outcome = (
        when(col("counted").isNull(), "reported_only")
        .when(col("reported").isNull(), "counted_only")
        .when(col("reported") == col("counted"), "match")
        .otherwise("differs")
    )
    return reported.join(counted, ["source", "file_date"], "full").select(
        "source",
        "file_date",
        *[col(f"reported.{s}").alias(f"reported_{s}") for s in _REPORTED_METRICS],
        *[
            null_to_zero(f"counted.{s}").alias(f"counted_{s}")
            for s in _REPORTED_METRICS
        ],
        outcome.alias("outcome"),
    )


def status_transitions(stage_rows: DataFrame) -> DataFrame:
    """Count status transitions between consecutive reports of a loan, with the mean days per transition."""
    loan_window = Window.partitionBy("loan_id").orderBy("file_date")
    return (
        stage_rows.groupBy("loan_id", "file_date")
        .agg(latest_report().alias("report"))
        .withColumn("next", lead("report").over(loan_window))
        .filter(col("next").isNotNull())
        .groupBy(
            col("report.status").alias("from_status"),
            col("next.status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("loan_id").alias("loans"),
            avg(datediff("next.file_date", "file_date")).alias("mean_days"),
        )
    )


def split_loan_keys(stage: DataFrame) -> DataFrame:
    """Map loan_ids that differ only by source case, leading zeros or a trailing ``.0`` to a canonical loan_id."""
    join_keys = ["plain_source", "plain_customer"]
    normalized_customer = strip_leading_zeros(
        regexp_replace(strip("customer_id"), r"\.0\z", "")
    )
    variants = (
        stage.filter(col("source").isNotNull() & col("customer_id").isNotNull())
        .groupBy(
            lower(strip("source")).alias("plain_source"),
            normalized_customer.alias("plain_customer"),
            "loan_id",
        )
        .agg(count("*").alias("row_count"))
    )
    canonical_ids = (
        variants.groupBy(*join_keys)
        .agg(
            F.min(struct(-col("row_count"), "loan_id")).alias("main"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
        .select(*join_keys, col("main.loan_id").alias("main_loan_id"))
    )
    return join_lookup(variants, canonical_ids, join_keys, "inner")
