"""Booking reports: totals, source attribution and pre-application card spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    get,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
)

from lendfeed.analytics.funnel import build_loan_journeys
from lendfeed.analytics.spend import is_valid_decile
from lendfeed.functions.dates import truncate_to_hour, week_start
from lendfeed.functions.numbers import finite_or_null, to_money, null_to_zero
from lendfeed.functions.text import strip
from lendfeed.operators.gate import APPROVED, BOOKED, latest_report, status
from lendfeed.operators.joins import join_lookup, filter_by_keys
from lendfeed.operators.profiles import user_profiles
from lendfeed.schemas import MONEY
from lendfeed.sources.scratch import materialize, materialize_in_small_splits

# Aggregation levels of the cube over source and week, indexed by grouping id.
_LEVELS = ("source_week", "source", "week", "all")


def booking_totals(stage: DataFrame) -> DataFrame:
    """Aggregate booked loans, approvals and amounts by source and week, with subtotals and a grand total."""
    loans = build_loan_journeys(
        stage,
        F.max(finite_or_null("booked_amount")).alias("amount"),
        bool_or(status() == APPROVED).alias("approved"),
    )
    return (
        loans.filter(col("bookings").isNotNull())
        .select(
            "source",
            week_start("bookings").alias("week_start"),
            "approved",
            to_money("amount").alias("amount"),
        )
        .cube("source", "week_start")
        .agg(
            get(lit(list(_LEVELS)), grouping_id().cast("int")).alias("level"),
            count("*").alias("loans"),
            count_if("approved").alias("approved_loans"),
            F.sum("amount").cast("double").alias("booked_amount"),
        )
        .select(
            "level", "source", "week_start", "loans", "approved_loans", "booked_amount"
        )
    )


def identified_customers(stage: DataFrame) -> DataFrame:
    """Strip whitespace from source and customer_id, and keep the stage rows where both are non-empty."""
    stripped = stage.withColumns(
        {"source": strip("source"), "customer_id": strip("customer_id")}
    )
    return stripped.filter((col("source") != "") & (col("customer_id") != ""))


def source_attribution(stage: DataFrame) -> DataFrame:
    """Attribute customers' first bookings to sources using first-touch, last-touch and linear attribution."""
    customers = identified_customers(stage)
    contacts = customers.groupBy("customer_id", "source").agg(
        F.min("file_date").alias("touch_date")
    )
    bookings = customers.filter(col("bookings").isNotNull())
    first_bookings = bookings.groupBy("customer_id").agg(
        F.min("bookings").alias("booking_date")
    )
    touches = materialize(
        join_lookup(contacts, first_bookings, ["customer_id"], "inner")
        .filter(col("touch_date") <= col("booking_date"))
        .select("customer_id", "source", struct("touch_date", "source").alias("touch"))
    )
    conversion_paths = touches.groupBy("customer_id").agg(
        F.min("touch").alias("first"),
        F.max("touch").alias("last"),
        count("*").alias("touches"),
    )
    # Sum the shares as decimals so the result does not depend on row order.
    share = (1 / col("touches")).cast("decimal(22,20)")
    return (
        join_lookup(touches, conversion_paths, ["customer_id"], "inner")
        .groupBy("source")
        .agg(
            count_if(col("touch") == col("first")).alias("first_touch"),
            count_if(col("touch") == col("last")).alias("last_touch"),
            F.sum(share).cast("double").alias("equal_credit"),
        )
    )


def spend_at_application(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Join each loan to its customer's card metrics from the latest snapshot before the loan first appeared.

    Each loan needs only one day of history, so the history is filtered to those dates before it is aggregated.
    """
    join_keys = ["user_id", "file_date"]
    has_snapshot = col("file_date").isNotNull()
    loans = materialize_in_small_splits(_last_snapshot_dates(stage, history))
    matched = materialize(loans.filter(has_snapshot))
    user_day = struct(*join_keys).alias("user_day")
    snapshots = filter_by_keys(
        history.select("*", user_day).drop(*join_keys),
        matched.select(user_day),
        "user_day",
    )
    profiles = user_profiles(
        snapshots.select("*", "user_day.*"), "file_date"
    ).withColumnRenamed("identity", "user_id")
    return (
        join_lookup(matched, profiles, join_keys)
        .unionByName(loans.filter(~has_snapshot), allowMissingColumns=True)
        .withColumnsRenamed(
            {
                "file_date": "snapshot_date",
                "eligible_spend": "total_spends",
                "prop_decile": "decile",
            }
        )
        .select(
            "loan_id", "first_date", "booked", "snapshot_date", "total_spends", "decile"
        )
    )


def _last_snapshot_dates(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Return each loan with its customer's user_id and latest file_date before the loan, or null if there is none.

    The as-of join is implemented as an equi-join to a per-user array of distinct snapshot dates.
    """
    loans = build_loan_journeys(stage, F.min(strip("customer_id")).alias("customer"))
    timelines = (
        history.groupBy("user_id")
        .agg(collect_set("file_date").alias("timeline"))
        .withColumn("customer", col("user_id").cast("string"))
    )
    as_of_date = array_max(F.filter("timeline", lambda day: day < col("first_date")))
    return join_lookup(loans, timelines, ["customer"]).select(
        "loan_id",
        "first_date",
        col("bookings").isNotNull().alias("booked"),
        "user_id",
        as_of_date.alias("file_date"),
    )


def decile_booking_lift(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the booking rate and its lift over the overall rate, by decile at application time.

    Loans whose customer had no card or no score are grouped under a null decile.
    """
    decile = when(is_valid_decile(col("decile")), col("decile")).alias("decile")
    booked = col("booked").cast("int")
    # The unpartitioned window sees only one row per decile.
    overall_rate = expr("try_divide(sum(booked_loans) OVER (), sum(loans) OVER ())")
    return (
        spend_at_application(stage, history)
        .groupBy(decile)
        .agg(
            count("*").alias("loans"),
            F.sum(booked).alias("booked_loans"),
            avg(booked).alias("booked_rate"),
        )
        .withColumn("lift", try_divide("booked_rate", overall_rate))
    )


def approval_turnaround(stage: DataFrame) -> DataFrame:
    """Compute approval turnaround and backlog per source for loans reported as BOOKED.

    A loan counts as approved if its first APPROVED report is on or after its first BOOKED report, and as waiting if
    its latest status is BOOKED.
    """

    def first_status_date(target_status: str) -> Column:
        return F.min(when(status() == target_status, col("file_date")))

    loans = build_loan_journeys(
        stage,
        first_status_date(BOOKED).alias("booked_on"),
        datediff(first_status_date(APPROVED), first_status_date(BOOKED)).alias("days"),
        latest_report().alias("latest"),
    )
    days_to_approval = when(col("days") >= 0, col("days"))
    waiting_since = when(col("latest.status") == BOOKED, col("booked_on"))
    return (
        loans.filter(col("booked_on").isNotNull())
        .groupBy("source")
        .agg(
            count("*").alias("booked_loans"),
            count(days_to_approval).alias("approved_loans"),
            avg(days_to_approval).alias("mean_days_to_approval"),
            count(waiting_since).alias("waiting_loans"),
            F.min(waiting_since).alias("waiting_since"),
        )
    )


def reported_bookings(stage_rows: DataFrame) -> DataFrame:
    """Return distinct bookings from BOOKED or APPROVED rows that have a booking timestamp."""
    return distinct_bookings(
        stage_rows.filter(
            status().isin(BOOKED, APPROVED) & col("booking_timestamp").isNotNull()
        )
    )


def distinct_bookings(reports: DataFrame) -> DataFrame:
    """Deduplicate bookings by loan and booking timestamp, keeping the maximum amount and adding the booking date."""
    return (
        reports.groupBy("loan_id", "booking_timestamp")
        .agg(F.max("booked_amount").cast(MONEY).alias("booked_amount"))
        .withColumn("booking_date", col("booking_timestamp").cast("date"))
    )


def hourly_bookings(bookings: DataFrame) -> DataFrame:
    """Aggregate deduplicated bookings into hourly counts and amounts."""
    by_hour = bookings.groupBy(
        truncate_to_hour(col("booking_timestamp")).alias("window_start")
    )
    amount = F.sum(null_to_zero("booked_amount")).cast("double")
    return by_hour.agg(count("*").alias("bookings"), amount.alias("booked_amount"))
