"""The status gate, which determines the customer rows to insert into the stage table.

Sheets are applied sequentially, each against the table state produced by the previous sheets. A row is inserted if

* its loan is open (no rows, or a null latest status), or the loan is BOOKED and the row's status is APPROVED; and
* the table has no existing row for that loan and date.

Statuses are compared in upper case without trimming, so any other value, even an empty string, closes a loan permanently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    lit,
    struct,
    upper,
    when,
)

from lendfeed.operators.joins import join_lookup, filter_by_keys
from lendfeed.schemas import LOAN_REPORTS

BOOKED = "BOOKED"
APPROVED = "APPROVED"

# Row outcomes: inserted, blocked by the loan's status, or a duplicate of an existing loan and date.
INSERTED = "inserted"
GATED = "gated"
DUPLICATE = "duplicate"


def status() -> Column:
    """Return the row's status, uppercased for comparison."""
    return upper("booked_status")


def latest_report() -> Column:
    """Return an aggregate for the latest report, ordered by file_date, booking timestamp and status (nulls lowest)."""
    return F.max(struct("file_date", "booking_timestamp", status().alias("status")))


def latest_reports(stage: DataFrame) -> DataFrame:
    """Return each loan's latest report as a stage row with only the columns the gate reads."""
    latest = stage.groupBy("loan_id").agg(latest_report().alias("latest"))
    return latest.select("loan_id", "latest.*").withColumnRenamed(
        "status", "booked_status"
    )


def _passes_gate(latest_status: Column) -> Column:
    return latest_status.isNull() | (
        (latest_status == BOOKED) & status().eqNullSafe(APPROVED)
    )


def latest_statuses(stage: DataFrame) -> DataFrame:
    """Return each loan's latest date, latest status and gate_state (open, booked or closed)."""
    latest_status = col("latest.status")
    state = (
        when(latest_status.isNull(), "open")
        .when(latest_status == BOOKED, "booked")
        .otherwise("closed")
    )
    loans = stage.groupBy("loan_id").agg(latest_report().alias("latest"))
    return loans.select(
        "loan_id",
        "latest.file_date",
        latest_status.alias("latest_status"),
        state.alias("gate_state"),
    )


def passing_rows(rows: DataFrame, stage: DataFrame) -> DataFrame:
    """Return rows that pass the gate on stored statuses alone, with latest_status. New rows do not affect each other."""
    statuses = latest_statuses(stage).select("loan_id", "latest_status").dropna()
    return join_lookup(rows, statuses, ["loan_id"]).filter(
        _passes_gate(col("latest_status"))
    )


def _aggregate_loan_days(
    rows: DataFrame, stage: DataFrame, sheet_order: Column
) -> DataFrame:
    """Return the first sheet, its resulting status and the first approving sheet for each loan and date.

    Each loan and date already in the stage table gets a separate row with that date's ``stored`` report.
    """
    # A single min() must select the first sheet's maximum row, so the timestamp and status sort keys are inverted.
    # Strings cannot be negated, but only a status's sort order relative to BOOKED matters.
    row_status = status()
    time_desc = lit("1970-01-01").cast("timestamp_ntz") - col("booking_timestamp")
    status_desc = (
        when(row_status > BOOKED, 0)
        .when(row_status == BOOKED, 1)
        .when(row_status < BOOKED, 2)
        .otherwise(3)
    )
    sort_key = struct(
        sheet_order.alias("sheet"),
        time_desc.isNull(),
        time_desc,
        status_desc,
        row_status.alias("status"),
    )
    loan_days = rows.groupBy("loan_id", "file_date").agg(
        F.min(sort_key).alias("first"),
        F.min(when(row_status == APPROVED, sheet_order)).alias("approving_sheet"),
    )
    incoming = loan_days.selectExpr(
        "loan_id",
        "file_date",
        "first.sheet AS first_sheet",
        "first.status AS first_status",
        "approving_sheet",
    )
    existing = stage.groupBy("loan_id", "file_date").agg(
        latest_report().alias("stored")
    )
    return incoming.unionByName(existing, allowMissingColumns=True)


def _resolve_daily_status(loan_days: DataFrame) -> DataFrame:
    """For each loan and date, return the one sheet to insert from, if any, and the loan's status before and after it.

    A loan has at most two status transitions: an open loan takes the first status it receives and, if that is BOOKED,
    the next approval moves it to APPROVED. Two window aggregates over earlier dates thus give its status on any date.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("file_date", desc("stored"))
    preceding = loan_window.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("stored").over(
        loan_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    base_status = col("settled")
    old_status = col("before")

    # Rows can still be inserted for dates before the loan's latest stored date, but they do not change its status.
    is_newer = col("latest").isNull() | (col("file_date") > col("latest.file_date"))
    first_new_status = first(
        when(is_newer, col("first_status")), ignorenulls=True
    ).over(preceding)
    was_approved = F.max(
        is_newer & (base_status == BOOKED) & col("approving_sheet").isNotNull()
    ).over(preceding)

    admitted_sheet = (
        when(col("date_is_stored"), None)
        .when(old_status.isNull(), col("first_sheet"))
        .when(old_status == BOOKED, col("approving_sheet"))
    )
    new_status = (
        when(~is_newer, old_status)
        .when(old_status.isNull(), col("first_status"))
        .otherwise(APPROVED)
    )
    return (
        loan_days.withColumns(
            {
                "latest": latest,
                "date_is_stored": lag("file_date").over(loan_window)
                == col("file_date"),
            }
        )
        .filter(col("stored").isNull())
        .withColumn("settled", coalesce("latest.status", first_new_status))
        .withColumn("before", when(was_approved, APPROVED).otherwise(base_status))
        .select(
            "loan_id",
            "file_date",
            admitted_sheet.alias("entering_sheet"),
            "before",
            new_status.alias("after"),
        )
    )


def replay_gate(rows: DataFrame, stage: DataFrame, sheet_order: Column) -> DataFrame:
    """Label each row with the outcome of loading the sheets sequentially: inserted, gated or duplicate.

    ``sheet_order`` orders the sheets within a date. Instead of looping over sheets, rows are pre-aggregated by loan and
    date, so even a hot key with a third of all rows contributes only one of them per date to the window.

    ``stage`` only needs to contain each loan's latest report and the rows for the incoming dates.
    """
    decisions = _resolve_daily_status(_aggregate_loan_days(rows, stage, sheet_order))
    effective_status = when(
        sheet_order > col("entering_sheet"), col("after")
    ).otherwise(col("before"))
    outcome = when(~_passes_gate(effective_status), GATED).when(
        sheet_order == col("entering_sheet"), INSERTED
    )
    joined = join_lookup(rows, decisions, ["loan_id", "file_date"])
    return joined.select(*rows.columns, outcome.otherwise(DUPLICATE).alias("outcome"))


def admitted_rows(rows: DataFrame, stage: DataFrame, sheet_order: Column) -> DataFrame:
    """Return the rows to insert into the stage table."""
    return (
        replay_gate(rows, stage, sheet_order)
        .filter(col("outcome") == INSERTED)
        .drop("outcome")
    )


def replay_with_late_rows(
    stage: DataFrame, late_rows: DataFrame, sheet_col: str
) -> DataFrame:
    """Replay the gate from scratch for loans with late-arriving rows, treating stored rows as each date's first sheet.

    ``sheet_col`` names the column that orders the late rows. Returns the stored and late rows of those loans, each as
    a ``row`` struct alongside ``late`` and ``outcome``.
    """
    existing = filter_by_keys(stage, late_rows, "loan_id")
    row_struct = struct(*[f"`{name}`" for name in stage.columns]).alias("row")
    combined = existing.unionByName(late_rows, allowMissingColumns=True)
    rows = combined.select(
        *LOAN_REPORTS.names,
        row_struct,
        sheet_col,
        col(sheet_col).isNotNull().alias("late"),
    )
    return replay_gate(rows, stage.limit(0), struct("late", sheet_col)).drop(sheet_col)
