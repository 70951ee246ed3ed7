"""Type conversion and validation for loan feed rows."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from lendfeed.functions.dates import cell_time
from lendfeed.functions.numbers import number, parse_integer
from lendfeed.functions.text import is_flag_set, loan_key, strip
from lendfeed.schemas import STAGES

# Maps each rejection reason to its condition. The first matching reason is reported.
RejectionRules = dict[str, Column]


def is_late(watermark: date | None) -> Column:
    """Return whether file_date is on or before the watermark. Always false if there is no watermark."""
    return (
        lit(False)
        if watermark is None
        else expr(f"file_date <= DATE '{watermark.isoformat()}'")
    )


def _customer_rejection_rules(watermark: date | None) -> RejectionRules:
    return {
        "undated": col("file_date").isNull(),
        "no_key": col("source").isNull() | col("customer_id").isNull(),
        "late": is_late(watermark),
    }


def _funnel_rejection_rules() -> RejectionRules:
    return {"undated": col("file_date").isNull(), "no_source": col("source").isNull()}


def _filter_valid(df: DataFrame, rules: RejectionRules) -> DataFrame:
    return df.filter(~reduce(or_, rules.values()))


def _filter_rejected(df: DataFrame, rules: RejectionRules) -> DataFrame:
    reason = coalesce(*[when(condition, name) for name, condition in rules.items()])
    return df.filter(reduce(or_, rules.values())).withColumn("reason", reason)


def valid_stage_rows(raw_df: DataFrame, watermark: date | None = None) -> DataFrame:
    """Return the customer rows that have a key and a date after the watermark, as typed stage rows."""
    return to_stage_rows(_filter_valid(raw_df, _customer_rejection_rules(watermark)))


def rejected_customer_rows(
    raw_df: DataFrame, watermark: date | None = None
) -> DataFrame:
    """Return invalid customer rows unchanged, with a rejection reason: undated, no_key or late."""
    return _filter_rejected(raw_df, _customer_rejection_rules(watermark))


def valid_funnel_rows(df: DataFrame) -> DataFrame:
    """Return the funnel rows that have a source and a date, with the source trimmed."""
    return _filter_valid(df, _funnel_rejection_rules()).withColumn(
        "source", strip("source")
    )


def rejected_funnel_rows(df: DataFrame) -> DataFrame:
    """Return invalid funnel rows unchanged, with a rejection reason: undated or no_source."""
    return _filter_rejected(df, _funnel_rejection_rules())


def to_stage_rows(raw_df: DataFrame) -> DataFrame:
    """Convert raw customer rows: add loan_id, replace set stage flags with file_date, and parse amount and timestamp."""
    file_date = col("file_date")
    return raw_df.withColumns(
        {
            "loan_id": loan_key("source", "customer_id"),
            **{stage: when(is_flag_set(stage), file_date) for stage in STAGES},
            "booked_amount": number("booked_amount"),
            "booking_timestamp": cell_time("booking_timestamp"),
        }
    )


def to_funnel_metrics(raw_df: DataFrame) -> DataFrame:
    """Parse the metrics of a funnel sheet. Counts are truncated toward zero, and non-numeric values become null."""
    counts = {name: parse_integer(name) for name in ("visits", "get_otp", "bookings")}
    return raw_df.withColumns({**counts, "booked_amount": number("booked_amount")})
