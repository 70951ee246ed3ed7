"""The final funnel: one row per loan, with the first date on which it reached each stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

from lendfeed.schemas import BOOKING_COLUMNS, STAGES


def first_stage_dates() -> list[Column]:
    """Return aggregate expressions for the earliest date of each stage."""
    return [F.min(stage).alias(stage) for stage in STAGES]


def aggregate_final_funnel(stage_rows: DataFrame) -> DataFrame:
    """Aggregate batch or streaming stage rows into the final funnel.

    Amount, status and timestamp are independent maxima. Statuses compare lexicographically, so REJECTED takes
    precedence over BOOKED; use ``gate.latest_statuses`` for the most recent status.
    """
    return stage_rows.groupBy("loan_id").agg(
        F.max("file_date").alias("file_date"),
        *first_stage_dates(),
        *[F.max(name).alias(name) for name in BOOKING_COLUMNS],
    )


def changed_loans(final_funnel: DataFrame, new_stage_rows: DataFrame) -> DataFrame:
    """Return the final funnel rows for loans with new stage rows, with ``change`` set to inserted or updated.

    Merging by min and max is order-independent and idempotent, so upserting these rows is equivalent to a full rebuild.
    """
    existing = final_funnel.select(
        "loan_id", struct("file_date", *STAGES, *BOOKING_COLUMNS).alias("stored")
    )

    def merge_column(merge_fn, name: str) -> Column:
        return merge_fn(name, f"stored.{name}").alias(name)

    return (
        aggregate_final_funnel(new_stage_rows)
        .join(existing, "loan_id", "left")
        .select(
            "loan_id",
            merge_column(greatest, "file_date"),
            *[merge_column(least, stage) for stage in STAGES],
            *[merge_column(greatest, name) for name in BOOKING_COLUMNS],
            when(col("stored").isNull(), "inserted")
            .otherwise("updated")
            .alias("change"),
        )
    )
