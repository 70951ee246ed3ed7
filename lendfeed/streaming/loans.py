"""Streaming queries over extracted loan rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendfeed.analytics.bookings import (
    distinct_bookings,
    hourly_bookings,
    reported_bookings,
)
from lendfeed.operators.dates import distinct_dates
from lendfeed.operators.final_funnel import aggregate_final_funnel
from lendfeed.operators.loan_rows import valid_stage_rows
from lendfeed.plans.loan_extracts import gate_customer_rows, merge_funnel_rows
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.warehouse import Warehouse
from lendfeed.streaming.runner import start_stream, state_on_disk


def gate_arriving_rows(
    cells: DataFrame, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Load customer rows that pass the status filter into the staging table.

    Sheets must arrive complete, ordered by date and sheet_id.

    The filter's state is stored in the warehouse. Per-loan streaming state would route all rows for a loan
    through one task and would miss writes from the batch jobs.
    """
    watermark = warehouse.loan_control.starting_watermark(checkpoint)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        gate_customer_rows(batch_df, warehouse, watermark, label)

    return start_stream(cells, process_batch, checkpoint, interval)


def merge_arriving_figures(
    figures: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert the lender's funnel metrics once per source and date. Sheets must arrive complete, in sheet_id order."""
    return start_stream(
        figures,
        lambda df, label: merge_funnel_rows(df, warehouse, label),
        checkpoint,
        interval,
    )


def maintain_final_funnel(
    stage_rows: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Incrementally update the final funnel from a stream of all staging rows, which may arrive in any order.

    Running aggregates are kept in Spark's state store, so a micro-batch reads no tables and writes only its own loans.
    """

    def process_batch(loans_df: DataFrame, _: str) -> None:
        # Omit the label: a replayed batch must be fully evaluated to commit its state, and the upsert is idempotent.
        warehouse.final_funnel.upsert(loans_df)

    with state_on_disk(stage_rows.sparkSession, state_partitions):
        return start_stream(
            aggregate_final_funnel(stage_rows), process_batch, checkpoint, interval
        )


def count_hourly_bookings(
    cells: DataFrame, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly booking counts and amounts from customer rows, handling duplicate and late-arriving bookings.

    Bookings are deduplicated and partitioned by booking date. Each micro-batch rereads only the affected partitions.
    """
    bookings_table = warehouse.bookings

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with ScratchFolder(warehouse.spark) as scratch:
            reported_df = scratch.keep(reported_bookings(valid_stage_rows(batch_df)))
            union_df = bookings_table.read_dates(
                distinct_dates(reported_df, "booking_date")
            ).unionByName(reported_df)
            bookings_df = bookings_table.replace_dates(
                distinct_bookings(union_df), label=label
            )
        warehouse.booking_hours.upsert(hourly_bookings(bookings_df), label)

    return start_stream(cells, process_batch, checkpoint, interval)
