"""Audits for silent data loss in the jobs.

The gate, the insert-only merges, the final funnel and the export apply simple rules that never raise errors. These
audits report the cases where those rules discard relevant information.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    upper,
    when,
)

from lendfeed.functions.dates import day_month_from_filename
from lendfeed.operators import gate, workbooks
from lendfeed.operators.joins import join_lookup
from lendfeed.operators.merge import rows_to_insert
from lendfeed.operators.profiles import METRICS, build_row_profiles
from lendfeed.schemas import FUNNEL_METRIC_COLUMNS, FUNNEL_STAGE, STAGES


def final_status_mismatches(stage: DataFrame) -> DataFrame:
    """Return loans whose final funnel status (the lexicographic maximum) differs from their latest status."""
    loans = stage.groupBy("loan_id").agg(
        F.max("booked_status").alias("final_status"),
        gate.latest_report().alias("latest"),
    )
    return loans.filter(~upper("final_status").eqNullSafe(col("latest.status"))).select(
        "loan_id",
        "final_status",
        col("latest.status").alias("latest_status"),
        "latest.file_date",
    )


def rejected_stage_progress(
    incoming: DataFrame, stage: DataFrame, sheet: Column
) -> DataFrame:
    """Return loan stages that appear only in rejected rows and therefore never reach the final funnel."""
    outcomes = gate.replay_gate(incoming, stage, sheet)
    reports = outcomes.select(
        "loan_id", *STAGES, (col("outcome") == gate.INSERTED).alias("kept")
    ).union(stage.select("loan_id", *STAGES, lit(True)))
    rejected_dates = array(
        *[
            expr(f"if(bool_or(kept AND {name} IS NOT NULL), NULL, min({name}))")
            for name in STAGES
        ]
    )
    return (
        reports.groupBy("loan_id")
        .agg(rejected_dates.alias("lost_on"))
        .select("loan_id", posexplode("lost_on").alias("place", "reported_on"))
        .filter(col("reported_on").isNotNull())
        .select("loan_id", (col("place") + 1).alias("stage_no"), "reported_on")
    )


def ignored_corrections(
    incoming: DataFrame, funnel_stage: DataFrame, sheet: Column
) -> DataFrame:
    """Return funnel rows dropped by the insert-only merge whose metrics match no retained row for the same key."""
    join_keys = ["source", "file_date", "figures"]
    metrics = struct(*FUNNEL_METRIC_COLUMNS)
    merged = funnel_stage.union(
        rows_to_insert(incoming, funnel_stage, "source", sheet).select(
            FUNNEL_STAGE.names
        )
    )
    retained = merged.withColumn("figures", metrics).select(*join_keys).distinct()
    return join_lookup(
        incoming.withColumn("figures", metrics), retained, join_keys, "left_anti"
    ).drop("figures")


def overwritten_profiles(snapshot: DataFrame) -> DataFrame:
    """Return users with conflicting profiles in the daily export. The receiver is last-write-wins."""
    profiles = (
        build_row_profiles(snapshot.filter(col("user_id").isNotNull()))
        .groupBy("identity", *METRICS)
        .count()
    )
    users = profiles.groupBy("identity").agg(
        F.sum("count").alias("profiles"),
        count("*").alias("distinct_profiles"),
        F.min("eligible_spend").alias("least_spend"),
        F.max("eligible_spend").alias("greatest_spend"),
        F.min("prop_decile").alias("least_decile"),
        F.max("prop_decile").alias("greatest_decile"),
    )
    return users.filter(col("distinct_profiles") > 1)


def suspect_filename_dates(
    files: DataFrame, run_date: date, max_delay_days: int = 2
) -> DataFrame:
    """Return transaction workbooks whose inferred file date is probably wrong.

    ``doubt`` gives the reason: no_date if the filename has no date and the run date is used; after_arrival if the date
    is after arrival (e.g. a December file in a January run); delayed if it arrived more than ``max_delay_days`` late.
    """
    parsed_date = col("stated")
    delay = datediff("arrived_on", parsed_date)
    reason = (
        when(parsed_date.isNull(), "no_date")
        .when(delay < 0, "after_arrival")
        .when(delay > max_delay_days, "delayed")
    )
    return (
        files.filter(workbooks.is_xlsx())
        .withColumn("stated", day_month_from_filename("path", run_date.year))
        .withColumn("arrived_on", col("modification_time").cast("date"))
        .select(
            "path",
            coalesce(parsed_date, lit(run_date)).alias("file_date"),
            "arrived_on",
            reason.alias("doubt"),
        )
        .filter(col("doubt").isNotNull())
    )


def header_drift(blocks: DataFrame) -> DataFrame:
    """Report schema drift per sheet type and column: first and last seen dates, sheet count and spelling count.

    If the lender renames a stage column, it silently loads as empty. In this report, a rename shows up as a known
    column disappearing and an unknown one appearing.
    """
    columns = workbooks.routed_sheets(blocks).select(
        "route",
        "path",
        "sheet_no",
        "file_date",
        inline(arrays_zip("header", "names")).alias("text", "column_name"),
    )
    return (
        columns.filter(col("text").isNotNull())
        .groupBy("route", "column_name")
        .agg(
            F.min("file_date").alias("first_seen"),
            F.max("file_date").alias("last_seen"),
            count_distinct("path", "sheet_no").alias("sheets"),
            count_distinct("text").alias("spellings"),
        )
        .withColumn(
            "known", array_contains(workbooks.known_columns(), col("column_name"))
        )
    )
