"""Reports on loan progression through the ten funnel stages, built from the customer stage table."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    reverse,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from lendfeed.functions.dates import week_start
from lendfeed.functions.text import strip
from lendfeed.operators.dates import last_date
from lendfeed.operators.final_funnel import first_stage_dates
from lendfeed.operators.gate import latest_report
from lendfeed.schemas import STAGES

# A loan's position is the highest stage it has reached, or 0 if it has not reached any.
POSITIONS = len(STAGES) + 1


def build_loan_journeys(stage: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate to one row per loan: first_date, source, the first date of each stage and any additional ``aggs``."""
    return stage.groupBy("loan_id").agg(
        F.min("file_date").alias("first_date"),
        F.min(strip("source")).alias("source"),
        *first_stage_dates(),
        *aggs
    )


def _earliest_date(dates: list[Column]) -> Column:
    return least(*dates) if len(dates) > 1 else dates[0]


def conversion(stage: DataFrame) -> DataFrame:
    """Compute conversion rates per source and stage, both overall and from the previous stage."""

    def build_metrics(stage_no: int, name: str) -> Column:
        reached_prev = (
            col(STAGES[stage_no - 2]).isNotNull() if stage_no > 1 else lit(False)
        )
        return struct(
            lit(stage_no).alias("stage_no"),
            lit(name).alias("stage"),
            count("*").alias("loans"),
            count(name).alias("reached"),
            (count(name) / count("*")).alias("overall_rate"),
            try_divide(
                count_if(reached_prev & col(name).isNotNull()), count_if(reached_prev)
            ).alias("step_rate"),
        )

    steps = array(
        *[build_metrics(stage_no, name) for stage_no, name in enumerate(STAGES, 1)]
    )
    return (
        build_loan_journeys(stage)
        .groupBy("source")
        .agg(steps.alias("steps"))
        .select("source", inline("steps"))
    )


def stalled_loans(stage: DataFrame, min_idle_days: int = 7) -> DataFrame:
    """Return open, unbooked loans with no new stage for at least ``min_idle_days``, and their highest stage."""
    stage_no = greatest(
        *[when(col(name).isNotNull(), number) for number, name in enumerate(STAGES, 1)]
    )
    return (
        build_loan_journeys(stage, latest_report().alias("latest"))
        .where(col("bookings").isNull() & col("latest.status").isNull())
        .select(
            "loan_id",
            stage_no.alias("stage_no"),
            greatest(*STAGES).alias("last_progress_date"),
        )
        .select(
            "loan_id",
            "stage_no",
            get(lit(list(STAGES)), col("stage_no") - 1).alias("stage"),
            "last_progress_date",
            datediff(last_date(stage), "last_progress_date").alias("idle_days"),
        )
        .where(col("idle_days") >= min_idle_days)
    )


def stage_durations(stage: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of days since the previous stage, per source and stage."""
    durations = array(
        *[
            datediff(next_stage, prev_stage)
            for prev_stage, next_stage in zip(STAGES, STAGES[1:])
        ]
    )
    histogram = (
        build_loan_journeys(stage)
        .select("source", posexplode(durations).alias("step", "days"))
        .where(col("days") >= 0)
        .groupBy("source", (col("step") + 2).alias("stage_no"), "days")
        .agg(count("*").alias("waits"))
    )
    w = Window.partitionBy("source", "stage_no")

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("loans") * percent, col("days")))

    return (
        histogram.withColumns(
            {
                "so_far": F.sum("waits").over(w.orderBy("days")),
                "loans": F.sum("waits").over(w),
            }
        )
        .groupBy("source", "stage_no", "loans")
        .agg(
            (F.sum(col("days") * col("waits")) / col("loans")).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def booking_cohorts(stage: DataFrame) -> DataFrame:
    """Group loans into cohorts by first-seen week and compute cumulative bookings at the end of each week."""
    cohort_week = week_start("first_date")
    bookings = (
        build_loan_journeys(stage)
        .groupBy(
            cohort_week.alias("cohort_week"),
            floor(datediff("bookings", cohort_week) / 7).alias("week"),
        )
        .agg(count("*").alias("loans"))
    )
    cohorts = bookings.groupBy("cohort_week").agg(
        F.sum("loans").alias("loans"),
        collect_list(struct("week", "loans")).alias("weeks"),
    )
    last_week_no = floor(datediff(last_date(stage), "cohort_week") / 7).cast("int")
    weeks_to_date = F.filter("weeks", lambda week: week["week"] <= col("week_no"))
    cumulative_booked = aggregate(
        weeks_to_date, lit(0).cast("long"), lambda acc, week: acc + week["loans"]
    )
    return (
        cohorts.withColumn("last_week_no", last_week_no)
        .withColumn("week_no", explode(sequence(lit(0), "last_week_no")))
        .select("cohort_week", "week_no", "loans", cumulative_booked.alias("booked"))
        .withColumn("booked_rate", col("booked") / col("loans"))
    )


def order_violations(stage: DataFrame) -> DataFrame:
    """Return the stages that each loan skipped or first reported after a higher stage."""
    dates = [col(name) for name in STAGES]
    checks = [
        struct(
            lit(i).alias("stage_no"),
            day.alias("stage_date"),
            _earliest_date(dates[i:]).alias("later_date"),
        )
        for i, day in enumerate(dates[:-1], 1)
    ]
    day = col("stage_date")
    later_day = col("later_date")
    violation = when(day.isNull() & later_day.isNotNull(), "skipped").when(
        day > later_day, "out_of_order"
    )
    return (
        build_loan_journeys(stage)
        .select("loan_id", inline(array(*checks)))
        .select(
            "loan_id",
            "stage_no",
            violation.alias("problem"),
            "stage_date",
            "later_date",
        )
        .where(col("problem").isNotNull())
    )


def _stage_intervals(stage: DataFrame) -> DataFrame:
    """Return one interval per loan and position held, from ``since`` to ``until``, when it moved to next_stage_no.

    A loan has at most eleven intervals regardless of its age, so daily reports avoid a row per loan per day.
    """
    first_date = col("first_date")
    dates = [col(name) for name in STAGES]
    # For each position, the first date the loan reached or passed it, or null if it never did.
    reached_dates = array(
        first_date, *[_earliest_date(dates[start:]) for start in range(len(STAGES))]
    )
    clamped_dates = transform(
        reached_dates, lambda day: when(day < first_date, first_date).otherwise(day)
    )
    return (
        build_loan_journeys(stage)
        .select("source", clamped_dates.alias("at_or_past"))
        .select("*", posexplode_outer("at_or_past").alias("stage_no", "since"))
        .withColumn("until", get("at_or_past", col("stage_no") + 1))
        .where(~col("since").eqNullSafe(col("until")))
        .withColumn(
            "next_stage_no",
            POSITIONS - array_position(reverse("at_or_past"), col("until")),
        )
        .drop("at_or_past")
    )


def daily_position(stage: DataFrame) -> DataFrame:
    """Count the loans at each position per calendar day, and how many of them entered it that day.

    Each interval emits an entry and an exit event, and a running total of those events gives the daily counts.
    """

    def to_event(date_col: str, entered: int, exited: int) -> Column:
        return struct(
            col(date_col).alias("as_of_date"),
            lit(entered).alias("entered"),
            lit(exited).alias("left"),
        )

    events = _stage_intervals(stage).select(
        "stage_no", inline(array(to_event("since", 1, 0), to_event("until", 0, 1)))
    )
    calendar = (
        stage.agg(sequence(F.min("file_date"), F.max("file_date")).alias("days"))
        .select(explode("days").alias("day"))
        .select(explode(lit(list(range(POSITIONS)))).alias("stage_no"), "day")
        .select(
            "stage_no",
            inline(array(to_event("day", 0, 0))),
            lit(True).alias("in_calendar"),
        )
    )
    daily_counts = (
        events.unionByName(calendar, allowMissingColumns=True)
        .groupBy("as_of_date", "stage_no")
        .agg(
            F.sum("entered").alias("entered"),
            F.sum("left").alias("left"),
            F.max("in_calendar").alias("in_calendar"),
        )
        .where("in_calendar")
    )
    loan_count = F.sum(col("entered") - col("left")).over(
        Window.partitionBy("stage_no").orderBy("as_of_date")
    )
    return daily_counts.select(
        "as_of_date", "stage_no", loan_count.alias("loans"), "entered"
    )


def booking_chances(stage: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Estimate the probability of booking within ``horizon_days`` per source and position, using a Markov chain.

    Spark counts the daily transitions, so NumPy only computes the power of one 11x11 transition matrix per source.
    """
    today = col("today")
    target = when(col("until") <= today, col("next_stage_no")).otherwise(
        col("stage_no")
    )
    transition_counts = (
        _stage_intervals(stage)
        .withColumn("today", last_date(stage))
        .where(col("since") < today)
        .groupBy("source", "stage_no", target.alias("target"))
        .agg(
            count("*").alias("stays"),
            F.sum(datediff(least("until", today), "since")).alias("days"),
        )
        .groupBy("source")
        .agg(
            collect_list(array("stage_no", "target", "stays", "days")).alias("tallies")
        )
    )

    def compute_probabilities(
        batches: Iterable[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            counts = np.zeros((len(pdf), POSITIONS, POSITIONS), dtype=np.int64)
            for matrix, transitions in zip(counts, pdf.tallies):
                for position, next_position, n_intervals, n_days in transitions:
                    # The last day of an interval transitions to its target; all other days are self-transitions.
                    matrix[position, next_position] += n_intervals
                    matrix[position, position] += n_days - n_intervals
            row_totals = counts.sum(axis=2, keepdims=True)
            transition_probs = np.where(
                row_totals > 0, counts / np.maximum(row_totals, 1), np.eye(POSITIONS)
            )
            booking_probs = np.linalg.matrix_power(transition_probs, horizon_days)[
                :, :, -1
            ]
            source_idx, position = np.nonzero(row_totals[:, :-1, 0])
            yield pd.DataFrame(
                {
                    "source": pdf.source.to_numpy()[source_idx],
                    "stage_no": position,
                    "moves": row_totals[source_idx, position, 0],
                    "chance": booking_probs[source_idx, position].clip(0, 1),
                }
            )

    return transition_counts.mapInPandas(
        compute_probabilities,
        "source string, stage_no int, moves bigint, chance double",
    )
