"""Account-level time series analytics over the snapshot history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    get,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
    zip_with,
)

from lendfeed.functions.dates import date_array, week_start
from lendfeed.functions.numbers import finite_or_null, to_money, null_to_zero
from lendfeed.operators.dates import distinct_dates, last_date
from lendfeed.sources.scratch import materialize

DECILES = range(1, 11)


def is_valid_decile(decile: Column) -> Column:
    """Check that a value is one of the lender's ten deciles, rather than a default or a data entry error."""
    return decile.between(DECILES[0], DECILES[-1])


def account_days(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per account and date, so shared accounts and duplicated days count once."""
    return (
        history.filter(col("account_num").isNotNull())
        .groupBy("account_num", "file_date")
        .agg(
            F.max(null_to_zero(finite_or_null("total_spends"))).alias("total_spends"),
            bool_or(null_to_zero("number_of_transactions") > 0).alias("active"),
            F.max("emi_prop_decile_count").alias("decile"),
        )
    )


def _scored_days(history: DataFrame) -> DataFrame:
    # A decile below 1 can never be a scored day's maximum, so this filter is safe to push down to the scan.
    days = account_days(history.filter(col("emi_prop_decile_count") >= 1))
    return days.filter(is_valid_decile(col("decile"))).select(
        "account_num", "file_date", "decile"
    )


def rolling_spend(history: DataFrame) -> DataFrame:
    """Return daily spend, rolling 7 and 30 calendar-day spend, and 30-day active day count per account and date."""
    window = Window.partitionBy("account_num").orderBy("day_no")

    def rolling_sum(value: Column, days: int) -> Column:
        # Subtracting two running totals adds each row once; a sliding frame would add it up to 30 times.
        running_total = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        )
        return running_total - null_to_zero(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -days))
        )

    days = account_days(history).select(
        "account_num",
        "file_date",
        unix_date("file_date").alias("day_no"),
        to_money("total_spends").alias("spend"),
        col("active").cast("int"),
    )
    return days.select(
        "account_num",
        "file_date",
        col("spend").cast("double").alias("day_spend"),
        rolling_sum(col("spend"), 7).cast("double").alias("spend_7d"),
        rolling_sum(col("spend"), 30).cast("double").alias("spend_30d"),
        rolling_sum(col("active"), 30).cast("int").alias("active_days_30d"),
    )


def top_spenders(history: DataFrame, places: int = 10) -> DataFrame:
    """Return the top accounts by spend per date and decile. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("file_date", "decile").orderBy(
        desc("total_spends"), "account_num"
    )
    return (
        account_days(history)
        .filter(is_valid_decile(col("decile")) & (col("total_spends") > 0))
        .select(
            "file_date",
            "decile",
            row_number().over(rank_window).alias("place"),
            "account_num",
            "total_spends",
        )
        .filter(col("place") <= places)
    )


def dormant_accounts(history: DataFrame, min_idle_days: int = 14) -> DataFrame:
    """Return previously active accounts in the latest snapshot that have been idle for at least ``min_idle_days``."""
    active_date = when(col("number_of_transactions") > 0, col("file_date"))
    accounts = (
        history.filter(col("account_num").isNotNull())
        .groupBy("account_num")
        .agg(
            F.max("file_date").alias("last_seen"),
            F.max(active_date).alias("last_active_date"),
            count_distinct(active_date).cast("int").alias("active_days"),
        )
    )
    return (
        accounts.filter(col("last_seen") == last_date(history))
        .withColumn("idle_days", datediff("last_seen", "last_active_date"))
        .filter(col("idle_days") >= min_idle_days)
        .select("account_num", "last_active_date", "idle_days", "active_days")
    )


def decile_periods(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each account's decile. Unscored days do not end a period."""
    window = Window.partitionBy("account_num").orderBy("file_date")
    is_period_start = ~col("decile").eqNullSafe(lag("decile").over(window))
    periods = (
        _scored_days(history)
        .withColumn("start", when(is_period_start, col("file_date")))
        .withColumn("valid_from", F.max("start").over(window))
        .groupBy("account_num", "valid_from", "decile")
        .agg(
            F.max("file_date").alias("last_seen"),
            count("*").cast("int").alias("days_seen"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("account_num").orderBy("valid_from")
    )
    return periods.select(
        "account_num",
        "valid_from",
        "decile",
        "last_seen",
        valid_to.alias("valid_to"),
        "days_seen",
    )


def _weekly_deciles(history: DataFrame) -> DataFrame:
    """Return the latest valid decile per account and week."""
    return (
        _scored_days(history)
        .groupBy("account_num", week_start("file_date").alias("week_start"))
        .agg(max_by("decile", "file_date").alias("decile"))
    )


def decile_migration(history: DataFrame) -> DataFrame:
    """Count week-over-week decile transitions, including accounts that stayed in the same decile."""
    weeks = _weekly_deciles(history).withColumnRenamed("decile", "to_decile")
    window = Window.partitionBy("account_num").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(window)) == 7
    transitions = (
        weeks.withColumn(
            "from_decile", when(is_consecutive, lag("to_decile").over(window))
        )
        .filter(col("from_decile").isNotNull())
        .groupBy("week_start", "from_decile", "to_decile")
        .agg(count("*").alias("accounts"))
    )
    from_decile_total = F.sum("accounts").over(
        Window.partitionBy("week_start", "from_decile")
    )
    return transitions.withColumn("share", col("accounts") / from_decile_total)


def decile_drift(history: DataFrame) -> DataFrame:
    """Measure week-over-week drift in the decile distribution with the population stability index (PSI).

    A PSI above about 0.1 suggests that the lender changed its scoring. It is null if the previous week has no scores.
    Each decile count is smoothed by adding 0.5 to avoid empty bins.
    """
    accounts = count("*")
    shares = array(
        *[
            (count_if(col("decile") == i) + 0.5) / (accounts + 0.5 * len(DECILES))
            for i in DECILES
        ]
    )
    weeks = materialize(
        _weekly_deciles(history)
        .groupBy("week_start")
        .agg(
            accounts.alias("accounts"),
            avg("decile").alias("mean_decile"),
            shares.alias("now"),
        )
    )
    prev_weeks = weeks.select(
        date_add("week_start", 7).alias("week_start"), col("now").alias("before")
    )
    terms = zip_with(
        "now", "before", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return (
        weeks.join(prev_weeks, "week_start", "left")
        .withColumn("stability_index", psi)
        .drop("now", "before")
    )


def spend_spikes(
    history: DataFrame, factor: int = 10, days: int = 28, min_spending_days: int = 5
) -> DataFrame:
    """Find days when an account spent over ``factor`` times its mean per spending day in the preceding ``days`` days.

    A single mistyped amount can make a user eligible for an offer, so review these outliers before an export.
    """
    lookback = (
        Window.partitionBy("account_num")
        .orderBy(unix_date("file_date"))
        .rangeBetween(-days, -1)
    )
    spend = col("spend")
    earlier_spend = col("earlier_spend")
    earlier_days = col("earlier_days")
    return (
        account_days(history.filter(col("total_spends") > 0))
        .withColumn("spend", to_money("total_spends"))
        .filter(spend > 0)
        .withColumns(
            {
                "earlier_spend": F.sum(spend).over(lookback),
                "earlier_days": count(spend).over(lookback),
            }
        )
        .filter(
            (earlier_days >= min_spending_days)
            & (spend * earlier_days > earlier_spend * factor)
        )
        .select(
            "account_num",
            "file_date",
            spend.cast("double").alias("day_spend"),
            (earlier_spend.cast("double") / earlier_days).alias("usual_spend"),
        )
    )


def population_changes(history: DataFrame) -> DataFrame:
    """Count the accounts per snapshot date, and those added or removed since the previous snapshot.

    A broken account map shows up as a spike. The first snapshot has no baseline, so it reports no changes.
    """
    account_dates = history.select("account_num", "file_date").dropna()
    dates = date_array(distinct_dates(account_dates))
    window = Window.partitionBy("account_num").orderBy("file_date")
    presence_counts = (
        account_dates.distinct()
        .withColumn("seen_before", lag("file_date").over(window))
        .withColumn("seen_next", lead("file_date").over(window))
        .groupBy("seen_before", "file_date", "seen_next")
        .agg(count("*").alias("accounts"))
    )
    date_index = array_position(dates, col("file_date")).cast("int") - 1
    prev_date = get(dates, date_index - 1)
    next_date = get(dates, date_index + 1)

    def make_event(day: Column, kind: str) -> Column:
        return struct(day.alias("file_date"), lit(kind).alias("kind"))

    def total(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("accounts")).otherwise(0))

    events = array(
        make_event(col("file_date"), "present"),
        make_event(
            when(~prev_date.eqNullSafe(col("seen_before")), col("file_date")), "opened"
        ),
        make_event(when(~next_date.eqNullSafe(col("seen_next")), next_date), "closed"),
    )
    return (
        presence_counts.select("accounts", inline(events))
        .filter(col("file_date").isNotNull())
        .groupBy("file_date")
        .agg(
            total("present").alias("accounts"),
            total("opened").alias("opened"),
            total("closed").alias("closed"),
        )
    )
