"""Date and timestamp parsing for file names and cells. Results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    expr,
    hour,
    lit,
    lower,
    regexp_extract,
    replace,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

from lendfeed.functions.text import strip, string_array

# Lowercase English month abbreviations.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# File name date formats: "2025-03-05" for the loan feed and "5Mar" for the transaction feed.
ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_MONTH_PATTERN = "([0-9]{1,2})([A-Za-z]{3,9})"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches the pattern and is a valid date or timestamp, else null. Year 0 is invalid."""
    return when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast(data_type))


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")


def cell_time(cell: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with a space or ``T`` separator; null if invalid."""
    return _cast_if_matches(
        strip(cell),
        ISO_DATE_PATTERN + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}",
        "timestamp_ntz",
    )


def iso_date_from_filename(path: Column | str) -> Column:
    """Extract the first ISO date from a file name; null if missing or invalid."""
    return parse_iso_date(
        regexp_extract(substring_index(path, "/", -1), ISO_DATE_PATTERN, 0)
    )


def day_month_from_filename(path: Column | str, year: int) -> Column:
    """Extract the first ``5Mar``-style date from a file name; null if missing or invalid for the given year."""
    name = replace(substring_index(path, "/", -1), lit(".xlsx"))
    day = regexp_extract(name, DAY_MONTH_PATTERN, 1)
    month = array_position(
        string_array(MONTHS), lower(regexp_extract(name, DAY_MONTH_PATTERN, 2))
    )
    return concat_ws("-", lit(f"{year:04d}"), month.cast("string"), day).try_cast(
        "date"
    )


def resolve_txn_file_date(path: Column | str, run_date: date) -> Column:
    """Derive a transaction workbook's date from its file name and the run year, falling back to the run date."""
    return coalesce(day_month_from_filename(path, run_date.year), lit(run_date))


def _sql_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))


def date_array(dates: Iterable[date]) -> Column:
    """Return the dates as a sorted array literal."""
    return expr(f"CAST(array({_sql_literals(dates)}) AS ARRAY<DATE>)")


def is_in_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` predicate on a date column that allows partition and row group pruning."""
    literals = _sql_literals(dates)
    return expr(f"{col_name} IN ({literals})") if literals else lit(False)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
