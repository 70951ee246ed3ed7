"""Helpers for the dates a DataFrame covers. Result sizes are bounded by the number of dates, not the row count."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_dates(df: DataFrame, column: str = "file_date") -> list[date]:
    """Collect the sorted distinct dates. Used as literals, they enable partition pruning on date-partitioned tables."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def first_date(df: DataFrame) -> Column:
    """Return the earliest file_date as a scalar subquery."""
    return df.agg(F.min("file_date")).scalar()


def last_date(df: DataFrame) -> Column:
    """Return the latest file_date as a scalar subquery."""
    return df.agg(F.max("file_date")).scalar()
