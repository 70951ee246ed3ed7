"""String helpers for trimming whitespace, parsing flags, building keys and normalizing headers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    ltrim,
    regexp_replace,
    translate,
    when,
)

# Code points with the Unicode White_Space property, split into Latin-1 and the rest.
_LATIN_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0)
_OTHER_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, _LATIN_SPACES + _OTHER_SPACES))

# Lowercase values that count as true in a stage flag cell.
TRUE_VALUES = ("1", "1.0", "true", "yes")

# Maps header prefixes to canonical column names, for headers that the lender suffixes with units or notes.
HEADER_PREFIXES = {
    "customerid": "customer_id",
    "bookedamount": "booked_amount",
    "bookedstatus": "booked_status",
    "bookingtimestamp": "booking_timestamp",
}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_leading_zeros(text: Column) -> Column:
    """Remove leading zeros, as a spreadsheet does when it coerces an identifier to a number."""
    return ltrim(text, lit("0"))


def _sql_literals(values: Sequence[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def string_array(values: Sequence[str]) -> Column:
    """Build an array literal from simple strings, such as column names. Values are not escaped."""
    return expr(f"array({_sql_literals(values)})")


def is_flag_set(cell: str) -> Column:
    """Check whether a stage flag is set; null if the cell is null."""
    return expr(f"lower(trim({cell})) IN ({_sql_literals(TRUE_VALUES)})")


def loan_key(source: Column | str, customer_id: Column | str) -> Column:
    """Build a loan's composite key from its marketing channel and customer ID; null if either is null."""
    return concat(strip(source), lit("_"), strip(customer_id))


def column_name(header: Column) -> Column:
    """The column that a free-text header stands for: ``KFS Agree (CTA)`` gives ``kfs_agree_cta_``."""
    normalized = lower(translate(header, WHITE_SPACE, ""))
    prefix_matches = [
        when(normalized.startswith(prefix), name)
        for prefix, name in HEADER_PREFIXES.items()
    ]
    return coalesce(
        *prefix_matches, regexp_replace(lower(strip(header)), r"[^\p{L}\p{N}_]+", "_")
    )
