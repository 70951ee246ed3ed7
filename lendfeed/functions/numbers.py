"""Numeric parsing for cells, and conversion to exact decimal amounts.

A valid number has an optional sign, ASCII digits with an optional decimal point, and an optional exponent. It may
be surrounded by whitespace, and its magnitude must be below 10^15. Spark's built-in casts are more lenient: they
also accept ``nan``, ``inf`` and ``12.5d``.

Nearly all cells are plain digits, so each parser casts those on a fast path and fully validates only the rest.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index, when

from lendfeed.functions.text import WHITE_SPACE
from lendfeed.schemas import MONEY

_MAX_MAGNITUDE = "1e15"
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?\z"
_PLAIN_NUMBER_PATTERN = r"\A-?+[0-9]{1,15}+(?:\.[0-9]++)?\z"


def _is_plain_number(cell: str) -> Column:
    return col(cell).rlike(_PLAIN_NUMBER_PATTERN)


def _validated_number_text(cell: str) -> Column:
    """Return the cell as a numeric string that is safe to cast; null if invalid.

    Values that underflow a double become 0, because a decimal cast would try to expand their exponent.
    """
    text = f"btrim({cell}, '{WHITE_SPACE}')"
    magnitude = f"abs(CAST({text} AS DOUBLE))"
    in_range = f"CASE WHEN {magnitude} = 0 THEN '0' WHEN {magnitude} < {_MAX_MAGNITUDE} THEN {text} END"
    return expr(f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN {in_range} END")


def _number_text(cell: str) -> Column:
    return when(_is_plain_number(cell), col(cell)).otherwise(
        _validated_number_text(cell)
    )


def number(cell: str) -> Column:
    """Parse the cell as a double; null if invalid."""
    return _number_text(cell).cast("double")


def parse_money(cell: str) -> Column:
    """Parse the cell as a decimal, rounded half away from zero to two places; null if invalid."""
    return _number_text(cell).cast("decimal(18,2)")


def parse_integer(cell: str) -> Column:
    """Parse the cell as a long, truncating toward zero; null if invalid."""
    fast_path = substring_index(cell, ".", 1).cast("long")
    return when(_is_plain_number(cell), fast_path).otherwise(
        _validated_number_text(cell).cast("decimal(38,22)").cast("long")
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite doubles with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money(value: Column | str) -> Column:
    """Cast a double to the ``MONEY`` decimal type. Null, non-finite and out-of-range values become 0."""
    return null_to_zero(finite_or_null(value).try_cast(MONEY))
