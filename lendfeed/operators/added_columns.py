"""Schema inference and parsing for extra columns that the lender adds to its sheets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, col
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lendfeed.functions.dates import cell_time
from lendfeed.functions.numbers import number
from lendfeed.operators.workbooks import extra_cells

# Exceeding this limit indicates a malformed export (e.g. data in the header row) rather than schema drift.
MAX_ADDED_COLUMNS = 1000

_PARSERS_BY_TYPE = {
    DoubleType(): number,
    TimestampNTZType(): cell_time,
    StringType(): col,
}


def infer_extra_schema(blocks: DataFrame, route: str) -> StructType:
    """Infer the schema of a route's non-empty extra columns: double or timestamp if all cells parse, else string."""
    cells = extra_cells(blocks.filter(col("route") == route))
    type_matches = array(
        *[
            bool_and(parser("cell_text").isNotNull())
            for parser in _PARSERS_BY_TYPE.values()
        ]
    )
    columns = (
        cells.groupBy("column_name")
        .agg(type_matches)
        .orderBy("column_name")
        .take(MAX_ADDED_COLUMNS + 1)
    )
    if len(columns) > MAX_ADDED_COLUMNS:
        raise ValueError(
            f"the {route} sheets have over {MAX_ADDED_COLUMNS} unknown columns"
        )
    return StructType(
        [
            StructField(name, list(_PARSERS_BY_TYPE)[matches.index(True)])
            for name, matches in columns
        ]
    )


def expand_extra_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Expand ``extras``, if present, into the columns of ``schema`` by position. Mismatched types become null."""
    if "extras" not in df.columns:
        return df
    typed_cols = []
    for i, field in enumerate(schema):
        parser = _PARSERS_BY_TYPE.get(field.dataType, _PARSERS_BY_TYPE[StringType()])
        typed_cols.append(
            parser(f"extras.cell_{i}").try_cast(field.dataType).alias(field.name)
        )
    return df.select(
        *[name for name in df.columns if name not in ("extras", *schema.names)],
        *typed_cols,
    )
