"""Validation rules and cell extraction for the workbooks of both feeds.

These operate on the blocks from ``DropFolder.read_blocks``. Each block includes its sheet's header, so columns are
resolved by name once per block, without a join. ``FeedRules.describe`` adds the sheet's ``route`` and column ``names``.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    desc,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from lendfeed.functions.dates import resolve_txn_file_date, iso_date_from_filename
from lendfeed.functions.text import column_name, strip, string_array
from lendfeed.operators.loan_rows import is_late
from lendfeed.schemas import (
    CUSTOMER_SHEET_COLUMNS,
    FUNNEL_SHEET_COLUMNS,
    POSITION_COLUMNS,
    TXN_SHEET_COLUMNS,
)

MAX_TXN_WORKBOOK_BYTES = 20 * 1024 * 1024

# Required headers of a transaction sheet. They must match exactly.
TXN_HEADERS = ("MT_ACCT", "TXN_AMOUNT", "EMI_PROP_DECILE")


class Route(NamedTuple):
    """A sheet type in a loan workbook: its tab name, its required columns, and the columns to load."""

    sheet_name: str
    required: tuple[str, ...]
    known: tuple[str, ...]


ROUTES = {
    "customer": Route(
        "customer level",
        ("source", "customer_id", "booked_status"),
        CUSTOMER_SHEET_COLUMNS,
    ),
    "funnel": Route("funnel", ("source",), FUNNEL_SHEET_COLUMNS),
}
IGNORED = "ignored"


class FeedRules(NamedTuple):
    """A feed's validation and routing rules. The first two apply to the file listing, the rest to each sheet."""

    file_date: Column
    refusal: Column
    route: Column
    names: Column
    bad_header: Column

    def screen(self, files: DataFrame) -> DataFrame:
        """Add file_date, and a verdict for files that are rejected on their metadata alone."""
        return files.withColumn("file_date", self.file_date).withColumn(
            "verdict", self.refusal
        )

    def describe(self, blocks: DataFrame) -> DataFrame:
        """Add the sheet's route, column names, and whether its header invalidates the file. Chart tabs are ignored."""
        has_cells = col("header").isNotNull()
        routed = blocks.withColumns(
            {
                "route": when(has_cells, self.route).otherwise(IGNORED),
                "names": self.names,
            }
        )
        return routed.withColumn("bad_header", has_cells & self.bad_header)


def is_xlsx() -> Column:
    return col("path").endswith(".xlsx")


def get_latest_workbook(files: DataFrame) -> DataFrame:
    """Return the listing row of the most recently modified .xlsx file, breaking ties by ascending path."""
    return files.filter(is_xlsx()).orderBy(desc("modification_time"), "path").limit(1)


def txn_rules(run_date: date, max_bytes: int = MAX_TXN_WORKBOOK_BYTES) -> FeedRules:
    """Build the rules for transaction workbooks: a file size limit and the three required headers on every sheet."""
    return FeedRules(
        file_date=resolve_txn_file_date("path", run_date),
        refusal=when(~is_xlsx(), "not_xlsx").when(
            col("length") > max_bytes, "too_large"
        ),
        route=lit("transactions"),
        names=col("header"),
        bad_header=size(array_except(string_array(TXN_HEADERS), "names")) > 0,
    )


def readable_loan_rules() -> FeedRules:
    """Build rules that accept any readable .xlsx file, for inspecting deliveries that the loan job would reject."""
    tab = lower(strip("sheet_name"))
    return FeedRules(
        file_date=iso_date_from_filename("path"),
        refusal=when(~is_xlsx(), "not_xlsx"),
        route=coalesce(
            *[when(tab == route.sheet_name, name) for name, route in ROUTES.items()],
            lit(IGNORED),
        ),
        names=transform("header", column_name),
        bad_header=lit(False),
    )


def loan_rules(watermark: date | None) -> FeedRules:
    """Build the rules for loan workbooks.

    A file must be dated after the watermark, and its routed sheets must have all required columns and no duplicates.
    """
    rules = readable_loan_rules()
    names = array_compact("names")
    required = _columns_for_route(
        {name: route.required for name, route in ROUTES.items()}
    )
    has_missing = size(array_except(required, names)) > 0
    has_duplicates = array_distinct(names) != names
    return rules._replace(
        refusal=rules.refusal.when(col("file_date").isNull(), "undated").when(
            is_late(watermark), "late"
        ),
        bad_header=(col("route") != IGNORED) & (has_missing | has_duplicates),
    )


def sheet_order() -> Column:
    """Return the sort key for loan sheets within a date: file path, then sheet number."""
    return struct("path", "sheet_no")


def _columns_for_route(by_route: dict[str, Sequence[str]]) -> Column:
    return coalesce(
        *[
            when(col("route") == route, string_array(by_route[route]))
            for route in by_route
        ]
    )


def known_columns() -> Column:
    """Return the names of the columns loaded into the stage table for a sheet's route."""
    return _columns_for_route({name: route.known for name, route in ROUTES.items()})


def _select_cells_by_header(
    blocks: DataFrame, columns: Sequence[str], extras: Sequence[str] = ()
) -> DataFrame:
    """Explode blocks into data rows, reading each column from its leftmost matching header, or null if it is missing.

    Any ``extras`` are returned as numbered fields of an ``extras`` struct to avoid column name collisions.
    """
    sheet_columns = ["path", "file_date", "sheet_no", "sheet_name"]
    indices_sql = ", ".join(
        f"CAST(array_position(names, '{name}') AS INT) - 1"
        for name in [*columns, *extras]
    )
    cell_exprs = [
        f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(columns)
    ]
    if extras:
        extra_exprs = [
            f"get(cells, places[{len(columns) + i}]) AS cell_{i}"
            for i in range(len(extras))
        ]
        cell_exprs.append(f"struct({', '.join(extra_exprs)}) AS extras")
    return (
        blocks.selectExpr(*sheet_columns, "rows", f"array({indices_sql}) AS places")
        .selectExpr(*sheet_columns, "places", "inline(rows)")
        .selectExpr(*sheet_columns, "row_no", *cell_exprs)
    )


def txn_cells(blocks: DataFrame) -> DataFrame:
    """Extract the rows of all sheets in transaction workbooks, aligning columns by header name."""
    return _select_cells_by_header(blocks, TXN_HEADERS).withColumnsRenamed(
        dict(zip(TXN_HEADERS, TXN_SHEET_COLUMNS))
    )


def customer_cells(blocks: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Extract the rows of the customer-level sheets in loan workbooks."""
    return _select_cells_by_header(
        blocks.filter(col("route") == "customer"),
        [*CUSTOMER_SHEET_COLUMNS, "remarks"],
        extras,
    )


def funnel_cells(blocks: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Extract the rows of the funnel sheets in loan workbooks."""
    return _select_cells_by_header(
        blocks.filter(col("route") == "funnel"), FUNNEL_SHEET_COLUMNS, extras
    )


def extra_cells(blocks: DataFrame) -> DataFrame:
    """Unpivot the routed sheets' columns that are unknown to the stage tables into one row per non-null cell."""
    sheet_columns = ["path", "sheet_no", "file_date"]
    columns = transform(
        "names",
        lambda name, index: struct(name.alias("column_name"), index.alias("place")),
    )
    extras = F.filter(
        columns, lambda column: ~array_contains(known_columns(), column["column_name"])
    )
    return (
        blocks.filter(col("route") != IGNORED)
        .select(*sheet_columns, "rows", extras.alias("extras"))
        .selectExpr(*sheet_columns, "extras", "inline(rows)")
        .selectExpr(*sheet_columns, "row_no", "cells", "inline(extras)")
        .selectExpr(
            *POSITION_COLUMNS,
            "file_date",
            "column_name",
            "get(cells, place) AS cell_text",
        )
        .filter(col("cell_text").isNotNull())
    )


def sheet_routes(blocks: DataFrame) -> DataFrame:
    """Return one row per sheet, with its route and data row count."""
    row_count = F.sum(array_size("rows.row_no"))
    return blocks.groupBy("path", "sheet_no", "sheet_name", "route").agg(
        row_count.alias("data_rows")
    )


def routed_sheets(blocks: DataFrame) -> DataFrame:
    """Return one row per sheet that is not ignored, with its header and column names."""
    sheet_columns = ["path", "file_date", "sheet_no", "route", "header", "names"]
    return blocks.filter(col("route") != IGNORED).select(*sheet_columns).distinct()


def mapped_headers(blocks: DataFrame) -> DataFrame:
    """Return one row per header of a routed sheet, with its normalized column name and a name collision flag."""
    name = col("names")[col("place")]
    return (
        routed_sheets(blocks)
        .select(
            "path", "sheet_no", "names", posexplode("header").alias("place", "header")
        )
        .filter(col("header").isNotNull())
        .select(
            "path",
            "sheet_no",
            (col("place") + 1).alias("column_no"),
            "header",
            name.alias("column_name"),
            (size("names") - size(array_remove("names", name)) > 1).alias("collides"),
        )
    )
