"""Apply the status gate to new customer rows, at a cost that scales with the input rather than the stage table.

For each existing loan, the gate needs its latest report and whether it already has rows on the incoming dates. The
latter is read from the matching stage partitions. The former comes from the narrow ``latest_loan_reports`` table, which
each load appends to. That table records the stage version it reflects. After any other write to the stage, such as a
backfill or an interrupted load, the versions differ and the table is rebuilt.
"""

import json

from pyspark.sql import Column, DataFrame

from lendfeed.operators import gate
from lendfeed.operators.added_columns import expand_extra_columns
from lendfeed.operators.dates import distinct_dates
from lendfeed.operators.joins import filter_by_keys
from lendfeed.schemas import LOAN_REPORTS
from lendfeed.session import run_in_parallel
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.warehouse import Warehouse

_STAGE_VERSION = "_STAGE_VERSION"


def append_admitted_rows(
    rows: DataFrame, sheet_order: Column, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Append the typed rows that pass the status gate to the customer stage, and return them."""
    with ScratchFolder(warehouse.spark) as scratch:
        incoming, _ = run_in_parallel(
            warehouse.spark,
            lambda: scratch.keep(rows),
            lambda: _refresh_latest_reports(warehouse),
        )
        admitted = gate.admitted_rows(
            incoming, _read_reports_for_loans(incoming, warehouse), sheet_order
        )
        inserted = warehouse.loan_stage.append(
            expand_extra_columns(admitted, warehouse.loan_stage.added_columns()), label
        )
    warehouse.latest_loan_reports.append(gate.latest_reports(inserted))
    _record_stage_version(warehouse)
    return inserted


def read_stored_reports(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the stored loan reports that the status gate needs to evaluate these rows."""
    _refresh_latest_reports(warehouse)
    return _read_reports_for_loans(rows, warehouse)


def _read_reports_for_loans(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    same_date_reports = warehouse.loan_stage.read_dates(
        distinct_dates(rows)
    ).selectExpr(LOAN_REPORTS.names)
    return filter_by_keys(
        warehouse.latest_loan_reports.read().union(same_date_reports), rows, "loan_id"
    )


def _refresh_latest_reports(warehouse: Warehouse) -> None:
    reports = warehouse.latest_loan_reports
    if reports.folder.read_json(_STAGE_VERSION) != warehouse.loan_stage.version():
        reports.replace(gate.latest_reports(warehouse.loan_stage.read()))
        _record_stage_version(warehouse)
    elif reports.is_fragmented():
        reports.replace(gate.latest_reports(reports.read()))


def _record_stage_version(warehouse: Warehouse) -> None:
    warehouse.latest_loan_reports.folder.write(
        _STAGE_VERSION, json.dumps(warehouse.loan_stage.version()).encode()
    )
