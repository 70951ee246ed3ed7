"""Integration tests that run the loan jobs against real folders. The corrupt workbook is synthetic."""

import json
from datetime import datetime

import pytest

from lendfeed.plans import loan_backfill, loan_extracts, loan_withdrawal
from lendfeed.plans.loan_funnel import run_loan_funnel
from lendfeed.plans.steps import Step
from lendfeed.queries.sandbox import Sandbox, stopping_after
from lendfeed.schemas import FUNNEL_ROWS, LOAN_ROWS, LOAN_STAGE
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import day, make_loan_workbook
from tests.support.frames import create_df
from tests.support.xlsx import RawCell, workbook


def columns(table, *names):
    return sorted(map(tuple, table.read().select(*names).collect()), key=str)


@pytest.mark.parametrize(
    "stop",
    [
        step
        for step in Step
        if step not in (Step.HISTORY_WRITTEN, Step.SNAPSHOT_WRITTEN)
    ],
)
def test_loan_job_recovers_from_interruption_at_any_step(inbox, warehouse, stop):
    warehouse.loan_control.write(day(0), "earlier")
    inbox.put(
        f"z_{day(1)}.xlsx",
        make_loan_workbook(
            [["app", 1, "Booked", "vip"], [None, 2]], [["app ", 5], [None, 6]]
        ),
    )
    inbox.put(
        f"a_{day(2)}.xlsx",
        make_loan_workbook([["app", 1, "REJECTED"]], [["app", 7], ["app", 7]]),
    )
    inbox.put(
        f"b_{day(2)}.xlsx", make_loan_workbook([["app", 1, "approved"]], [["app", 8]])
    )
    inbox.put(f"late_{day(0)}.xlsx", make_loan_workbook([["app", 3]]))
    inbox.put(f"cut_{day(9)}.xlsx", b"PK cut off")

    with stopping_after(stop) as listener:
        run_loan_funnel(inbox.drop, warehouse, listener)
    assert warehouse.loan_control.watermark() == day(0)
    assert run_loan_funnel(inbox.drop, warehouse) == day(2)

    expected_stage = [("app_1", day(1), "Booked"), ("app_1", day(2), "approved")]
    assert (
        columns(warehouse.loan_stage, "loan_id", "file_date", "booked_status")
        == expected_stage
    )
    assert (
        columns(warehouse.final_funnel, "loan_id", "file_date", "booked_status")
        == expected_stage[1:]
    )
    assert columns(warehouse.funnel_stage, "source", "visits") == [
        ("app", 5),
        ("app", 7),
        ("app", 7),
    ]
    assert columns(warehouse.extra_cells, "row_no", "column_name", "cell_text") == [
        (2, "segment", "vip")
    ]
    logs = warehouse.rejected_customer_lines, warehouse.rejected_funnel_lines
    rejects = [
        (reason, json.loads(cells))
        for log in logs
        for reason, cells in columns(log, "reason", "cells")
    ]
    assert rejects == [("no_key", {"customer_id": "2"}), ("no_source", {"visits": "6"})]
    control_records = [(str(day(0)), "earlier"), (str(day(2)), "loan_funnel")]
    assert (
        columns(warehouse.loan_control, "last_processed_date", "job") == control_records
    )
    assert inbox.waiting() == [f"cut_{day(9)}.xlsx", f"late_{day(0)}.xlsx"]
    assert len(inbox.processed()) == 3


def test_incremental_run_includes_rows_from_interrupted_run(inbox, warehouse):
    inbox.put(f"{day(1)}.xlsx", make_loan_workbook([["app", 1, "BOOKED"], ["app", 2]]))
    run_loan_funnel(inbox.drop, warehouse, incremental=True)
    inbox.put(
        f"{day(2)}.xlsx", make_loan_workbook([["app", 1, "APPROVED"], ["app", 3]])
    )
    with stopping_after(Step.LOAN_STAGE_WRITTEN) as listener:
        run_loan_funnel(inbox.drop, warehouse, listener, incremental=True)
    run_loan_funnel(inbox.drop, warehouse, incremental=True)

    expected = [
        ("app_1", day(2), "BOOKED"),
        ("app_2", day(1), None),
        ("app_3", day(2), None),
    ]
    assert (
        columns(warehouse.final_funnel, "loan_id", "file_date", "booked_status")
        == expected
    )
    assert warehouse.final_funnel.live_folders() == [
        "write=000001-whole",
        "write=000002-upsert",
    ]


def test_first_run_without_workbooks_creates_empty_tables_and_no_control_record(
    inbox, warehouse
):
    assert run_loan_funnel(inbox.drop, warehouse) is None
    for table in (warehouse.loan_stage, warehouse.funnel_stage, warehouse.final_funnel):
        assert table.exists()
        assert table.read().isEmpty()
    assert not warehouse.loan_control.exists()


def test_ingest_logs_rejected_rows_with_raw_values(spark, warehouse):
    rows = [dict(row_id=1, get_otp="y"), dict(row_id=2, file_date=day(1), source="app")]
    rows.append(dict(row_id=3, file_date=day(1), source="", customer_id=" "))
    valid_df = loan_extracts.ingest_customer_rows(
        create_df(spark, LOAN_ROWS, rows), warehouse
    )
    assert [row.loan_id for row in valid_df.collect()] == ["_"]
    rejects = [(1, "y", "undated"), (2, None, "no_key")]
    assert (
        columns(warehouse.rejected_loan_rows, "row_id", "get_otp", "reason") == rejects
    )


def test_backfill_corrects_stage_and_final_funnel_idempotently(spark, data_sets):
    sf_dir = data_sets["awkward"]
    sandbox = Sandbox(spark, sf_dir, "loan_stage", "loan_control")
    rows = [
        plain.to_stage_row(row, row["file_date"]) | {"late": True}
        for row in plain.table(sf_dir, "loan_rows")
    ]
    late_rows = [row for row in rows if row["file_date"] and row["file_date"] <= day(0)]
    existing_rows = [
        row | dict(late=False, sheet_id=0) for row in plain.table(sf_dir, "loan_stage")
    ]
    affected_ids = {row["loan_id"] for row in late_rows}
    rebuilt_rows = plain.apply_status_gate(
        [],
        [row for row in existing_rows if row["loan_id"] in affected_ids] + late_rows,
        "late",
        "sheet_id",
    )
    expected = [
        row for row in existing_rows if row["loan_id"] not in affected_ids
    ] + plain.inserted(rebuilt_rows)
    control_records = collect_rows(sandbox.warehouse.loan_control.read())

    assert not loan_backfill.backfill_late_rows(
        sandbox.read("loan_rows"), sandbox.warehouse
    ).isEmpty()
    assert loan_backfill.backfill_late_rows(
        sandbox.read("loan_rows"), sandbox.warehouse
    ).isEmpty()
    assert_same_rows(collect_rows(sandbox.warehouse.loan_stage.read()), expected)
    assert_same_rows(
        collect_rows(sandbox.warehouse.final_funnel.read()),
        plain.final_funnel(expected),
    )
    assert collect_rows(sandbox.warehouse.loan_control.read()) == control_records


def test_late_arriving_rejection_removes_subsequent_loan_rows(inbox, any_warehouse):
    warehouse = any_warehouse
    inbox.put(
        f"{day(2)}.xlsx",
        make_loan_workbook([["app", 1, "BOOKED"], ["app", 2]], [["app", 5]]),
    )
    run_loan_funnel(inbox.drop, warehouse)
    inbox.put(
        f"{day(1)}.xlsx",
        make_loan_workbook([["app", 1, "REJECTED", "vip"]], [["app", 4]]),
    )
    inbox.put(
        f"{day(3)}.xlsx", make_loan_workbook([["app", 1, "APPROVED"], ["app", 3]])
    )

    changes_df = loan_backfill.backfill_late_workbooks(inbox.drop, warehouse)
    assert sorted(changes_df.collect()) == [
        ("app_1", day(1), 0, 1),
        ("app_1", day(2), 1, 0),
    ]
    expected = [("app_1", day(1), "REJECTED"), ("app_2", day(2), None)]
    for table in (warehouse.loan_stage, warehouse.final_funnel):
        assert columns(table, "loan_id", "file_date", "booked_status") == expected
    assert columns(warehouse.funnel_stage, "file_date", "visits") == [
        (day(1), 4),
        (day(2), 5),
    ]
    assert columns(warehouse.extra_cells, "cell_text") == [("vip",)]
    assert (warehouse.loan_control.watermark(), inbox.waiting()) == (
        day(2),
        [f"{day(3)}.xlsx"],
    )

    # After the backfill, the status gate treats the loan as rejected instead of booked.
    run_loan_funnel(inbox.drop, warehouse)
    expected.append(("app_3", day(3), None))
    assert (
        columns(warehouse.loan_stage, "loan_id", "file_date", "booked_status")
        == expected
    )


@pytest.mark.parametrize(
    "unwritten", ["loan_stage", "funnel_stage", "latest_loan_reports"]
)
def test_next_run_recovers_from_failed_table_write(inbox, warehouse, unwritten):
    inbox.put(
        f"_a_{day(1)}.xlsx", make_loan_workbook([["app", 1, "REJECTED"]], [["app", 5]])
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse.tables[unwritten], "append", None)
        run_loan_funnel(inbox.drop, warehouse)
    assert warehouse.tables[unwritten].read().isEmpty()
    assert (warehouse.loan_control.watermark(), inbox.processed()) == (None, [])

    inbox.put(f"b_{day(2)}.xlsx", make_loan_workbook([["app", 1, "BOOKED"]]))
    assert run_loan_funnel(inbox.drop, warehouse) == day(2)
    assert columns(warehouse.loan_stage, "loan_id", "booked_status") == [
        ("app_1", "REJECTED")
    ]
    assert columns(warehouse.funnel_stage, "source", "visits") == [("app", 5)]


def test_added_columns_are_typed_populated_by_later_loads_and_preserved_by_backfill(
    inbox, any_warehouse
):
    def put_workbook(offset, *rows):
        header = ["Source", "Customer ID", "Booked Status", "Rate %", "Called", "Path"]
        sheets = {
            "Customer Level": [header, *rows],
            "Funnel": [["Source", "Clicks"], ["app", offset]],
        }
        inbox.put(f"{day(offset)}.xlsx", workbook(sheets))

    warehouse = any_warehouse
    timestamp_cell = RawCell('t="d"', "<v>2025-03-01T10:00:00.000Z</v>")
    warehouse.loan_stage.append(
        create_df(
            warehouse.spark, LOAN_STAGE, [dict(loan_id="app_0", file_date=day(0))]
        )
    )
    put_workbook(
        2,
        ["app", 1, None, 9.5, timestamp_cell, "7"],
        ["app", 2, None, " 1e1", None, "web"],
    )
    run_loan_funnel(inbox.drop, warehouse, add_columns=True)
    put_workbook(3, ["app", 3, None, "unknown", None, "shop"])
    run_loan_funnel(inbox.drop, warehouse)
    put_workbook(1, ["app", 2, "REJECTED", 8])
    loan_backfill.backfill_late_workbooks(inbox.drop, warehouse)

    assert columns(warehouse.loan_stage, "loan_id", "rate_", "called", "path") == [
        ("app_0", None, None, None),
        ("app_1", 9.5, datetime(2025, 3, 1, 10), "7"),
        ("app_2", 8, None, None),
        ("app_3", None, None, "shop"),
    ]
    assert columns(warehouse.funnel_stage, "clicks") == [(1.0,), (2.0,), (3.0,)]


def test_withdrawal_excludes_delivery_and_loads_previously_blocked_rows(
    spark, any_warehouse
):
    warehouse = any_warehouse
    reports = [
        (1, "a", "REJECTED"),
        (1, "b", None),
        (1, "stored", None),
        (2, "a", "BOOKED"),
        (3, "a", "PENDING"),
    ]
    customer_rows = [
        dict(
            row_id=row_id,
            sheet_id=sheet,
            file_date=day(sheet),
            source="",
            customer_id=customer,
            booked_status=status,
        )
        for row_id, (sheet, customer, status) in enumerate(reports)
    ]
    funnel_rows = [
        dict(row_id=sheet, sheet_id=sheet, file_date=day(1), source="app", visits=sheet)
        for sheet in (1, 3)
    ]
    warehouse.loan_stage.append(
        create_df(spark, LOAN_STAGE, [dict(loan_id="_stored", file_date=day(1))])
    )
    load_args = (
        create_df(spark, LOAN_ROWS, customer_rows),
        create_df(spark, FUNNEL_ROWS, funnel_rows),
        warehouse,
        None,
    )
    loan_withdrawal.load_deliveries(*load_args)

    def withdraw(sheet_id):
        changes_df = loan_withdrawal.withdraw_delivery(*load_args, sheet_id)
        return sorted(changes_df.select("change", "row_key", "sheet_id").collect())

    removed = [("removed", key, 1) for key in ("_a", "_b", "app")]
    assert withdraw(1) == [("added", "_a", 2), ("added", "app", 3), *removed]
    assert withdraw(2) == [("added", "_a", 3), ("removed", "_a", 2)]
    assert withdraw(1) == []
    for table in (warehouse.loan_stage, warehouse.final_funnel):
        assert columns(table, "loan_id", "booked_status") == [
            ("_a", "PENDING"),
            ("_stored", None),
        ]
    assert columns(warehouse.funnel_stage, "visits") == [(3,)]


def test_later_load_does_not_restore_withdrawn_delivery(spark, warehouse):
    base_rows = [
        dict(row_id=sheet, sheet_id=sheet, file_date=day(sheet), source="app")
        for sheet in (1, 2)
    ]
    customers_df = create_df(
        spark,
        LOAN_ROWS,
        [dict(row, customer_id="a", booked_status="REJECTED") for row in base_rows],
    )
    funnel_df = create_df(spark, FUNNEL_ROWS, base_rows)
    first_load_args = (
        customers_df.filter("sheet_id = 1"),
        funnel_df.filter("sheet_id = 1"),
        warehouse,
        None,
    )
    loan_withdrawal.load_deliveries(*first_load_args)
    loan_withdrawal.withdraw_delivery(*first_load_args, 1)

    loan_withdrawal.load_deliveries(customers_df, funnel_df, warehouse, None)
    for table in (warehouse.loan_stage, warehouse.funnel_stage, warehouse.final_funnel):
        assert columns(table, "file_date") == [(day(2),)]
