"""Test the workbook ingestion and batch export queries against a row-by-row Python reference implementation."""

import json
import math
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

import pytest

from lendfeed.queries import (
    audits,
    exports,
    loans,
    named_tables,
    snapshots,
    streams,
    workbooks,
)
from lendfeed.schemas import (
    CUSTOMER_SHEET_COLUMNS,
    FUNNEL_SHEET_COLUMNS,
    FUNNEL_STAGE,
    LOAN_STAGE,
    POSITION_COLUMNS,
    STAGES,
)
from lendfeed.sinks.receivers import URL_ENV_VAR
from tests.support import plain
from tests.support.compare import assert_same_rows


def build_latest_snapshot(sf_dir):
    return plain.snapshots(
        sf_dir, [file for file in plain.txn_files(sf_dir) if file["is_newest"]]
    )


def get_new_loan_files(sf_dir):
    return plain.loan_files(sf_dir, plain.watermark(sf_dir))


def get_readable_sheets(sf_dir):
    files = [
        file
        for file in plain.loan_files(sf_dir, None)
        if file["path"].endswith(".xlsx")
    ]
    return [(file["path"], sheet) for file in files for sheet in file["sheets"] or []]


def finite_or_zero(value):
    return value if value is not None and math.isfinite(value) else 0


def was_delivered(row):
    return (
        row["emi_prop_decile_count"] is not None and row["emi_prop_decile_count"] >= 0
    )


def profile(row):
    return {
        "identity": row["user_id"],
        "type": "profile",
        "eligible_spend": finite_or_zero(row["total_spends"]),
        "eligible_txns": finite_or_zero(row["number_of_transactions"]),
        "prop_decile": finite_or_zero(row["emi_prop_decile_count"]),
    }


def expected_batch_sizes(total):
    return {
        start // 1000 + 1: min(1000, total - start) for start in range(0, total, 1000)
    }


def test_txn_workbook_validation(rows_from, sf_dir):
    assert_same_rows(
        rows_from(workbooks.txn_workbook_validation), plain.txn_files(sf_dir)
    )


def test_txn_workbook_scan(rows_from, sf_dir):
    expected = [
        row | {"amount": float(row["amount"])}
        for row in plain.transactions(plain.txn_files(sf_dir))
    ]
    assert_same_rows(rows_from(workbooks.txn_workbook_scan), expected)


def test_loan_workbook_validation(rows_from, sf_dir):
    assert_same_rows(
        rows_from(workbooks.loan_workbook_validation), get_new_loan_files(sf_dir)
    )


def test_customer_sheet_scan(rows_from, sf_dir):
    assert_same_rows(
        rows_from(workbooks.customer_sheet_scan),
        plain.customer_rows(get_new_loan_files(sf_dir)),
    )


def test_sheet_routing(rows_from, sf_dir):
    expected = [
        dict(
            path=path,
            sheet_no=sheet.number,
            sheet_name=sheet.name,
            route=sheet.route,
            data_rows=len(sheet.rows),
        )
        for path, sheet in get_readable_sheets(sf_dir)
    ]
    assert_same_rows(rows_from(workbooks.sheet_routing), expected)


def test_header_mapping(rows_from, sf_dir):
    expected = [
        dict(
            path=path,
            sheet_no=sheet.number,
            column_no=column_no,
            header=sheet.header[column_no],
            column_name=name,
        )
        | {"collides": list(sheet.columns.values()).count(name) > 1}
        for path, sheet in get_readable_sheets(sf_dir)
        for column_no, name in sheet.columns.items()
        if sheet.route != "ignored"
    ]
    assert_same_rows(rows_from(workbooks.header_mapping), expected)


def test_passthrough_columns(rows_from, sf_dir):
    expected = [
        position | {"column_name": name, "cell_text": text}
        for route, known_columns in (
            ("customer", CUSTOMER_SHEET_COLUMNS),
            ("funnel", FUNNEL_SHEET_COLUMNS),
        )
        for position, cells in plain.data_rows(get_new_loan_files(sf_dir), route)
        for name, text in cells.items()
        if name not in known_columns and text is not None
    ]
    assert_same_rows(rows_from(workbooks.passthrough_columns), expected)


def test_header_drift(rows_from, sf_dir):
    dates_by_path = {
        file["path"]: file["file_date"] for file in plain.loan_files(sf_dir, None)
    }
    headers = [
        dict(
            route=sheet.route,
            name=name,
            sheet=(path, sheet.number),
            text=sheet.header[column_no],
            day=dates_by_path[path],
        )
        for path, sheet in get_readable_sheets(sf_dir)
        for column_no, name in sheet.columns.items()
        if sheet.route != "ignored"
    ]
    expected = [
        {
            "route": route,
            "column_name": name,
            "first_seen": min(
                (header["day"] for header in occurrences if header["day"]), default=None
            ),
            "last_seen": max(
                (header["day"] for header in occurrences if header["day"]), default=None
            ),
            "sheets": len({header["sheet"] for header in occurrences}),
            "spellings": len({header["text"] for header in occurrences}),
            "known": name
            in (
                CUSTOMER_SHEET_COLUMNS if route == "customer" else FUNNEL_SHEET_COLUMNS
            ),
        }
        for (route, name), occurrences in plain.group_rows(
            headers, "route", "name"
        ).items()
    ]
    assert_same_rows(rows_from(audits.header_drift), expected)


def test_txn_name_date_audit(rows_from, sf_dir):
    expected = []
    for file in plain.txn_files(sf_dir):
        arrival_date = file["modification_time"].date()
        delay_days = (arrival_date - file["file_date"]).days
        audit_flags = {
            "no_date": file["stated_date"] is None,
            "after_arrival": delay_days < 0,
            "delayed": delay_days > 2,
        }
        if file["verdict"] != "not_xlsx" and any(audit_flags.values()):
            expected.append(
                file
                | {
                    "arrived_on": arrival_date,
                    "doubt": next(filter(audit_flags.get, audit_flags)),
                }
            )
    assert_same_rows(rows_from(audits.txn_name_date_audit), expected)


def test_spend_snapshot_job(rows_from, sf_dir):
    assert_same_rows(
        rows_from(snapshots.spend_snapshot_job), build_latest_snapshot(sf_dir)
    )


def test_spend_snapshot_restart(rows_from, sf_dir):
    history_by_date = plain.group_rows(
        plain.table(sf_dir, "snapshot_history"), "file_date"
    )
    expected = [
        {
            "file_date": file_date,
            "total_users": len(rows),
            "users_in_excel": sum(map(was_delivered, rows)),
            "transactions": sum(
                finite_or_zero(row["number_of_transactions"]) for row in rows
            ),
            "total_spends": float(
                sum(Decimal(str(finite_or_zero(row["total_spends"]))) for row in rows)
            ),
        }
        for (file_date,), rows in (
            history_by_date
            | plain.group_rows(build_latest_snapshot(sf_dir), "file_date")
        ).items()
    ]
    assert_same_rows(rows_from(snapshots.spend_snapshot_restart), expected)


def test_spend_backlog_job(rows_from, sf_dir):
    expected = plain.snapshots(sf_dir, plain.txn_files(sf_dir))
    assert_same_rows(rows_from(snapshots.spend_backlog_job), expected)


def test_stream_txn_workbooks(rows_from, sf_dir):
    assert_same_rows(
        rows_from(streams.stream_txn_workbooks),
        plain.compute_rollups(plain.txn_files(sf_dir)),
    )


@pytest.mark.parametrize(
    "query", [loans.loan_funnel_job, streams.stream_loan_workbooks]
)
def test_final_funnel_from_workbooks(rows_from, sf_dir, query):
    loan_stage = plain.loaded_stage(
        plain.table(sf_dir, "loan_stage"), get_new_loan_files(sf_dir)
    )
    assert_same_rows(rows_from(query), plain.final_funnel(loan_stage))


def test_loan_funnel_first_run(rows_from, sf_dir):
    expected = plain.loaded_stage([], plain.loan_files(sf_dir, None))
    assert_same_rows(rows_from(loans.loan_funnel_first_run), expected)


def test_loan_funnel_restart(rows_from, sf_dir):
    files = get_new_loan_files(sf_dir)
    customer_rows_by_date = plain.group_rows(
        plain.loaded_stage(plain.table(sf_dir, "loan_stage"), files), "file_date"
    )
    funnel_rows_by_date = plain.group_rows(
        plain.loaded_funnel_stage(plain.table(sf_dir, "funnel_stage"), files),
        "file_date",
    )
    watermark = max(
        (file["file_date"] for file in plain.filter_valid_files(files)),
        default=plain.watermark(sf_dir),
    )
    expected = [
        {
            "file_date": key[0],
            "customer_stage_rows": len(customer_rows_by_date[key]),
            "loans": len({row["loan_id"] for row in customer_rows_by_date[key]}),
            "funnel_stage_rows": len(funnel_rows_by_date[key]),
            "last_processed_date": watermark,
        }
        for key in customer_rows_by_date | funnel_rows_by_date
    ]
    assert_same_rows(rows_from(loans.loan_funnel_restart), expected)


def test_funnel_sheet_load(rows_from, sf_dir):
    expected = plain.loaded_funnel_stage(
        plain.table(sf_dir, "funnel_stage"), get_new_loan_files(sf_dir)
    )
    assert_same_rows(rows_from(loans.funnel_sheet_load), expected)


def expected_backfill_changes(sf_dir, rows, *sheet_order):
    watermark = plain.watermark(sf_dir)
    late_rows = [
        row | {"late": True}
        for row in rows
        if row["file_date"] and row["file_date"] <= watermark
    ]
    affected_loan_ids = {row["loan_id"] for row in late_rows}
    sort_defaults = dict.fromkeys(sheet_order) | {"late": False}
    existing_rows = [
        row | sort_defaults
        for row in plain.table(sf_dir, "loan_stage")
        if row["loan_id"] in affected_loan_ids
    ]
    before = plain.group_rows(existing_rows, "loan_id", "file_date")
    after = plain.group_rows(
        plain.inserted(
            plain.apply_status_gate([], existing_rows + late_rows, "late", *sheet_order)
        ),
        "loan_id",
        "file_date",
    )
    return [
        dict(
            loan_id=key[0],
            file_date=key[1],
            stored_rows=len(before[key]),
            rebuilt_rows=len(after[key]),
        )
        for key in before | after
        if len(before[key]) != len(after[key])
    ]


def test_late_sheet_backfill(rows_from, sf_dir):
    rows = [
        plain.to_stage_row(row, row["file_date"])
        for row in plain.table(sf_dir, "loan_rows")
    ]
    assert_same_rows(
        rows_from(loans.late_sheet_backfill),
        expected_backfill_changes(sf_dir, rows, "sheet_id"),
    )


def test_late_workbook_backfill(rows_from, sf_dir):
    rows = plain.customer_rows(plain.loan_files(sf_dir, None))
    assert_same_rows(
        rows_from(loans.late_workbook_backfill),
        expected_backfill_changes(sf_dir, rows, "path", "sheet_no"),
    )


def test_profile_export_job(rows_from, sf_dir):
    expected_profiles = [profile(row) for row in plain.table(sf_dir, "active_snapshot")]
    assert_same_rows(
        rows_from(exports.profile_export_job, without="batch_no"), expected_profiles
    )
    assert Counter(
        row["batch_no"] for row in rows_from(exports.profile_export_job)
    ) == expected_batch_sizes(len(expected_profiles))


def test_profile_batch_preview(rows_from, sf_dir):
    expected_profiles = [profile(row) for row in plain.table(sf_dir, "active_snapshot")]
    batches = {
        row["batch_no"]: json.loads(row["body"])["d"]
        for row in rows_from(exports.profile_batch_preview)
    }
    assert {
        batch_no: len(entries) for batch_no, entries in batches.items()
    } == expected_batch_sizes(len(expected_profiles))
    field_to_column = {
        "EligibleSpend": "eligible_spend",
        "EligibleTxns": "eligible_txns",
        "PropDecile": "prop_decile",
    }
    actual_profiles = [
        {
            field_to_column[name]: value
            for name, value in entry.pop("profileData").items()
        }
        | entry
        for entries in batches.values()
        for entry in entries
    ]
    assert_same_rows(actual_profiles, expected_profiles)


def test_profile_export_restart(rows_from, sf_dir):
    profiles = [profile(row) for row in plain.table(sf_dir, "active_snapshot")]
    profile_groups = plain.group_rows(
        profiles, "identity", "eligible_spend", "eligible_txns", "prop_decile"
    ).values()
    expected = [rows[0] | {"snapshot_rows": len(rows)} for rows in profile_groups]
    assert_same_rows(
        rows_from(exports.profile_export_restart, without="times_received"), expected
    )
    assert all(
        row["times_received"] >= row["snapshot_rows"]
        for row in rows_from(exports.profile_export_restart)
    )


def test_snapshot_to_profiles_job(rows_from, sf_dir):
    expected = [profile(row) for row in build_latest_snapshot(sf_dir)]
    assert_same_rows(rows_from(exports.snapshot_to_profiles_job), expected)


def test_upload_without_endpoint_reports_not_sent(rows_from, sf_dir, monkeypatch):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    batch_sizes = expected_batch_sizes(len(plain.table(sf_dir, "active_snapshot")))
    expected = [
        dict(batch_no=batch_no, profiles=size, tries=0, status="not_sent")
        for batch_no, size in batch_sizes.items()
    ]
    assert_same_rows(rows_from(exports.profile_upload_remote), expected)


def test_loan_progress_export(rows_from, sf_dir):
    loan_stage = plain.table(sf_dir, "loan_stage")
    user_id_lookup = {
        str(row["user_id"]): row["user_id"]
        for row in plain.table(sf_dir, "account_map")
    }
    reports_by_loan = plain.group_rows(loan_stage, "loan_id")
    enriched_loans = []
    for loan in plain.final_funnel(loan_stage):
        rows = reports_by_loan[loan["loan_id"],]
        customer_id = min(
            (
                row["customer_id"].strip()
                for row in rows
                if row["customer_id"] is not None
            ),
            default=None,
        )
        stage_no, stage_date = max(
            [
                (0, None),
                *[(i, loan[name]) for i, name in enumerate(STAGES, 1) if loan[name]],
            ]
        )
        progress = dict(
            stage_no=stage_no,
            stage_date=stage_date,
            latest_status=plain.latest_status(rows),
        )
        enriched_loans.append(
            loan | progress | {"identity": user_id_lookup.get(customer_id)}
        )
    expected = [
        max(user_loans, key=itemgetter("file_date", "stage_no", "loan_id"))
        | {"loans": len(user_loans)}
        for (identity,), user_loans in plain.group_rows(
            enriched_loans, "identity"
        ).items()
        if identity is not None
    ]
    assert_same_rows(
        rows_from(exports.loan_progress_export, without=["batch_no"]), expected
    )


def test_loan_delivery_withdrawal(rows_from, sf_dir):
    def simulate_load(excluded_sheet_id):
        feeds = [plain.table(sf_dir, name) for name in ("loan_rows", "funnel_rows")]
        customer_rows, funnel_rows = (
            [r for r in feed if r["file_date"] and r["sheet_id"] != excluded_sheet_id]
            for feed in feeds
        )
        new_rows = [
            plain.to_stage_row(row, row["file_date"])
            for row in customer_rows
            if row["file_date"] > watermark
        ]
        accepted_rows = plain.inserted(
            plain.apply_status_gate(
                plain.table(sf_dir, "loan_stage"), new_rows, "sheet_id"
            )
        )
        inserted_rows = [
            row | dict(table_name="loan_stage", row_key=row["loan_id"])
            for row in accepted_rows
        ]
        existing_by_key = plain.group_rows(
            plain.table(sf_dir, "funnel_stage"), "source", "file_date"
        )
        keyed_rows = [
            row | dict(row_key=row["source"].strip())
            for row in funnel_rows
            if row["source"] is not None
        ]
        for key, rows in plain.group_rows(keyed_rows, "row_key", "file_date").items():
            first_sheet_id = (
                None if key in existing_by_key else min(row["sheet_id"] for row in rows)
            )
            inserted_rows += [
                row | dict(table_name="funnel_stage")
                for row in rows
                if row["sheet_id"] == first_sheet_id
            ]
        return {(row["table_name"], row["row_id"]): row for row in inserted_rows}

    watermark = plain.watermark(sf_dir) or date.min
    before = simulate_load(excluded_sheet_id=None)
    after = simulate_load(
        min(
            (
                row["sheet_id"]
                for row in before.values()
                if row["table_name"] == "loan_stage"
            ),
            default=None,
        )
    )
    expected = [
        before[key] | {"change": "removed"} for key in before.keys() - after.keys()
    ]
    expected += [
        after[key] | {"change": "added"} for key in after.keys() - before.keys()
    ]
    assert_same_rows(rows_from(loans.loan_delivery_withdrawal), expected)


def test_stage_schema_evolution(rows_from, sf_dir):
    parsers = {
        "double": ("number_value", lambda text: plain.parse_number_as(float, text)),
        "timestamp_ntz": ("time_value", plain.cell_time),
        "string": ("text_value", str),
    }
    files, expected = get_new_loan_files(sf_dir), []
    for table_name, route, key_column, known_columns, load_stage in (
        (
            "loan_stage",
            "customer",
            "loan_id",
            (*CUSTOMER_SHEET_COLUMNS, *LOAN_STAGE.names),
            plain.loaded_stage,
        ),
        (
            "funnel_stage",
            "funnel",
            "source",
            FUNNEL_STAGE.names,
            plain.loaded_funnel_stage,
        ),
    ):
        existing_rows = plain.table(sf_dir, table_name)
        cells = []
        inserted_by_position = plain.group_rows(
            load_stage(existing_rows, files)[len(existing_rows) :], *POSITION_COLUMNS
        )
        for position, row in plain.data_rows(files, route):
            cells += [
                position | dict(column_name=c, text=text)
                for c, text in row.items()
                if text and c not in known_columns
            ]
        for column_cells in plain.group_rows(cells, "column_name").values():
            inferred_type = next(
                dtype
                for dtype, (_, parse) in parsers.items()
                if all(parse(c["text"]) is not None for c in column_cells)
            )
            value_field, parse = parsers[inferred_type]
            defaults = dict(
                table_name=table_name,
                column_type=inferred_type,
                number_value=None,
                time_value=None,
                text_value=None,
            )
            for cell in column_cells:
                rows = inserted_by_position[itemgetter(*POSITION_COLUMNS)(cell)]
                expected += [
                    cell
                    | defaults
                    | {"row_key": row[key_column], value_field: parse(cell["text"])}
                    for row in rows
                ]
    assert_same_rows(rows_from(loans.stage_schema_evolution), expected)


def test_named_tables_job(rows_from, sf_dir):
    files = get_new_loan_files(sf_dir)
    snapshot = build_latest_snapshot(sf_dir)
    new_dates = {row["file_date"] for row in snapshot}
    history = [
        row
        for row in plain.table(sf_dir, "snapshot_history")
        if row["file_date"] not in new_dates
    ] + snapshot
    loan_stage = plain.loaded_stage(plain.table(sf_dir, "loan_stage"), files)
    funnel_stage = plain.loaded_funnel_stage(plain.table(sf_dir, "funnel_stage"), files)
    expected = []
    for table_name, table, key_column, amount_column in (
        (
            "active_snapshot",
            snapshot or plain.table(sf_dir, "active_snapshot"),
            "account_num",
            "total_spends",
        ),
        ("snapshot_history", history, "account_num", "total_spends"),
        ("loan_stage", loan_stage, "loan_id", "booked_amount"),
        ("funnel_stage", funnel_stage, "source", "booked_amount"),
        ("final_funnel", plain.final_funnel(loan_stage), "loan_id", "booked_amount"),
    ):
        for (file_date,), rows in plain.group_rows(table, "file_date").items():
            total = sum(
                Decimal(str(finite_or_zero(row[amount_column]))).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                for row in rows
            )
            counts = dict(
                row_count=len(rows),
                distinct_keys=len({row[key_column] for row in rows} - {None}),
            )
            expected.append(
                dict(table_name=table_name, file_date=file_date, amount=float(total))
                | counts
            )
    assert_same_rows(rows_from(named_tables.named_tables_job), expected)


def test_departed_user_erasure(rows_from, sf_dir):
    tables = {
        name: plain.table(sf_dir, name)
        for name in ("active_snapshot", "snapshot_history", "loan_stage")
    }
    tables["final_funnel"] = plain.final_funnel(tables["loan_stage"])
    departed_user_ids = {
        row["user_id"] for row in tables["active_snapshot"] + tables["snapshot_history"]
    }
    departed_user_ids -= {
        None,
        *[row["user_id"] for row in plain.table(sf_dir, "account_map")],
    }
    departed_id_strings = set(map(str, departed_user_ids))
    loan_ids_to_erase = {
        row["loan_id"]
        for row in tables["loan_stage"]
        if (row["customer_id"] or "").strip().removesuffix(".0").lstrip("0")
        in departed_id_strings
    }
    expected = []
    for table_name, table in tables.items():
        for (file_date,), rows in plain.group_rows(table, "file_date").items():
            erased_count = sum(
                row.get("user_id") in departed_user_ids
                or row.get("loan_id") in loan_ids_to_erase
                for row in rows
            )
            counts = dict(erased_rows=erased_count, kept_rows=len(rows) - erased_count)
            expected.append(dict(table_name=table_name, file_date=file_date) | counts)
    assert_same_rows(rows_from(named_tables.departed_user_erasure), expected)
