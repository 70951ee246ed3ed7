"""Row-by-row Python reference implementations of the workbook jobs. They share no logic with the library."""

import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import groupby
from typing import NamedTuple
from xml.dom.minidom import parseString

import pyarrow.parquet as pq

from lendfeed.schemas import STAGES
from lendfeed.sources.dataset import table_location

RUN_DATE = date(2025, 4, 1)
SHEET_ROUTES = {"customer level": "customer", "funnel": "funnel"}


class Sheet(NamedTuple):
    number: int
    name: str
    header: dict[int, str]
    rows: dict[int, dict[int, str]]

    @property
    def route(self) -> str:
        return SHEET_ROUTES.get(self.name.strip().lower(), "ignored")

    @property
    def columns(self) -> dict[int, str]:
        return {column_no: column_name(text) for column_no, text in self.header.items()}


def table(sf_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_location(sf_dir, name)).to_pylist()


def group_rows(rows, *key_columns) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


@cache
def read_sheets(content: bytes | None) -> list[Sheet] | None:
    try:
        return _read_sheets(zipfile.ZipFile(io.BytesIO(content or b"")))
    except Exception:
        return None


def _read_sheets(archive: zipfile.ZipFile) -> list[Sheet]:
    def find_elements(part, tag):
        return (
            parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    styles = find_elements("xl/styles.xml", "cellXfs")[0].getElementsByTagName("xf")

    def get_cell_value(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if (
            not cell_type
            and raw_value
            and styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId")
            in ("22", "164")
        ):
            return str(
                datetime(1899, 12, 30)
                + timedelta(seconds=round(Decimal(raw_value) * 86400))
            )
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        return {
            "inlineStr": get_text(cell, "t"),
            "e": "",
            "b": str(raw_value == "1").lower(),
        }.get(cell_type, raw_value)

    sheets = []
    for sheet_no, tab in enumerate(find_elements("xl/workbook.xml", "sheet"), 1):
        rows = defaultdict(dict)
        for cell in find_elements("xl/" + targets[tab.getAttribute("r:id")], "c"):
            if get_cell_value(cell):
                address = cell.getAttribute("r")
                rows[int(address[1:])][ord(address[0]) - ord("A") + 1] = get_cell_value(
                    cell
                )
        sheets.append(Sheet(sheet_no, tab.getAttribute("name"), rows.pop(1, {}), rows))
    return sheets


def number(cell: str | None) -> Decimal | None:
    text = (cell or "").strip()
    if (
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        and Decimal(text).copy_abs() < 10**15
    ):
        return Decimal(text)
    return None


def parse_number_as(target_type, cell: str | None):
    return None if number(cell) is None else target_type(number(cell))


def column_name(header: str) -> str:
    for name in ("customer_id", "booked_amount", "booked_status", "booking_timestamp"):
        if "".join(header.split()).lower().startswith(name.replace("_", "")):
            return name
    runs = groupby(
        header.strip().lower(), key=lambda char: char.isalnum() or char == "_"
    )
    return "".join("".join(run) if is_word else "_" for is_word, run in runs)


def _parsed(text: str, date_format: str) -> datetime | None:
    try:
        return datetime.strptime(text, date_format)
    except ValueError:
        return None


def _parse_first_date(
    text: str, pattern: str, date_format: str, suffix: str = ""
) -> date | None:
    match = re.search(pattern, text, re.ASCII)
    timestamp = _parsed(match[0] + suffix, date_format) if match else None
    return timestamp and timestamp.date()


def watermark(sf_dir: str) -> date | None:
    date_strings = [row["last_processed_date"] for row in table(sf_dir, "loan_control")]
    return max(
        filter(
            None,
            [
                _parse_first_date(text, r"^\d{4}-\d\d-\d\d$", "%Y-%m-%d")
                for text in date_strings
            ],
        ),
        default=None,
    )


def _get_verdict(**rejection_reasons) -> str:
    return next(
        (reason for reason, applies in rejection_reasons.items() if applies), "ok"
    )


def txn_files(sf_dir: str) -> list[dict]:
    files = sorted(table(sf_dir, "txn_workbooks"), key=lambda file: file["path"])
    candidates = [file for file in files if file["path"].endswith(".xlsx")]
    latest_file = max(
        candidates, key=lambda file: file["modification_time"], default=None
    )
    for file in files:
        name = file["path"].rpartition("/")[2].replace(".xlsx", "")
        file["stated_date"] = _parse_first_date(
            name, r"\d\d?[A-Za-z]{3,9}", "%d%b %Y", " 2025"
        )
        file["file_date"] = file["stated_date"] or RUN_DATE
        file["is_newest"] = file is latest_file
        file["sheets"] = sheets = read_sheets(file["content"])
        file["verdict"] = _get_verdict(
            not_xlsx=not file["path"].endswith(".xlsx"),
            too_large=file["length"] > 20971520,
            unreadable=sheets is None,
            bad_headers=any(
                {"MT_ACCT", "TXN_AMOUNT", "EMI_PROP_DECILE"} - {*s.header.values()}
                for s in sheets or []
            ),
        )
    return files


def loan_files(sf_dir: str, watermark_date: date | None) -> list[dict]:
    def has_invalid_headers(sheet: Sheet) -> bool:
        names = list(sheet.columns.values())
        required = (
            {"source", "customer_id", "booked_status"}
            if sheet.route == "customer"
            else {"source"}
        )
        return sheet.route != "ignored" and (
            len(set(names)) < len(names) or not required <= set(names)
        )

    files = table(sf_dir, "loan_workbooks")
    for file in files:
        file["file_date"] = file_date = _parse_first_date(
            file["path"].rpartition("/")[2], r"\d{4}-\d\d-\d\d", "%Y-%m-%d"
        )
        file["sheets"] = sheets = read_sheets(file["content"])
        file["verdict"] = _get_verdict(
            not_xlsx=not file["path"].endswith(".xlsx"),
            undated=file_date is None,
            late=file_date and watermark_date and file_date <= watermark_date,
            unreadable=sheets is None,
            bad_headers=any(map(has_invalid_headers, sheets or [])),
        )
    return files


def filter_valid_files(files: list[dict]) -> list[dict]:
    return [file for file in files if file["verdict"] == "ok"]


def data_rows(files: list[dict], route: str | None = None):
    """Yield (metadata, cells) per data row of valid files. Cells are keyed by header, or column name if routed."""
    for file in filter_valid_files(files):
        for sheet in file["sheets"]:
            if route in (None, sheet.route):
                names = sorted(
                    (sheet.columns if route else sheet.header).items(), reverse=True
                )
                for row_no, cells in sheet.rows.items():
                    metadata = {
                        "sheet_no": sheet.number,
                        "sheet_name": sheet.name,
                        "row_no": row_no,
                    }
                    metadata |= {"path": file["path"], "file_date": file["file_date"]}
                    yield metadata, {
                        name: cells.get(column_no) for column_no, name in names
                    }


def transactions(files: list[dict]) -> list[dict]:
    rows = []
    for metadata, cells in data_rows(files):
        account = cells["MT_ACCT"]
        decile = int(number(cells["EMI_PROP_DECILE"]) or 0)
        amount = (number(cells["TXN_AMOUNT"]) or Decimal(0)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        typed_values = {
            "amount": amount,
            "decile": decile if -(2**31) <= decile < 2**31 else 0,
        }
        rows.append(
            metadata | typed_values | {"account_num": account and account.strip(" ")}
        )
    return rows


def compute_rollups(files: list[dict]) -> list[dict]:
    return [
        {
            "file_date": file_date,
            "account_num": account,
            "total_spends": float(sum(row["amount"] for row in rows)),
            "number_of_transactions": len(rows),
            "emi_prop_decile_count": max(row["decile"] for row in rows),
        }
        for (file_date, account), rows in group_rows(
            transactions(files), "file_date", "account_num"
        ).items()
    ]


def snapshots(sf_dir: str, files: list[dict]) -> list[dict]:
    rollups_by_key = {
        (row["file_date"], row["account_num"]): row
        for row in compute_rollups(files)
        if row["account_num"] is not None
    }
    default_metrics = {
        "total_spends": 0.0,
        "number_of_transactions": 0,
        "emi_prop_decile_count": -1,
    }
    accounts = table(sf_dir, "account_map")
    return [
        account
        | rollups_by_key.get((file_date, account["account_num"]), default_metrics)
        | {"file_date": file_date}
        for file_date in {file["file_date"] for file in filter_valid_files(files)}
        for account in accounts
    ]


def cell_time(cell: str | None) -> datetime | None:
    text = (cell or "").strip().replace("T", " ")
    return _parsed(text, "%Y-%m-%d %H:%M:%S") if len(text) == 19 else None


def to_stage_row(cells: dict, file_date: date | None) -> dict:
    key_parts = [cells.get("source"), cells.get("customer_id")]
    reached_stages = [
        stage
        for stage in STAGES
        if (cells.get(stage) or "").strip(" ").lower() in ("1", "1.0", "true", "yes")
    ]
    return {
        **cells,
        "loan_id": (
            None if None in key_parts else "_".join(part.strip() for part in key_parts)
        ),
        "file_date": file_date,
        **{stage: file_date if stage in reached_stages else None for stage in STAGES},
        "booked_amount": parse_number_as(float, cells.get("booked_amount")),
        "booking_timestamp": cell_time(cells.get("booking_timestamp")),
    }


def customer_rows(files: list[dict]) -> list[dict]:
    return [
        to_stage_row(cells, metadata["file_date"]) | metadata
        for metadata, cells in data_rows(files, "customer")
    ]


def _normalize_status(row: dict) -> str | None:
    return None if row["booked_status"] is None else row["booked_status"].upper()


def _recency_key(row: dict) -> tuple:
    return (
        row["file_date"],
        row["booking_timestamp"] or datetime.min,
        _normalize_status(row) is not None,
        _normalize_status(row) or "",
    )


def latest_status(rows: list[dict]) -> str | None:
    return _normalize_status(max(rows, key=_recency_key)) if rows else None


def apply_status_gate(
    stored: list[dict], rows: list[dict], *sheet_order: str
) -> list[dict]:
    """Load sheets in order and label each row that has a loan ID as gated, duplicate or inserted."""
    loans = group_rows(stored, "loan_id")
    outcomes = []
    sheets = group_rows(
        [row for row in rows if row["loan_id"] is not None], "file_date", *sheet_order
    )
    for sheet_key in sorted(sheets):
        sheet_outcomes = []
        for row in sheets[sheet_key]:
            existing_rows = loans[row["loan_id"],]
            current_status = latest_status(existing_rows)
            if current_status is not None and (
                current_status,
                _normalize_status(row),
            ) != ("BOOKED", "APPROVED"):
                sheet_outcomes.append(row | {"outcome": "gated"})
            elif any(
                existing["file_date"] == row["file_date"] for existing in existing_rows
            ):
                sheet_outcomes.append(row | {"outcome": "duplicate"})
            else:
                sheet_outcomes.append(row | {"outcome": "inserted"})
        for row in inserted(sheet_outcomes):
            loans[row["loan_id"],].append(row)
        outcomes += sheet_outcomes
    return outcomes


def inserted(outcomes: list[dict]) -> list[dict]:
    return [row for row in outcomes if row["outcome"] == "inserted"]


def loaded_stage(stored: list[dict], files: list[dict]) -> list[dict]:
    return stored + inserted(
        apply_status_gate(stored, customer_rows(files), "path", "sheet_no")
    )


def loaded_funnel_stage(stored: list[dict], files: list[dict]) -> list[dict]:
    rows = [
        metadata
        | {
            name: parse_number_as(int, cells.get(name))
            for name in ("visits", "get_otp", "bookings")
        }
        | {
            "source": cells["source"].strip(),
            "booked_amount": parse_number_as(float, cells.get("booked_amount")),
        }
        for metadata, cells in data_rows(files, "funnel")
        if cells["source"] is not None
    ]
    sheets, result = group_rows(rows, "path", "sheet_no"), list(stored)
    for sheet_key in sorted(sheets):
        existing_keys = {(row["source"], row["file_date"]) for row in result}
        result += [
            row
            for row in sheets[sheet_key]
            if (row["source"], row["file_date"]) not in existing_keys
        ]
    return result


def final_funnel(stage_rows: list[dict]) -> list[dict]:
    def aggregate_column(agg_func, rows, name):
        values = [row[name] for row in rows if row[name] is not None]
        return agg_func(
            values,
            key=lambda value: (isinstance(value, float) and math.isnan(value), value),
            default=None,
        )

    max_columns = ("file_date", "booked_amount", "booked_status", "booking_timestamp")
    return [
        {"loan_id": loan_id}
        | {name: aggregate_column(min, rows, name) for name in STAGES}
        | {name: aggregate_column(max, rows, name) for name in max_columns}
        for (loan_id,), rows in group_rows(stage_rows, "loan_id").items()
    ]
