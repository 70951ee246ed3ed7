"""Small test datasets. All content is synthetic, including the corrupt files and malformed cells."""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lendfeed.schemas import STAGES
from lendfeed.sources.dataset import TABLE_SCHEMAS, table_location
from tests.support.xlsx import RawCell, workbook

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

ACCOUNTS = [f"{n:04d}" for n in range(40)] + [
    None,
    "",
    " ",
    " 0001",
    "0002 ",
    "\t0003",
    f"0004{NO_BREAK}",
    "5",
    "000",
]
AMOUNTS = [
    None,
    "",
    "10",
    "-3.5",
    "0.005",
    "-0.005",
    "1.004",
    "2.675",
    ".5",
    "640.",
    "1e3",
    "+1.25E+1",
    " 7 ",
    "8\t",
]
AMOUNTS += [
    "nan",
    "inf",
    "1,200",
    "12.5d",
    "0x1A",
    "1e15",
    "1e-400",
    f"{WIDE_SPACE}9",
    "-",
    "0.1",
    "0.2",
]
DECILES = [
    None,
    "",
    "1",
    "2",
    "3",
    "7.9",
    "10",
    "10.9",
    "11",
    "-2",
    "-0.5",
    "0",
    "3e9",
    "nan",
    " 4 ",
    "D3",
]
SPENDS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    0.0,
    -12.5,
    0.1,
    0.2,
    19.99,
    250.0,
    250.0,
    1e9,
]
USERS = [None, 7, 2**40, *range(20, 50)]
SOURCES = [
    None,
    "",
    "app",
    "app",
    "app",
    "APP",
    " app",
    f"web{NO_BREAK}",
    "web",
    "café",
]
CUSTOMERS = [
    None,
    "",
    "7",
    "007",
    "7.0",
    " 7",
    "0",
    ".0",
    str(2**40),
    *map(str, range(20, 36)),
]
FLAGS = [None, None, "1", "1.0", " TRUE ", "Yes", "0", "y", "1.00", "\t1", ""]
STATUSES = [None] * 9 + [
    "BOOKED",
    "Booked",
    "booked",
    "APPROVED",
    "approved",
    "Approved",
    "REJECTED",
    "",
    "BOOKED ",
]
TIMES = [
    None,
    None,
    "2025-03-09 02:30:00",
    "2025-03-09T02:59:59",
    " 2025-03-01 23:00:00\n",
    "2025-02-30 10:00:00",
]
TIMES += [
    "2025-03-01",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:00.5",
    "1969-12-31 23:59:59",
    "awaited",
]

TXN_HEADER = ["MT_ACCT", "TXN_AMOUNT", "EMI_PROP_DECILE"]
WATERMARK = date(2025, 2, 28)
ARRIVAL_TIME = datetime(2025, 3, 9, 2, 30)


def day(offset: int) -> date:
    """Return the date ``offset`` days from the watermark."""
    return WATERMARK + timedelta(days=offset)


def make_workbook_row(
    path: str, content: bytes | None, minute: int = 0, length: int | None = None
) -> dict:
    """Build a row for a workbook table."""
    modification_time = ARRIVAL_TIME + timedelta(minutes=minute)
    return {
        "path": path,
        "modification_time": modification_time,
        "length": length or len(content or b""),
        "content": content,
    }


def make_loan_workbook(
    customer_rows: Sequence[list], funnel_rows: Sequence[list] = ()
) -> bytes:
    """Build a loan workbook from customer rows (source, ID, status, segment) and funnel rows (source, visits)."""
    header = ["Source", "Customer ID", "Booked Status", "Segment"]
    return workbook(
        {
            "Customer Level": [header, *customer_rows],
            "Funnel": [["Source", "Visits"], *funnel_rows],
        }
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every table in the dataset as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_location(str(folder), name))
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write edge-case data with few distinct keys and dates, so nulls, ties, duplicates and conflicts are common."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 8)

    def add_ingestion_metadata(rows: list[dict], offsets: list[int]) -> list[dict]:
        def make_metadata() -> dict:
            file_date = choice([None, *map(day, offsets)])
            received_at = ARRIVAL_TIME + timedelta(hours=rng.randrange(-200, 200))
            return {
                "sheet_id": rng.randrange(-1, 4),
                "file_date": file_date,
                "received_at": received_at,
            }

        return [
            make_metadata() | row | {"row_id": row_id}
            for row_id, row in enumerate(rows)
        ]

    def make_txn_row() -> dict:
        return {
            "mt_acct": choice(ACCOUNTS),
            "txn_amount": choice(AMOUNTS),
            "emi_prop_decile": choice(DECILES),
        }

    def make_snapshot_row(account: dict, file_date: date) -> dict:
        txn_count = choice(
            [None, 0, 0, -1, 1, 3]
            if file_date < day(-12) or rng.random() < 0.1
            else [None, 0]
        )
        metrics = {
            "total_spends": choice(SPENDS),
            "emi_prop_decile_count": choice([None, -3, -1, 0, 1, 2, 2, 10, 11]),
        }
        return (
            account
            | metrics
            | {"number_of_transactions": txn_count, "file_date": file_date}
        )

    def make_customer_row() -> dict:
        booking = {
            "booked_amount": choice(AMOUNTS),
            "booked_status": choice(STATUSES),
            "booking_timestamp": choice(TIMES),
        }
        key = {"source": choice(SOURCES), "customer_id": choice(CUSTOMERS)}
        return (
            key
            | {stage: choice(FLAGS) for stage in STAGES}
            | booking
            | {"remarks": choice([None, " a < b\n" * 50])}
        )

    def make_stage_row() -> dict:
        row, file_date = make_customer_row(), day(
            choice([*range(-40, 1, 3), -2, 0, 0, 2])
        )
        row["loan_id"] = "_".join(
            (row[part] or "nan").strip() for part in ("source", "customer_id")
        )
        row |= {
            stage: choice([None] * 6 + [file_date] * 3 + [day(rng.randrange(-45, 9))])
            for stage in STAGES
        }
        booking_timestamp = choice([None, ARRIVAL_TIME, datetime(2025, 1, 1)])
        return row | {
            "file_date": file_date,
            "booked_amount": choice(SPENDS),
            "booking_timestamp": booking_timestamp,
        }

    def make_funnel_row() -> dict:
        counts = {
            name: choice([None, 0, 1, 1, 2])
            for name in ("visits", "get_otp", "bookings")
        }
        return {
            "source": choice([*SOURCES, "Total"]),
            "booked_amount": choice(SPENDS),
        } | counts

    def make_funnel_stage_rows() -> list[dict]:
        rows = (make_funnel_row() for _ in range(30))
        return [
            row | {"file_date": day(choice([-4, -1, 0, 2]))}
            for row in rows
            if row["source"] is not None
        ]

    txns = [make_txn_row() for _ in range(20)]
    resent_sheets = {
        10: txns,
        11: txns,
        12: txns[:9] + [make_txn_row()],
        13: txns[:8] + [make_txn_row(), make_txn_row()],
        14: txns[:1],
    }
    accounts = add_duplicates(
        [{"account_num": choice(ACCOUNTS), "user_id": choice(USERS)} for _ in range(50)]
    )
    return write_dataset(
        folder,
        txn_rows=add_ingestion_metadata(
            add_duplicates([make_txn_row() for _ in range(600)])
            + [
                txn | {"sheet_id": sheet_id}
                for sheet_id, sheet in resent_sheets.items()
                for txn in sheet
            ],
            [-9, -1, 0, 1, 4],
        ),
        account_map=accounts,
        active_snapshot=add_duplicates(
            [
                make_snapshot_row(account, day(choice([0, 0, 2])))
                for account in accounts[8:]
            ]
        ),
        snapshot_history=add_duplicates(
            [
                make_snapshot_row(account, day(-age))
                for account in accounts
                for age in range(45)
                if age != 5 and rng.random() < 0.6
            ]
        ),
        loan_rows=add_ingestion_metadata(
            add_duplicates([make_customer_row() for _ in range(900)]),
            [-10, -3, 0, 1, 2, 3, 4, 7, 8],
        ),
        loan_stage=add_duplicates([make_stage_row() for _ in range(220)]),
        funnel_rows=add_ingestion_metadata(
            add_duplicates([make_funnel_row() for _ in range(120)]), [-1, 0, 1, 2, 5]
        ),
        funnel_stage=add_duplicates(make_funnel_stage_rows()),
        loan_control=[
            {
                "last_processed_date": text,
                "last_updated": "2025-03-01T00:00:00",
                "job": "loan_funnel",
            }
            for text in (
                "2025-01-01",
                WATERMARK.isoformat(),
                "2025-13-01",
                "2025-3-9",
                "soon",
            )
        ],
        txn_workbooks=_make_txn_workbooks(
            lambda count: [list(make_txn_row().values()) for _ in range(count)]
        ),
        loan_workbooks=_make_loan_workbooks(rng, make_customer_row),
    )


def _make_txn_workbooks(make_rows) -> list[dict]:
    def make_valid_workbook(count: int = 20) -> bytes:
        return workbook({"Sheet1": [TXN_HEADER, *make_rows(count)]})

    reordered_sheet = [
        ["note", *TXN_HEADER[::-1], "MT_ACCT"],
        *[["x", *row[::-1], "second"] for row in make_rows(40)],
    ]
    error_cell = RawCell('t="e"', "<v>#N/A</v>")
    sparse_sheet = [
        TXN_HEADER,
        [],
        [None, None, None, "beyond"],
        ["0001", 12.5, 3],
        [error_cell],
        [1, True, 2],
    ]
    return [
        make_workbook_row("in/b_31Mar.xlsx", make_valid_workbook(), minute=90),
        make_workbook_row(
            "in/a_30MAR25 (1).xlsx",
            workbook(
                {
                    "A & B": [TXN_HEADER, *make_rows(60)],
                    "2": reordered_sheet,
                    "3": sparse_sheet,
                }
            ),
            90,
        ),
        make_workbook_row("in/c_30mar_v2.xlsx", make_valid_workbook(), minute=-5000),
        make_workbook_row("in/newer_1Mar.XLSX", make_valid_workbook(), minute=99),
        make_workbook_row("in/28Feb.xlsx", make_valid_workbook()),
        make_workbook_row("in/5Mar/29Feb.xlsx", make_valid_workbook()),
        make_workbook_row("in/Mar5.xlsx", make_valid_workbook(), minute=-3000),
        make_workbook_row("in/x_7March.xlsx", make_valid_workbook()),
        make_workbook_row("in/x_0Mar.xlsx", make_valid_workbook()),
        make_workbook_row("in/x_105Mar.xlsx.xlsx", make_valid_workbook()),
        make_workbook_row("../out/_odd: [name]%20*_3Mar.xlsx", make_valid_workbook()),
        make_workbook_row("in/only_header_9Mar.xlsx", make_valid_workbook(0)),
        make_workbook_row(
            "in/at_limit_6Mar.xlsx", make_valid_workbook(), length=20971520
        ),
        make_workbook_row(
            "in/over_limit_6Mar.xlsx", make_valid_workbook(), length=20971521
        ),
        make_workbook_row("in/not_fetched_6Mar.xlsx", None, length=10),
        make_workbook_row("in/nothing_6Mar.xlsx", b""),
        make_workbook_row("in/cut_6Mar.xlsx", make_valid_workbook()[:700]),
        make_workbook_row(
            "in/torn_6Mar.xlsx",
            workbook(
                {"good": [TXN_HEADER, *make_rows(5)], "torn": "<worksheet><sheetData>"}
            ),
        ),
        make_workbook_row(
            "in/empty_sheet_6Mar.xlsx",
            workbook({"good": [TXN_HEADER, *make_rows(5)], "empty": []}),
        ),
        make_workbook_row(
            "in/renamed_6Mar.xlsx",
            workbook({"s": [["mt_acct", *TXN_HEADER[1:]], *make_rows(5)]}),
        ),
    ]


def _make_loan_workbooks(rng: random.Random, make_customer_row) -> list[dict]:
    headers = {
        name: f" {name.replace('_', ' - ').title()}"
        for name in ("source", *STAGES, "remarks")
    } | {
        "customer_id": "CUSTOMERID No",
        "booked_amount": "Booked Amount (INR)",
        "booked_status": f"Booked{NO_BREAK}Status",
        "booking_timestamp": "Booking  Time Stamp",
        "extra": "KFS Agree (CTA) \N{GREEK CAPITAL LETTER DELTA}",
    }

    def make_customer_sheet(*excluded_columns: str) -> list[list]:
        names = [
            name
            for name in rng.sample(list(headers), len(headers))
            if name not in excluded_columns
        ]
        typed_overrides = [
            {},
            {},
            {
                "get_otp": True,
                "bookings": 1,
                "booking_timestamp": ARRIVAL_TIME,
                "extra": 1.5,
            },
        ]
        rows = [make_customer_row() | rng.choice(typed_overrides) for _ in range(40)]
        return [
            [headers[name] for name in names],
            *[[row.get(name) for name in names] for row in rows],
        ]

    def make_funnel_sheet() -> list[list]:
        rows = [
            [rng.choice(SOURCES), "no header", *rng.sample(AMOUNTS, 3), "note"]
            for _ in range(8)
        ]
        return [
            ["Source", None, "Visits", "Bookings", "booked amount", "Remarks"],
            *rows,
        ]

    def make_valid_workbook() -> bytes:
        partial_sheet = make_customer_sheet("get_otp", "booked_amount", "remarks")
        return workbook(
            {
                "Notes": [],
                " CUSTOMER LEVEL": make_customer_sheet(),
                "Funnel ": make_funnel_sheet(),
                "customer level": partial_sheet,
            }
        )

    file_names = [
        f"{prefix}_{day(offset)}.xlsx"
        for offset in (-1, 0, 1, 2, 3, 6)
        for prefix in rng.sample("abcXYZ", 2)
    ]
    file_names += [
        "2025-03-04/undated.xlsx",
        "x_2025-13-01_2025-03-04.xlsx",
        "x_2025-03-04.XLSX",
        ".x_12025-03-041.xlsx",
    ]
    return [
        make_workbook_row(f"in/{name}", make_valid_workbook()) for name in file_names
    ] + [
        make_workbook_row(
            "in/stray_2025-03-20.xlsx",
            workbook(
                {
                    "Customer_Level": make_customer_sheet("source"),
                    "FUNNEL": [["source"]],
                }
            ),
        ),
        make_workbook_row(
            "in/no_status_2025-03-21.xlsx",
            workbook({"Customer Level": make_customer_sheet("booked_status")}),
        ),
        make_workbook_row(
            "in/clash_2025-03-22.xlsx",
            workbook({"Funnel": [["source", "Get OTP", "get_otp"], ["app", 1, 2]]}),
        ),
        make_workbook_row(
            "in/blank_2025-03-23.xlsx",
            workbook({"Customer Level": make_customer_sheet(), "Funnel": []}),
        ),
        make_workbook_row("in/~$lock_2025-03-24.xlsx", bytes(165)),
        make_workbook_row("in/not_fetched_2025-03-25.xlsx", None, length=10),
    ]
