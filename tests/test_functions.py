"""Tests for cell, header and file name parsing. The malformed inputs are synthetic."""

import math
import sys
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from lendfeed.functions import dates, numbers, text
from tests.support.datasets import NO_BREAK, WIDE_SPACE
from tests.support.frames import create_df


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
):
    cells_df = create_df(spark, f"cell {data_type}", [(cell,) for cell in cases])
    assert (
        dict(zip(cases, cells_df.select(expression).toArrow()[0].to_pylist())) == cases
    )


NON_NUMERIC_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "abc",
        "nan",
        "inf",
        "-Infinity",
        "1,200",
        "12.5d",
        "1f",
        "0x1A",
        ".",
        "e3",
        "1e",
        "--1",
        "1 2",
    ]
    + ["1e15", "-1000000000000000", "1e400", "9" * 5000, "\N{ARABIC-INDIC DIGIT THREE}"]
)


def test_parses_numbers(spark):
    cases = {
        "7.9": 7.9,
        ".5": 0.5,
        "640.": 640.0,
        "+1E3": 1000.0,
        f"\t-1{NO_BREAK}\n": -1.0,
        "1e-30": 1e-30,
    }
    assert_expression_results(spark, numbers.number("cell"), cases | NON_NUMERIC_CASES)


def test_parse_money_rounds_exact_decimal_half_away_from_zero(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "2.675": "2.68",
        "0.004999999999999999999": "0",
        "1.25e-1": "0.13",
    }
    cases |= {
        "999999999999999.995": "1e15",
        "1e-999999999": "0",
        "0e999999999": "0",
        "0" * 60 + "7": "7",
    }
    assert_expression_results(
        spark,
        numbers.parse_money("cell"),
        {cell: Decimal(value) for cell, value in cases.items()} | NON_NUMERIC_CASES,
    )


def test_parse_integer_truncates_toward_zero(spark):
    cases = {
        "7.9": 7,
        "-7.9": -7,
        "-0.5": 0,
        "6.99999999999999999999": 6,
        "1.25e1": 12,
        "3e9": 3_000_000_000,
    }
    assert_expression_results(
        spark, numbers.parse_integer("cell"), cases | NON_NUMERIC_CASES
    )


def test_to_money_converts_null_and_non_finite_values_to_zero(spark):
    cases = {
        None: 0,
        math.nan: 0,
        math.inf: 0,
        -math.inf: 0,
        -0.1: Decimal("-0.10"),
        1e20: Decimal("1e20"),
    }
    assert_expression_results(spark, numbers.to_money("cell"), cases, "double")


def test_strip_removes_every_unicode_space_and_nothing_else(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    assert_expression_results(
        spark,
        text.strip("cell"),
        {
            f"{spaces}a b{spaces}": "a b",
            spaces: "",
            zero_width_text: zero_width_text,
            None: None,
        },
    )


def test_parses_flags(spark):
    true_cases = dict.fromkeys(["1", "1.0", "TRUE ", " yes"], True)
    assert_expression_results(
        spark,
        text.is_flag_set("cell"),
        true_cases | dict.fromkeys(["0", "y", "1.00", "\t1", ""], False) | {None: None},
    )


def test_normalizes_header_names(spark):
    cases = {
        "Customer ID": "customer_id",
        "CUSTOMERID No": "customer_id",
        "customer_id_2": "customer_id_2",
        "Booked Amount (INR)": "booked_amount",
        f"Booking {WIDE_SPACE}Time\tStamp": "booking_timestamp",
        " KFS Agree (CTA) ": "kfs_agree_cta_",
        "Login - Otp Sent": "login_otp_sent",
        "Größe 2": "größe_2",
        " ": "",
        None: None,
    }
    assert_expression_results(spark, text.column_name(col("cell")), cases)


def test_parses_iso_date_from_filename(spark):
    undated = [
        "x.xlsx",
        "x_2024-13-01.xlsx",
        "x_2025-02-29_2025-03-01.xlsx",
        "2024-01-31/x.xlsx",
        "0000-01-01.xlsx",
    ]
    dated = dict.fromkeys(
        ["x_2024-01-31.xlsx", "a/12024-01-319_2025-01-01.xlsx"], date(2024, 1, 31)
    )
    assert_expression_results(
        spark, dates.iso_date_from_filename("cell"), dated | dict.fromkeys(undated)
    )


def test_parses_day_and_month_from_filename(spark):
    run_date = date(2025, 4, 1)
    undated = [
        "x_29Feb.xlsx",
        "x_Jan5.xlsx",
        "x_5January.xlsx",
        "x.xlsx",
        "2ndrun_5Jan.xlsx",
        "5Jan/x.xlsx",
        "0Jan",
    ]
    dated = dict.fromkeys(
        ["x_5Jan.xlsx", "x_05JAN.xlsx", "x_105jan25 (1).xlsx", "5J.xlsxan"],
        date(2025, 1, 5),
    )
    assert_expression_results(
        spark,
        dates.resolve_txn_file_date("cell", run_date),
        dated | dict.fromkeys(undated, run_date),
    )
    assert_expression_results(
        spark,
        dates.resolve_txn_file_date("cell", date(2024, 4, 1)),
        {"x_29Feb.xlsx": date(2024, 2, 29)},
    )


def test_cell_time_requires_exact_timestamp_format(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 5)
    invalid = [
        "2025-03-09",
        "2025-3-9 02:30:05",
        "2025-03-09 02:30:05Z",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:60",
    ]
    cases = {"2025-03-09 02:30:05": timestamp, " 2025-03-09T02:30:05\n": timestamp}
    assert_expression_results(
        spark,
        dates.cell_time("cell"),
        cases | dict.fromkeys([*invalid, "2025-02-30 01:00:00", "", None]),
    )


def test_truncate_to_hour_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 59),
        datetime(2025, 11, 2, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    cases = {ts: ts.replace(minute=0, second=0) for ts in timestamps}
    assert_expression_results(
        spark, dates.truncate_to_hour(col("cell")), cases, "timestamp_ntz"
    )
