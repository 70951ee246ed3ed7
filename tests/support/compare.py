"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter

import duckdb
import pyarrow as pa

from lendfeed.sources.dataset import TABLE_SCHEMAS, table_location

# Ratios may differ between engines due to floating-point rounding. All other columns, including money, must be equal.
RATIO_COLUMNS = {"chance", "equal_credit", "mean_days", "stability_index"}


def run_sql(sql: str, sf_dir: str) -> pa.Table:
    with duckdb.connect() as db:
        for name in TABLE_SCHEMAS:
            db.read_parquet(table_location(sf_dir, name)).create_view(name)
        return db.sql(sql).to_arrow_table()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows and their counts match in any order, comparing only the columns of ``actual``."""
    if not actual:
        assert (
            not expected
        ), f"no rows, but expected {len(expected)}, such as {expected[0]}"
        return
    exact_columns = [name for name in actual[0] if name not in RATIO_COLUMNS]

    def row_key(row):
        return tuple(_normalize_value(row[name]) for name in exact_columns)

    actual_counts = Counter(map(row_key, actual))
    expected_counts = Counter(map(row_key, expected))
    if actual_counts != expected_counts:
        raise AssertionError(
            f"{exact_columns}\nunexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
        )
    expected_by_key = {row_key(row): row for row in expected}
    for name in RATIO_COLUMNS & actual[0].keys():
        for row in actual:
            actual_value = row[name]
            expected_value = expected_by_key[row_key(row)][name]
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-11, abs_tol=1e-13
            ), row
