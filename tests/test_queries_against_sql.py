"""Test that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

from importlib import import_module

import pytest

from tests.support.compare import assert_same_rows, run_sql


def _generate_cases():
    for module_name in (
        "snapshots",
        "exports",
        "loans",
        "spend_reports",
        "loan_reports",
        "audits",
        "streams",
    ):
        query_module, sql_module = (
            import_module(f"lendfeed.queries.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


CASES = list(_generate_cases())


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(results, sf_dir, query, sql):
    actual = results(query)[sf_dir]
    expected = run_sql(sql, sf_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
