import re
from datetime import date
from pathlib import Path

import pytest

from lendfeed.analytics.catalog import REPORTS
from lendfeed.cli import QUERIES, main
from lendfeed.schemas import ACCOUNT_MAP
from lendfeed.sinks.receivers import HttpReceiver
from lendfeed.sources.dataset import table_location
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import TXN_HEADER, day, make_loan_workbook
from tests.support.frames import create_df
from tests.support.xlsx import workbook


@pytest.fixture
def tables(tmp_path):
    return ["--warehouse", str(tmp_path / "warehouse")]


@pytest.fixture
def folders(inbox):
    return ["--drop", str(inbox.location), "--processed", str(inbox.processed_location)]


def test_snapshot_and_export_end_to_end_with_catalog_account_map(
    spark, inbox, warehouse, tmp_path, tables, folders
):
    create_df(spark, ACCOUNT_MAP, [("007", 1)]).createOrReplaceTempView("holders")
    inbox.put("spend_5Mar.xlsx", workbook({"s": [TXN_HEADER, ["007", 2.5, 3]]}))
    options = [
        "--account-map",
        "holders",
        "--run-date",
        "2024-04-01",
        "--to-folder",
        str(tmp_path / "out"),
    ]
    assert (
        main(["snapshot-and-export", *tables, *folders, *options, "--prefix", "Card"])
        == 0
    )
    assert tuple(warehouse.active_snapshot.read().first()) == (
        "007",
        1,
        2.5,
        1,
        3,
        date(2024, 3, 5),
    )
    assert main(["snapshot-and-export", *tables, *folders, *options]) == 0
    (batch_file,) = tmp_path.glob("out/*/*.json")
    assert '"CardEligibleSpend":2.5' in batch_file.read_text()


@pytest.mark.parametrize("command", ["loan-funnel", "watch-loans"])
def test_loan_workbook_to_parquet_end_to_end(
    spark, inbox, tmp_path, tables, folders, command
):
    inbox.put(f"{day(1)}.xlsx", make_loan_workbook([["app", 1]]))
    checkpoint_args = (
        ["--checkpoint", str(tmp_path / "checkpoint")]
        if command == "watch-loans"
        else []
    )
    assert main([command, *tables, *folders, *checkpoint_args]) == 0
    assert (
        main(["show", "final_funnel", *tables, "--output", str(tmp_path / "out")]) == 0
    )
    assert [
        row.loan_id for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == ["app_1"]


def test_failed_export_returns_exit_code_1(spark, data_sets, tables, monkeypatch):
    monkeypatch.setattr(HttpReceiver, "from_environment", lambda: lambda batch: 500)
    assert (
        main(
            [
                "adopt",
                "active_snapshot",
                table_location(data_sets["awkward"], "active_snapshot"),
                *tables,
            ]
        )
        == 0
    )
    assert main(["export-profiles", *tables, "--retry-wait", "0"]) == 1


def test_adopt_rejects_schema_mismatch(spark, data_sets, tables):
    with pytest.raises(ValueError, match="total_spends"):
        main(
            [
                "adopt",
                "active_snapshot",
                table_location(data_sets["awkward"], "account_map"),
                *tables,
            ]
        )


def test_queries_run_by_name(spark, data_sets, capsys):
    assert main(["query", "snapshot_coverage", data_sets["sample"]]) == 0
    assert "users_in_excel" in capsys.readouterr().out


def test_rejected_workbook_returns_exit_code_1(
    spark, inbox, data_sets, tables, folders
):
    inbox.put("spend_5Mar.xlsx", workbook({"s": [TXN_HEADER]}))
    options = [
        "--account-map",
        table_location(data_sets["awkward"], "account_map"),
        "--max-bytes",
        "100",
    ]
    assert main(["spend-snapshot", *tables, *folders, *options]) == 1


def test_warehouse_reports_match_queries_of_same_name(
    spark, data_sets, warehouse, tables, tmp_path
):
    assert REPORTS.keys() <= QUERIES.keys()
    assert {
        name for _, *inputs in REPORTS.values() for name in inputs
    } <= warehouse.tables.keys()
    for name in ("loan_stage", "funnel_stage"):
        assert (
            main(["adopt", name, table_location(data_sets["awkward"], name), *tables])
            == 0
        )
    assert main(["compact", "loan_stage", *tables]) == 0
    assert (
        main(
            [
                "report",
                "funnel_reconciliation",
                *tables,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    expected_df = QUERIES["funnel_reconciliation"](spark, data_sets["awkward"])
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "out"))),
        collect_rows(expected_df),
    )


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented) == sorted(QUERIES)
