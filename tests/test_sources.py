"""Test drop folders, scratch storage and the control record."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline, spark_partition_id

from lendfeed.operators.workbooks import sheet_routes, txn_cells, txn_rules
from lendfeed.plans.intake import ingest_files
from lendfeed.schemas import LOAN_CONTROL
from lendfeed.sources.control import CorruptControlRecord
from lendfeed.sources.drop_folder import DropFolder
from lendfeed.sources.folder import Folder
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.warehouse import Warehouse
from tests.support.compare import collect_rows
from tests.support.datasets import TXN_HEADER
from tests.support.frames import create_df
from tests.support.xlsx import workbook


def test_listing_has_relative_paths_and_utc_timestamps(inbox):
    inbox.put("a b+c%20 [1].xlsx", b"12345")
    expected = {
        "path": "a b+c%20 [1].xlsx",
        "modification_time": datetime(2025, 2, 19, 21, 20, 1),
        "length": 5,
    }
    assert collect_rows(inbox.drop.files()) == [
        expected | {"stored_as": expected["path"], "stored_bytes": 5}
    ]


def test_listing_includes_empty_and_hidden_files_and_recurses_only_when_enabled(
    spark, inbox
):
    (inbox.location / "hold").mkdir()
    for name in ("empty.xlsx", "_under.xlsx", ".dot.xlsx", "hold/parked.xlsx"):
        inbox.put(name, b"")
    assert sorted(row.path for row in inbox.drop.files().collect()) == [
        ".dot.xlsx",
        "_under.xlsx",
        "empty.xlsx",
    ]
    recursive_folder = DropFolder(
        spark, str(inbox.location), str(inbox.processed_location), recursive=True
    )
    assert {
        row.path
        for row in recursive_folder.files().subtract(inbox.drop.files()).collect()
    } == {"hold/parked.xlsx"}


def test_missing_drop_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no drop folder"):
        DropFolder(spark, str(tmp_path / "mistyped"), str(tmp_path / "done")).files()


def test_large_workbook_is_split_across_tasks(inbox):
    rng = random.Random(1)
    inbox.put(
        "big.xlsx",
        workbook(
            {
                "s": [
                    ["n", "noise"],
                    *[[n, rng.getrandbits(99)] for n in range(2, 30_001)],
                ]
            }
        ),
    )
    blocks_df = inbox.drop.read_blocks(inbox.drop.files()).withColumn(
        "task", spark_partition_id()
    )
    rows = (
        blocks_df.select("task", inline("rows"))
        .select("task", "row_no", col("cells")[0].alias("n"))
        .collect()
    )
    assert sorted((row.row_no, row.n) for row in rows) == [
        (n, str(n)) for n in range(2, 30_001)
    ]
    assert len({row.task for row in rows}) >= min(
        3, inbox.drop.spark.sparkContext.defaultParallelism
    )


def test_mixed_size_workbooks_are_balanced_across_partitions(inbox):
    rng = random.Random(1)
    parallelism = inbox.drop.spark.sparkContext.defaultParallelism
    large, small = (
        workbook({"s": [["noise"], *[[rng.getrandbits(99)] for _ in range(n)]]})
        for n in (2000, 100)
    )
    for i, content in enumerate([large] * parallelism + [small] * 20 * parallelism):
        inbox.put(f"{i}.xlsx", content)
    blocks_df = inbox.drop.read_blocks(inbox.drop.files())
    rows_per_partition = dict(
        blocks_df.groupBy(spark_partition_id()).agg(F.sum(array_size("rows"))).collect()
    )
    assert sum(rows_per_partition.values()) == 4000 * parallelism
    assert max(rows_per_partition.values()) <= 4000 + 2500


@pytest.mark.parametrize("max_broadcast_paths", [0, 10])
def test_file_with_truncated_last_sheet_yields_no_rows(
    spark, inbox, warehouse, monkeypatch, max_broadcast_paths
):
    monkeypatch.setattr(
        "lendfeed.plans.intake.MAX_BROADCAST_PATHS", max_broadcast_paths
    )
    inbox.put("sound_1Mar.xlsx", workbook({"a": [TXN_HEADER, ["1", 1, 1]]}))
    # Synthetic corrupt sheet with truncated XML.
    inbox.put(
        "torn_2Mar.xlsx",
        workbook({"a": [TXN_HEADER, ["2", 2, 2]], "b": "<worksheet><sheetData>"}),
    )
    rules = txn_rules(date(2025, 4, 1))
    result = ingest_files(
        inbox.drop,
        inbox.drop.files(),
        rules,
        warehouse.txn_files.checked,
        ScratchFolder(spark),
    )
    assert (result.dates, result.data_rows, result.refusals) == (
        [date(2025, 3, 1)],
        1,
        {"unreadable": 1},
    )
    assert [row.mt_acct for row in txn_cells(result.blocks).collect()] == ["1"]


def test_archive_never_overwrites_and_is_idempotent(spark, inbox):
    files_df = create_df(spark, "stored_as string", [("a.xlsx",)])
    for content in (b"first", b"second"):
        inbox.put("a.xlsx", content)
        inbox.drop.archive(files_df)
    inbox.drop.archive(files_df)
    assert inbox.waiting() == []
    assert sorted(file.read_bytes() for file in inbox.processed_location.iterdir()) == [
        b"first",
        b"second",
    ]


def test_processed_folder_must_be_outside_drop_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        DropFolder(spark, str(tmp_path), str(tmp_path / "done"))


def test_scratch_folder_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    other_scratch_df = ScratchFolder(spark).keep(spark.range(3))
    with ScratchFolder(spark) as scratch:
        assert scratch.folder.uri.startswith(Folder.at(spark, checkpoint_dir).uri + "/")
        assert scratch.keep(spark.range(5)).count() == 5
    assert not scratch.folder.has("")
    assert other_scratch_df.count() == 3


def test_watermark_is_none_until_written(warehouse):
    control = warehouse.loan_control
    assert control.watermark() is None
    control.write(date(2025, 3, 1), "a job")
    control.write(date(2025, 3, 2), "a job")
    assert control.watermark() == date(2025, 3, 2)
    assert control.read().count() == 2


def test_reads_control_record_written_by_external_spark_job(spark, tmp_path):
    create_df(
        spark, LOAN_CONTROL, [("2025-03-01", "2025-03-02T06:00:00", "a job")]
    ).write.json(str(tmp_path / "old.json"))
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), loan_control=str(tmp_path / "old.json")
    )
    assert warehouse.loan_control.watermark() == date(2025, 3, 1)


# Synthetic corrupt records.
@pytest.mark.parametrize(
    "content",
    [
        b'{"job": "a job"}',
        b'{"last_processed_date": "2025-',
        b'{"last_processed_date": "2025-0#-28"}',
        b"no JSON",
        b"",
    ],
)
def test_corrupt_control_record_raises(warehouse, content):
    warehouse.loan_control.folder.write("record.json", content)
    with pytest.raises(CorruptControlRecord):
        warehouse.loan_control.watermark()


def test_chart_sheet_is_ignored_without_rejecting_workbook(spark, inbox, warehouse):
    inbox.put(
        "a_1Mar.xlsx",
        workbook({"rows": [TXN_HEADER, ["1", 1, 1]], "trend": "<chartsheet/>"}),
    )
    rules = txn_rules(date(2025, 4, 1))
    result = ingest_files(
        inbox.drop,
        inbox.drop.files(),
        rules,
        warehouse.txn_files.checked,
        ScratchFolder(spark),
    )
    sheets = sorted(
        sheet_routes(result.blocks).select("sheet_name", "route", "data_rows").collect()
    )
    assert sheets == [("rows", "transactions", 1), ("trend", "ignored", 0)]
