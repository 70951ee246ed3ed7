import shutil
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from lendfeed.sources.folder import Folder
from lendfeed.sources.tables import DatedTable, KeyedTable, Table
from lendfeed.sources.warehouse import Warehouse
from tests.support.frames import create_df

SCHEMA = "id int, file_date date"
MON, TUE, WED = (date(2025, 3, day) for day in (3, 4, 5))


@pytest.fixture
def table(spark, tmp_path):
    folder = Folder.at(spark, str(tmp_path / "my table"))
    return lambda table_cls, **options: table_cls(
        spark, folder, StructType.fromDDL(SCHEMA), **options
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, list(values))


def content(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("kind", [Table, DatedTable, partial(KeyedTable, key="id")])
def test_missing_table_reads_as_empty_with_declared_schema(table, kind):
    missing_table = table(kind)
    assert not missing_table.exists()
    assert missing_table.read().dtypes == [("id", "int"), ("file_date", "date")]
    assert missing_table.read().isEmpty()


def test_append_matches_columns_by_name_and_keeps_extras_in_audit_trail(table, rows):
    log_table = table(Table)
    written_df = log_table.append(
        rows((1, MON)).select(lit("x").alias("note"), "file_date", "id")
    )
    assert (
        content(written_df)
        == content(log_table.audit_trail("note string"))
        == [(1, MON, "x")]
    )
    assert content(log_table.read()) == [(1, MON)]


def test_labelled_write_is_idempotent(table, rows):
    dated_table = table(DatedTable)
    assert dated_table.written("batch.1") is None
    dated_table.append(rows((1, MON)), "batch.1")
    assert (
        content(dated_table.append(rows((2, TUE)), "batch.1"))
        == content(dated_table.read())
        == [(1, MON)]
    )


def test_replace_dates_preserves_other_dates_and_adopted_files(
    table, rows, spark, tmp_path
):
    rows((1, MON), (2, TUE), (3, WED)).write.parquet(str(tmp_path / "old"))
    dated_table = table(DatedTable)
    dated_table.adopt(str(tmp_path / "old"))
    dated_table.append(rows((4, MON), (5, TUE)))
    before_df = dated_table.read()
    dated_table.replace_dates(rows((6, TUE), (6, TUE)), [WED])
    assert content(dated_table.read()) == [(1, MON), (4, MON), (6, TUE), (6, TUE)]
    assert before_df.count() == 5
    assert spark.read.parquet(str(tmp_path / "old")).count() == 3
    with pytest.raises(ValueError, match="already"):
        dated_table.adopt(str(tmp_path / "old"))


def test_failed_or_uncommitted_write_leaves_table_unchanged(
    table, rows, spark, tmp_path
):
    target_table = table(Table)
    target_table.replace(rows((1, MON)))
    with pytest.raises(Exception, match="made-up failure"):
        target_table.replace(
            spark.range(4).withColumn("file_date", raise_error("made-up failure"))
        )
    rows((9, WED)).write.parquet(str(tmp_path / "my table" / "write=000007-whole"))
    assert content(target_table.read()) == [(1, MON)]
    target_table.replace(target_table.read().withColumn("id", col("id") + 1))
    assert content(target_table.read()) == [(2, MON)]


def test_upsert_replaces_by_key_and_compacts_at_pending_write_limit(
    table, rows, monkeypatch
):
    monkeypatch.setattr("lendfeed.sources.tables.MAX_PENDING_WRITES", 7)
    keyed_table = table(KeyedTable, key="id")
    keyed_table.replace(rows((-1, MON), (0, MON)))
    for row_id in range(11):
        keyed_table.upsert(rows((row_id, TUE), (row_id + 1, WED)))
    assert content(keyed_table.read()) == [
        (-1, MON),
        *[(row_id, TUE) for row_id in range(11)],
        (11, WED),
    ]
    assert len(keyed_table.live_folders()) <= 8


def test_compacts_only_when_pending_upserts_reach_half_the_table_size(
    table, rows, spark, monkeypatch
):
    monkeypatch.setattr("lendfeed.sources.tables.MIN_COMPACTED_BYTES", 0)
    keyed_table = table(KeyedTable, key="id")
    large_df = spark.range(100_000).withColumn("file_date", lit(MON))
    keyed_table.replace(large_df)
    for row_id in range(10):
        keyed_table.upsert(rows((row_id, TUE)))
    keyed_table.upsert(large_df)
    assert keyed_table.live_folders()[0] == "write=000001-whole"
    keyed_table.upsert(rows((1, WED)))
    assert keyed_table.live_folders() == ["write=000013-whole", "write=000014-upsert"]


def test_read_dates_makes_bounded_storage_calls_after_many_appends(
    table, rows, tmp_path
):
    dated_table = table(DatedTable)
    dated_table.append(rows((1, MON)))
    for write_number in range(2, 1001):
        shutil.copytree(
            *[
                tmp_path / "my table" / f"write={n:06d}-append"
                for n in (1, write_number)
            ]
        )
    dated_table.append(rows((2, TUE)))
    with patch.object(
        Folder, "_locate", autospec=True, side_effect=Folder._locate
    ) as locate_spy:
        tuesday_df = dated_table.read_dates([TUE])
    assert locate_spy.call_count <= 4
    assert (content(tuesday_df), len(tuesday_df.inputFiles())) == ([(2, TUE)], 1)


def test_added_columns_allow_any_name_and_survive_compaction(table, rows):
    dated_table = table(DatedTable)
    dated_table.append(rows((1, MON)).withColumn("note", lit("of the audit trail")))
    dated_table.add_columns(
        StructType.fromDDL("id string, note double, write string, `1` int")
    )
    dated_table.append(
        rows((2, MON)).withColumns({"note": lit(0.5), "write": lit("x")})
    )
    dated_table.compact()
    assert content(dated_table.read()) == [
        (1, MON, None, None, None),
        (2, MON, 0.5, "x", None),
    ]


def test_adopted_parquet_is_cast_to_declared_types(table, spark, tmp_path):
    create_df(spark, "file_date string, id long", [(str(MON), 1)]).write.parquet(
        str(tmp_path / "old")
    )
    dated_table = table(DatedTable)
    dated_table.adopt(str(tmp_path / "old"))
    assert content(dated_table.read()) == [(1, MON)]


def test_compaction_removes_dependency_on_adopted_source(table, rows, spark):
    create_df(
        spark, "file_date string, ID long", [(str(MON), 1), (str(TUE), 2)]
    ).createOrReplaceTempView("legacy")
    dated_table = table(DatedTable)
    dated_table.adopt("legacy")
    dated_table.replace_dates(rows((3, TUE)), label="batch.1")
    dated_table.compact()
    spark.catalog.dropTempView("legacy")
    dated_table.replace_dates(rows((4, TUE)), label="batch.1")
    assert content(dated_table.read()) == [(1, MON), (3, TUE)]
    assert {name.partition("/")[0] for name in dated_table.live_folders()} == {
        "write=000002-whole"
    }


def test_read_raises_when_folder_contains_unrecognized_data(table, rows, tmp_path):
    rows((1, MON)).write.parquet(str(tmp_path / "my table"))
    with pytest.raises(ValueError, match="other data"):
        table(DatedTable).read()


def test_warehouse_supports_external_table_locations(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), final_funnel=str(tmp_path / "elsewhere")
    )
    assert warehouse.final_funnel.folder.uri.endswith("/elsewhere")
    with pytest.raises(ValueError, match="no such table: final"):
        Warehouse(spark, str(tmp_path), final=str(tmp_path))
