"""Tests for catalog result tables and the jobs that depend on them."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lendfeed.plans.daily_run import run_daily_feeds
from lendfeed.plans.erasure import erase_users
from lendfeed.plans.loan_funnel import rebuild_final_funnel
from lendfeed.schemas import ACCOUNT_MAP, LOAN_STAGE, SNAPSHOT, USERS
from lendfeed.sources.catalog import CatalogTable
from lendfeed.sources.warehouse import RESULT_TABLES
from tests.support.datasets import day, make_loan_workbook
from tests.support.frames import TempDropFolder, create_df

SCHEMA = "id int, file_date date"
LAYOUTS = {
    "created by the job": None,
    "external": "(file_date date, ID long) USING parquet PARTITIONED BY (file_date) LOCATION '{}/external'",
    "without partitions": "(file_date string, id int) USING parquet",
}


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, SCHEMA, [(row_id, day(offset)) for row_id, offset in values]
    )


@pytest.fixture
def table(spark, catalog_schema, tmp_path, request):
    name = f"{catalog_schema}.results"
    if layout := LAYOUTS[getattr(request, "param", "created by the job")]:
        spark.sql(f"CREATE TABLE {name} {layout.format(tmp_path)}")
    return CatalogTable(spark, name, StructType.fromDDL(SCHEMA), key="id")


def read_by_table_name(table):
    df = table.spark.table(table.name).selectExpr(
        "id", f"datediff(file_date, '{day(0)}')"
    )
    return sorted(map(tuple, df.collect()))


def read_values_from_files(folder, column):
    tables = [pq.ParquetFile(file).read() for file in folder.rglob("*.parquet")]
    return {
        value
        for t in tables
        for name in t.column_names
        if name.lower() == column
        for value in t[name].to_pylist()
    }


@pytest.mark.parametrize("table", LAYOUTS, indirect=True)
def test_writes_are_visible_in_catalog_and_leave_no_stale_rows_in_files(
    table, rows, tmp_path
):
    table.append(rows((1, 1), (2, 2), (3, 3)))
    table.replace_dates(rows((4, 2), (4, 2)), [day(2), day(3)])
    assert read_by_table_name(table) == [(1, 1), (4, 2), (4, 2)]
    table.upsert(rows((1, 5), (6, 2)))
    assert read_by_table_name(table) == [(1, 5), (4, 2), (4, 2), (6, 2)]
    table.replace(table.read().filter("id = 6"))
    assert (read_by_table_name(table), read_values_from_files(tmp_path, "id")) == (
        [(6, 2)],
        {6},
    )
    table.replace(rows())
    assert (read_by_table_name(table), read_values_from_files(tmp_path, "id")) == (
        [],
        set(),
    )


def test_unaffected_partitions_keep_files_and_version_tracks_external_writes(
    spark, table, rows
):
    table.append(rows((1, 1), (2, 2)))
    (first_day_file,) = [
        file for file in table.read().inputFiles() if str(day(1)) in file
    ]
    table.replace_dates(rows((3, 2)), [day(2)])
    table.upsert(rows((3, 4)))
    assert first_day_file in table.read().inputFiles()
    version = table.version()
    assert table.version() == version
    spark.sql(f"INSERT INTO {table.name} VALUES (9, DATE '{day(1)}')")
    assert table.version() != version


@pytest.mark.parametrize("table", ["without partitions"], indirect=True)
def test_next_read_recovers_interrupted_overwrite(spark, table, rows, monkeypatch):
    def truncate_and_fail(*_, **__):
        spark.sql(f"TRUNCATE TABLE {table.name}")
        raise OSError("made-up failure")

    table.append(rows((1, 1), (2, 2)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(table, "_insert", truncate_and_fail)
        table.replace_dates(rows((3, 2)), [day(2)])
    assert read_by_table_name(table) == []
    assert CatalogTable(spark, table.name, table.schema).read().count() == 2
    assert read_by_table_name(table) == [(1, 1), (3, 2)]


def test_recovered_overwrite_clears_partitions_without_new_rows(
    spark, table, rows, monkeypatch
):
    table.append(rows((1, 1), (2, 2), (3, 3)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(table, "_empty_partition", None)
        table.replace_dates(rows((4, 2)), [day(2), day(3)])
    table.read()
    assert read_by_table_name(table) == [(1, 1), (4, 2)]


def test_overwrite_runs_only_staging_shuffle_and_write_jobs(spark, table, rows):
    table.append(rows((1, 1), (2, 2)))
    sc, new_df = spark.sparkContext, rows((3, 2))
    sc.setLocalProperty("spark.jobGroup.id", table.name)
    try:
        table.replace_dates(new_df, [day(2)])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert read_by_table_name(table) == [(1, 1), (3, 2)]
    assert len(sc.statusTracker().getJobIdsForGroup(table.name)) == 3


@pytest.mark.parametrize("partitions", ["id", "file_date, id"])
def test_overwrite_rejects_unsupported_partition_columns(
    spark, table, rows, partitions
):
    spark.sql(
        f"CREATE TABLE {table.name} (note string, {SCHEMA}) USING parquet PARTITIONED BY ({partitions})"
    )
    with pytest.raises(ValueError, match="file_date alone"):
        table.replace_dates(rows((1, 1)), [day(1)])


def test_rejected_spend_workbook_does_not_block_loan_job(
    spark, named_warehouse, inbox, tmp_path_factory
):
    loan_inbox = TempDropFolder(spark, tmp_path_factory.mktemp("loans"))
    inbox.put("spend_5Mar.xlsx", b"")
    loan_inbox.put(f"{day(1)}.xlsx", make_loan_workbook([["app", 1]], [["app", 5]]))
    account_map_df = create_df(spark, ACCOUNT_MAP, [("a", 1)])
    result = run_daily_feeds(
        inbox.drop,
        loan_inbox.drop,
        account_map_df,
        named_warehouse,
        date(2025, 4, 1),
        receiver=None,
    )
    assert result == (([], {"unreadable": 1}), None, day(1))
    assert [
        spark.table(f"{named_warehouse.schema}.{name}").count()
        for name in RESULT_TABLES
    ] == [0, 0, 1, 1, 1]


def test_retry_of_failed_erasure_removes_user_from_all_files(
    spark, named_warehouse, tmp_path
):
    warehouse = named_warehouse
    users_df = create_df(spark, USERS, [(7,), (7,), (None,)])
    snapshot_rows = [
        ("shared", user, 1.0, 1, 1, day(1)) for user in (7, 8, 8, None)
    ] + [("own", 7, 1.0, 1, 1, day(2))]
    reports = [("app_007.0", " 007.0", 1), ("app_007.0", None, 2), ("app_70", "70", 2)]
    warehouse.active_snapshot.append(create_df(spark, SNAPSHOT, snapshot_rows[:4]))
    warehouse.snapshot_history.append(create_df(spark, SNAPSHOT, snapshot_rows))
    stage_rows = [
        dict(loan_id=loan, customer_id=customer, file_date=day(offset))
        for loan, customer, offset in reports
    ]
    warehouse.loan_stage.append(create_df(spark, LOAN_STAGE, stage_rows))
    rebuild_final_funnel(warehouse)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse.loan_stage, "replace_dates", None)
        erase_users(warehouse, users_df)
    erased_counts = erase_users(warehouse, users_df).filter("erased_rows > 0").collect()
    assert sorted(erased_counts) == [
        ("loan_stage", day(1), 1, 0),
        ("loan_stage", day(2), 1, 1),
    ]
    assert (
        read_values_from_files(tmp_path, "user_id"),
        read_values_from_files(tmp_path, "loan_id"),
    ) == ({8, None}, {"app_70"})
    assert (
        warehouse.snapshot_history.read().count()
        == warehouse.active_snapshot.read().count()
        == 3
    )


def test_erasure_counts_duplicates_keeps_null_users_and_skips_empty_tables(
    spark, named_warehouse
):
    history = named_warehouse.snapshot_history
    users_df = create_df(spark, USERS, [(7,), (7,), (None,)])
    user_days = [(7, 1), (7, 1), (None, 1), (8, 1), (8, 1), (7, 2), (None, 3)]
    history.append(
        create_df(
            spark,
            SNAPSHOT,
            [dict(user_id=user, file_date=day(offset)) for user, offset in user_days],
        )
    )
    counts = erase_users(named_warehouse, users_df).drop("table_name").collect()
    assert sorted(counts) == [(day(1), 2, 3), (day(2), 1, 0), (day(3), 0, 1)]
    assert sorted(history.read().groupBy("file_date").count().collect()) == [
        (day(1), 3),
        (day(3), 1),
    ]
    version = history.version()
    erase_users(named_warehouse, users_df)
    assert history.version() == version


def test_erasure_rejects_versioned_tables(spark, warehouse):
    with pytest.raises(ValueError, match="older versions"):
        erase_users(warehouse, create_df(spark, USERS, [(7,)]))
