"""Test that query plans handle skew when one key has a third of all rows and no input is small enough to broadcast."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from lendfeed.analytics.accounts import unmapped_accounts
from lendfeed.analytics.spend import top_spenders
from lendfeed.operators.gate import passing_rows, replay_gate
from lendfeed.operators.joins import join_lookup, filter_by_keys
from lendfeed.operators.merge import rows_to_insert
from lendfeed.plans.loan_gate import append_admitted_rows, read_stored_reports
from lendfeed.queries import snapshots
from lendfeed.schemas import LOAN_STAGE
from lendfeed.session import overriding
from lendfeed.sources.dataset import read_table
from lendfeed.sources.scratch import materialize
from lendfeed.streaming.profiles import merge_profiles
from tests.support.datasets import day
from tests.support.frames import create_df

ROWS = 90_000

# Thresholds scaled down to the size of the test data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
}


@pytest.fixture
def reports(spark):
    return spark.range(ROWS, numPartitions=8).select(
        col("id").alias("row_id"),
        when(col("id") % 3 == 0, "visitor")
        .otherwise(col("id").cast("string"))
        .alias("loan_id"),
        lit(day(1)).alias("file_date"),
        lit(1).alias("sheet_id"),
        when(col("id") % 3 == 1, "BOOKED").alias("booked_status"),
        lit(None).cast("timestamp_ntz").alias("booking_timestamp"),
    )


def run_and_capture_plan(df, capsys):
    count = len(df.collect())
    df.explain()
    return count, capsys.readouterr().out.partition("== Initial Plan ==\n   ")[0]


@pytest.mark.parametrize(
    ("operator", "expected_rows"),
    [
        (
            lambda new_df, existing_df: replay_gate(
                new_df, existing_df, col("sheet_id")
            ),
            ROWS,
        ),
        (
            lambda new_df, existing_df: rows_to_insert(
                new_df, existing_df, "loan_id", col("sheet_id")
            ),
            ROWS,
        ),
        (passing_rows, ROWS * 2 // 3),
    ],
)
def test_hot_key_triggers_skew_join(spark, reports, capsys, operator, expected_rows):
    with overriding(spark, LARGE_DATA_CONF):
        count, plan = run_and_capture_plan(
            operator(reports, reports.withColumn("file_date", lit(day(0)))), capsys
        )
    assert count == expected_rows
    assert "skew=true" in plan


def test_composite_join_keys_containing_null_never_match(spark):
    keys = [(1, None), (None, None), (1, 2)]
    df = create_df(spark, "a int, b int", keys)
    lookup_df = create_df(spark, "a int, b int, found int", [(*k, 9) for k in keys])
    assert set(map(tuple, join_lookup(df, lookup_df, ["a", "b"]).collect())) == {
        (1, None, None),
        (None,) * 3,
        (1, 2, 9),
    }


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_filter_by_keys_with_and_without_broadcast(spark, reports, capsys, settings):
    batch_df = create_df(
        spark, "loan_id string", [("visitor",), ("1",), ("1",), (None,)]
    )
    with overriding(spark, settings):
        count, plan = run_and_capture_plan(
            filter_by_keys(reports, batch_df, "loan_id"), capsys
        )
    assert (count, "Broadcast" in plan) == (ROWS // 3 + 1, not settings)


def test_status_gate_prunes_stage_partitions_to_batch_dates(
    spark, any_warehouse, capsys
):
    def create_stage_df(*day_offsets):
        return create_df(
            spark,
            LOAN_STAGE,
            [dict(loan_id="a", file_date=day(offset)) for offset in day_offsets],
        )

    any_warehouse.loan_stage.append(create_stage_df(1, 2, 3))
    append_admitted_rows(create_stage_df(3, 4), lit(1), any_warehouse)
    _, plan = run_and_capture_plan(
        read_stored_reports(create_stage_df(2), any_warehouse), capsys
    )
    assert re.search(rf"PartitionFilters: \[.*file_date#\d+ = {day(2)}", plan)
    assert any_warehouse.latest_loan_reports.live_folders() == [
        "write=000001-whole",
        "write=000002-append",
    ]


def test_merging_small_batch_does_not_shuffle_existing_profiles(spark, capsys):
    def create_users_df(count, *metrics):
        columns = dict.fromkeys(metrics, lit(1)) | {"file_date": lit(day(1))}
        return spark.range(count).toDF("identity").withColumns(columns)

    existing_df = materialize(
        create_users_df(ROWS, "eligible_spend", "eligible_txns", "prop_decile")
    )
    updates_df = materialize(
        create_users_df(
            3, "total_spends", "number_of_transactions", "emi_prop_decile_count"
        )
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        count, plan = run_and_capture_plan(
            merge_profiles(updates_df, existing_df), capsys
        )
    assert count == 3
    assert re.search("BroadcastHashJoin .* LeftSemi", plan)


def test_skewed_account_is_aggregated_before_account_map_join(spark, reports, capsys):
    accounts_df = reports.withColumnRenamed("loan_id", "account_num")
    transactions_df = materialize(accounts_df.withColumn("amount", lit(2)))
    account_map_df = materialize(
        accounts_df.select("account_num").replace("visitor", "0visitor")
    )
    # Simulate an account map that looks broadcastable by file size but is too large at runtime.
    with overriding(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        unmapped_df = unmapped_accounts(transactions_df, account_map_df)
        _, plan = run_and_capture_plan(unmapped_df, capsys)
    assert list(map(tuple, unmapped_df.collect())) == [
        ("visitor", ROWS // 3, ROWS // 3 * 2, day(1), day(1), "0visitor")
    ]
    assert plan.rindex("Join") < plan.index("partial_sum")


def test_top_spenders_applies_window_group_limit_before_shuffle(
    spark, data_sets, capsys
):
    _, plan = run_and_capture_plan(
        top_spenders(read_table(spark, data_sets["sample"], "snapshot_history")), capsys
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_rollup_uses_one_shuffle_with_partial_aggregation_and_no_python_udfs(
    spark, data_sets, capsys
):
    _, plan = run_and_capture_plan(
        snapshots.account_rollup(spark, data_sets["sample"]), capsys
    )
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "Python" not in plan
    assert "received_at" not in plan
