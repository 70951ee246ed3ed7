"""Tests for the as-of join of loans to customer snapshots."""

from lendfeed.analytics import bookings
from lendfeed.schemas import LOAN_STAGE, SNAPSHOT
from tests.support.datasets import day
from tests.support.frames import create_df


def create_loan_stage_df(spark, records):
    rows = [
        dict(loan_id=loan_id, customer_id=customer_id, file_date=day(offset))
        for loan_id, customer_id, offset in records
    ]
    return create_df(spark, LOAN_STAGE, rows)


def test_aggregates_only_snapshots_matched_to_loans(spark, monkeypatch):
    captured_dfs = []
    original_user_profiles = bookings.user_profiles
    monkeypatch.setattr(
        bookings,
        "user_profiles",
        lambda df, *keys: captured_dfs.append(df) or original_user_profiles(df, *keys),
    )
    history_df = create_df(
        spark,
        SNAPSHOT,
        [
            ("a", user_id, float(n), 1, 1, day(n))
            for user_id in (7, 8, 9)
            for n in range(20)
        ],
    )
    stage_df = create_loan_stage_df(
        spark, [("a", "7", 5), ("b", "7", 5), ("c", "7", 30), ("d", "8", 0)]
    )
    spend_df = bookings.spend_at_application(stage_df, history_df).select(
        "loan_id", "total_spends"
    )
    assert sorted(spend_df.collect()) == [
        ("a", 4.0),
        ("b", 4.0),
        ("c", 19.0),
        ("d", None),
    ]
    assert sorted(captured_dfs[0].select("user_id", "file_date").collect()) == [
        (7, day(4)),
        (7, day(19)),
    ]


def test_handles_nulls_duplicates_and_customer_id_formats(spark):
    account_rows = [
        ("a", 1.5, 2),
        ("a", 1.5, 2),
        ("b", -4.0, 3),
        ("b", None, None),
        (None, 2.0, -1),
        (None, float("inf"), -1),
    ]
    history_rows = [
        (account, 7, spend, 1, decile, day(1))
        for account, spend, decile in account_rows
    ]
    history_rows += [
        ("a", 7, 9.0, 1, 9, day(5)),
        ("c", None, 9.0, 1, 9, day(1)),
        ("d", 8, float("nan"), 1, None, day(3)),
    ]
    unmatched_loans = {
        "zeros": "007",
        "decimal": "7.0",
        "empty": "",
        "null": None,
        "text": "visitor",
        "no card": "6",
    }
    loan_records = [
        ("padded", " 7\t", 5),
        ("padded", " 7\t", 5),
        ("padded", None, 6),
        ("unscored", "8", 4),
    ]
    stage_df = create_loan_stage_df(
        spark,
        loan_records
        + [
            (loan_id, customer_id, 9)
            for loan_id, customer_id in unmatched_loans.items()
        ],
    )
    expected = [
        ("padded", day(5), False, day(1), 3.5, 3),
        ("unscored", day(4), False, day(3), 0.0, 0),
    ]
    expected += [
        (loan_id, day(9), False, None, None, None) for loan_id in unmatched_loans
    ]
    assert sorted(
        bookings.spend_at_application(
            stage_df, create_df(spark, SNAPSHOT, history_rows)
        ).collect()
    ) == sorted(expected)


def test_retains_loans_when_history_is_empty(spark):
    loans_df = bookings.spend_at_application(
        create_loan_stage_df(spark, [("a", "7", 1)]), create_df(spark, SNAPSHOT, [])
    )
    assert loans_df.collect() == [("a", day(1), False, None, None, None)]
