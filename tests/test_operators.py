"""Test the set-based operators against sequential reference implementations on batches of small random cases."""

import random
import re
from collections import defaultdict
from datetime import datetime
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from lendfeed.analytics.accounts import linked_account_groups
from lendfeed.operators import containment
from lendfeed.operators.components import connected_components
from lendfeed.operators.containment import contained_sheets
from lendfeed.operators.gate import admitted_rows, replay_gate
from lendfeed.operators.merge import rows_to_insert
from lendfeed.schemas import ACCOUNT_MAP
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import STATUSES, day
from tests.support.frames import create_df

REPORTS_SCHEMA = "row_id int, loan_id string, file_date date, sheet_id int, booked_status string, booking_timestamp timestamp_ntz"


def generate_random_reports(rng, count, day_offsets):
    timestamps = [
        None,
        None,
        datetime(1, 1, 2),
        datetime(2025, 3, 1),
        datetime(9999, 12, 31),
    ]
    return [
        dict(
            row_id=row_id,
            loan_id=str(rng.randrange(1500)),
            file_date=day(rng.choice(day_offsets)),
        )
        | dict(
            sheet_id=rng.randrange(3),
            booked_status=rng.choice(STATUSES),
            booking_timestamp=rng.choice(timestamps),
        )
        for row_id in range(count)
    ]


def test_status_gate_matches_sequential_load_and_is_idempotent(spark):
    rng = random.Random(1)
    existing_rows = generate_random_reports(rng, 1500, [-1, 0, 0, 0, 2, 4])
    new_rows = generate_random_reports(rng, 15_000, range(1, 6))
    new_df = create_df(spark, REPORTS_SCHEMA, new_rows)
    stage_df = create_df(spark, REPORTS_SCHEMA, existing_rows)
    sheet_order = col("sheet_id")
    expected = plain.apply_status_gate(existing_rows, new_rows, "sheet_id")
    assert_same_rows(collect_rows(replay_gate(new_df, stage_df, sheet_order)), expected)
    assert admitted_rows(
        new_df,
        create_df(spark, REPORTS_SCHEMA, existing_rows + plain.inserted(expected)),
        sheet_order,
    ).isEmpty()


def test_status_gate_matches_reference_for_all_short_status_sequences(spark):
    sheet_keys = [
        (day(1), 1),
        (day(1), 1),
        (day(1), 2),
        (day(2), 1),
        (day(2), 2),
        (day(3), 1),
    ]
    new_rows = [
        dict(
            row_id=row_id, loan_id=str(loan_id), file_date=file_date, sheet_id=sheet_id
        )
        | dict(booked_status=status, booking_timestamp=None)
        for loan_id, statuses in enumerate(
            product([None, "booked", "APPROVED", "REJECTED"], repeat=len(sheet_keys))
        )
        for row_id, ((file_date, sheet_id), status) in enumerate(
            zip(sheet_keys, statuses)
        )
    ]
    outcomes_df = replay_gate(
        create_df(spark, REPORTS_SCHEMA, new_rows),
        create_df(spark, REPORTS_SCHEMA, []),
        col("sheet_id"),
    )
    assert_same_rows(
        collect_rows(outcomes_df), plain.apply_status_gate([], new_rows, "sheet_id")
    )


def test_insert_only_merge_inserts_new_keys_from_first_sheet_and_is_idempotent(spark):
    schema = "source string, file_date date, sheet_id int"
    target_df = create_df(spark, schema, [("old", day(1), 0), ("new", day(0), 0)])
    source_rows = [
        ("old", day(1), 1),
        ("new", day(1), 2),
        ("new", day(1), 2),
        ("new", day(1), 3),
        ("New", day(1), 3),
    ]
    source_df = create_df(spark, schema, source_rows)
    inserts_df = rows_to_insert(source_df, target_df, "source", col("sheet_id"))
    assert sorted(map(tuple, inserts_df.collect())) == [
        ("New", day(1), 3),
        ("new", day(1), 2),
        ("new", day(1), 2),
    ]
    assert rows_to_insert(
        source_df, target_df.union(inserts_df), "source", col("sheet_id")
    ).isEmpty()


@pytest.mark.parametrize("edges_per_task", [4, 40, 10_000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, edges_per_task):
    chain = random.Random(1).sample(range(150), 150)
    star = range(200, 260)
    ring = range(300, 305)
    edges = [
        *zip(chain, chain[1:]),
        *[(230, n) for n in star if n != 230],
        *zip(ring, [*ring[1:], 300]),
        (301, 300),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, "a int, b int", edges), edges_per_task
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        list(star),
        list(ring),
    ]


def test_transitively_linked_accounts_form_one_group(spark):
    accounts = [f"{number:03d}" for number in random.Random(2).sample(range(60), 60)]
    linked_rows = [
        (account, user_id)
        for i, account in enumerate(accounts)
        for user_id in (i, i + 1)
    ]
    edge_case_rows = [
        ("alone", None),
        ("solo", 99),
        ("solo", 99),
        (None, 99),
        (None, 1),
        ("000", None),
    ]
    groups_df = linked_account_groups(
        create_df(spark, ACCOUNT_MAP, linked_rows + edge_case_rows), edges_per_task=10
    )
    expected = [(account, "000", 60, 61) for account in accounts] + [
        ("alone", "alone", 1, 0),
        ("solo", "solo", 1, 1),
    ]
    assert sorted(map(tuple, groups_df.collect())) == sorted(expected)


@pytest.mark.parametrize("min_percent", [50, 90, 100])
def test_contained_sheets_matches_brute_force_comparison(spark, min_percent):
    rng, sheets = random.Random(3), []
    for _ in range(150):
        base_lines = (
            sorted(rng.choice(sheets))
            if sheets and rng.random() < 0.7
            else rng.sample(range(1, 300), 30)
        )
        sampled_lines = rng.sample(
            base_lines, max(1, len(base_lines) - rng.choice([0, 0, 1, 10]))
        )
        sheets.append(
            {
                0,
                *sampled_lines,
                *rng.sample(range(1, 2000), rng.choice([0, 0, 1, 2, 3])),
            }
        )
    lines_df = create_df(
        spark,
        "sheet_id int, line int",
        [(n, line) for n, sheet in enumerate(sheets) for line in sheet] * 2,
    )
    expected = [
        (later, earlier, len(sheets[later]), shared_count)
        for earlier, later in combinations(range(len(sheets)), 2)
        if (shared_count := len(sheets[earlier] & sheets[later])) * 100
        >= min_percent * len(sheets[later])
    ]
    assert sorted(
        map(tuple, contained_sheets(lines_df, ["line"], min_percent).collect())
    ) == sorted(expected)


def test_candidate_pairs_exclude_sheets_sharing_only_frequent_lines(spark, monkeypatch):
    candidate_dfs = []
    original_fn = containment._candidate_pairs
    monkeypatch.setattr(
        containment,
        "_candidate_pairs",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[0],
    )
    rng = random.Random(1)
    lines = [
        (sheet_id, line)
        for sheet_id in range(2000)
        for line in rng.sample(range(2000), 30)
    ]
    assert contained_sheets(
        create_df(spark, "sheet_id int, line int", lines), ["line"], 90
    ).isEmpty()
    # About 90,000 pairs share one of the later sheet's four least frequent lines.
    assert candidate_dfs[0].count() < 900


def test_grouping_lines_uses_one_shuffle_after_partial_aggregation(spark, capsys):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "id % 10 AS sheet_id", "if(id < 500, 0, id) AS line"
    )
    grouped_df = containment._group_lines_by_sheet_set(
        containment._distinct_lines(df, ["line"])
    )
    grouped_df.explain()
    plan = capsys.readouterr().out
    (before_shuffle,) = re.findall(r"Exchange .*line_high.*\n(.*)", plan)
    assert "partial_collect_set" in before_shuffle
    assert "Join" not in plan
    assert (
        sorted(grouped_df.select("holders", "lines").collect())
        == [(1, 50)] * 10 + [(10, 1)] * 10
    )


def test_contained_sheets_handles_nulls_duplicates_and_empty_input(spark):
    schema = "sheet_id long, a string, b string"
    lines = [(None, None), ("x", None), ("", "")]
    sheets = {
        -1: lines,
        2: lines * 3,
        3: [(None, "x")],
        4: [(None, None)] * 2,
        None: [*lines, (None, "x"), ("y", "y")],
    }
    df = create_df(
        spark,
        schema,
        [
            (sheet_id, *line)
            for sheet_id, sheet_lines in sheets.items()
            for line in sheet_lines
        ],
    )
    assert sorted(contained_sheets(df, ["a", "b"], 90).collect()) == [
        (2, -1, 3, 3),
        (4, -1, 1, 1),
        (4, 2, 1, 1),
    ]
    assert contained_sheets(create_df(spark, schema, []), ["a", "b"], 90).isEmpty()
