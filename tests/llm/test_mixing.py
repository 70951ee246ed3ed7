"""Test source mixing against hand-computed targets and a reference weighted fair queue."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lendfeed.llm.mixing import plan_mix
from tests.llm.corpora import documents, to_sorted_tuples, generate_edge_case_rows


def make_uniform_documents(**source_counts):
    """Generate the given number of ten-word documents for each source."""
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * 10, None if source == "null" else source)
        for doc_id, source in enumerate(sources)
    ]


def collect_totals_by_source(mix):
    totals_df = (
        mix.shares()
        .groupBy("source_size", "target")
        .agg(F.sum("taken"), F.min("copies"), F.max("copies"))
    )
    return sorted(map(tuple, totals_df.collect()))


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # B, a, c and null get weights 1, 2, 3 and 1. c is capped immediately; a is capped only after receiving some of c's excess.
    mix = plan_mix(
        documents(spark, make_uniform_documents(B=100, a=20, c=2, null=58)), [1, 2, 3]
    )
    assert collect_totals_by_source(mix) == [
        (20, 60, 60, 3, 3),
        (200, 600, 600, 3, 3),
        (580, 570, 570, 0, 1),
        (1000, 570, 570, 0, 1),
    ]


def test_named_weights_exclude_unlisted_sources_and_hold_for_every_prefix(spark):
    mix = plan_mix(
        documents(spark, make_uniform_documents(a=50, b=90, null=60)),
        {"a": 3, None: 1},
        budget_share=0.4,
    )
    assert collect_totals_by_source(mix) == [
        (500, 600, 600, 1, 2),
        (600, 200, 200, 0, 1),
        (900, 0, 0, 0, 0),
    ]
    ordered_rows = mix.rows("position").orderBy("position").collect()
    assert [row.position for row in ordered_rows] == list(range(1, 81))
    assert all(
        abs(a_count - 0.75 * n) <= 1
        for n, a_count in enumerate(
            accumulate(r.source == "a" for r in ordered_rows), 1
        )
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    mix = plan_mix(
        documents(spark, make_uniform_documents(a=3, b=4)),
        [1],
        budget_share=9,
        max_epochs=2,
        size=lit(1),
    )
    assert collect_totals_by_source(mix) == [(3, 6, 6, 2, 2), (4, 8, 8, 2, 2)]


def test_schedule_is_fair_and_deterministic_for_edge_case_rows(spark):
    rows = [
        row for row in generate_edge_case_rows(plain=150) if len(row[1] or "") < 5000
    ]
    mix = plan_mix(documents(spark, rows), [1, 2, 3])
    shares = to_sorted_tuples(mix.shares(), "doc_id", "size", "copies")
    assert [row[:2] for row in shares] == to_sorted_tuples(
        [(row[0], len((row[1] or "").encode().split())) for row in rows]
    )

    size_by_queue, schedule = Counter(), []
    for entry in (
        mix.schedule.filter("size > 0").orderBy("epoch", "key", "entry").collect()
    ):
        size_by_queue[entry.queue] += entry.size
        schedule.append(
            (
                size_by_queue[entry.queue] / entry.target,
                entry.queue,
                entry.size,
                entry.position,
            )
        )
    schedule.sort()
    running_totals = accumulate(entry[2] for entry in schedule)
    budget = sum(size for _, size, _ in shares)
    assert [entry[3] for entry in schedule] == [
        position if total <= budget else None
        for position, total in enumerate(running_totals, 1)
    ]
    expected_rows = [
        (doc_id, "extra") for doc_id, _, copies in shares for _ in range(copies)
    ]
    assert to_sorted_tuples(mix.rows(), "doc_id", "key") == to_sorted_tuples(
        expected_rows
    )

    random.Random(1).shuffle(rows)
    shuffled_mix = plan_mix(documents(spark, rows).repartition(7), [1, 2, 3])
    assert to_sorted_tuples(shuffled_mix.shares(), "doc_id", "size", "copies") == shares


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_selects_no_rows_when_input_has_no_words(spark, rows):
    mix = plan_mix(documents(spark, rows), [1, 2, 3])
    assert to_sorted_tuples(mix.shares(), "doc_id", "size", "target", "taken") == [
        (row[0], 0, 0, 0) for row in rows
    ]
    assert mix.rows().collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        plan_mix(documents(spark, []), {"a": -1})
