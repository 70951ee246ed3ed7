"""Tests for SimHash fingerprints and near-duplicate groups, checked against an all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from lendfeed.llm.simhash import (
    COPARTITIONED_JOIN_CONF,
    find_hamming_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lendfeed.session import overriding
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    generate_edge_case_rows,
    generate_prose,
)
from tests.support.frames import create_df


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_groups(rows):
    groups = []
    for doc_id, text, *_ in rows:
        fingerprint = reference_fingerprint(text)
        matching_groups = [
            group
            for group in groups
            if any(distance(fingerprint, other) <= 2 for _, other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [(doc_id, fingerprint)])
        ]
    return [
        (
            min((doc_id for doc_id, _ in group if doc_id is not None), default=None),
            group,
        )
        for group in groups
    ]


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows, many exact duplicates, and a chain of near-duplicates built by single-word edits."""
    rng = random.Random(1)
    words = generate_prose(rng, 600).split()
    variants = []
    for _ in range(60):
        words[rng.randrange(600)] = "changed"
        variants.append(" ".join(words))
    return [
        *generate_edge_case_rows(),
        *enumerate(variants + [generate_prose(rng, 30)] * 100, start=1000),
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        2**63,
        2**64 - 1,
        *[rng.getrandbits(64) for _ in range(20)],
        *[1 << bit for bit in range(64)],
    ]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = sorted({to_signed_int64(value) for value in fingerprints})
    with overriding(spark, COPARTITIONED_JOIN_CONF):
        actual = find_hamming_pairs(
            create_df(spark, "fingerprint long", [(value,) for value in fingerprints]),
            max_distance,
        ).collect()
    assert sorted(map(tuple, actual)) == [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


def test_replicas_are_not_shuffled(spark):
    with overriding(spark, COPARTITIONED_JOIN_CONF):
        plan = (
            find_hamming_pairs(spark.range(9).toDF("fingerprint"))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles
    assert not any("anchor" in line for line in shuffles)


def test_groups_are_connected_components_of_fingerprints(spark, rows):
    expected = [
        (*member, min_doc_id)
        for min_doc_id, group in reference_groups(rows)
        for member in group
    ]
    assert (
        max(
            len({fingerprint for _, fingerprint in group})
            for _, group in reference_groups(rows)
        )
        > 3
    )
    assert to_sorted_tuples(
        near_duplicate_groups(documents(spark, rows)), "*"
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "key") == to_sorted_tuples(
        [(min_doc_id, "extra") for min_doc_id, _ in reference_groups(rows)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
