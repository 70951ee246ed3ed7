"""Tests for pruned top-k search, checked against brute-force scoring of every candidate."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lendfeed.llm.top_k import BlockIndex, quantize, top_k
from tests.llm.corpora import to_sorted_tuples
from tests.support.frames import create_df


def create_vectors_df(spark, rows):
    extra_columns = {
        name: lit("extra") for name in ("score", "rank", "shard", "group", "variant")
    }
    return create_df(spark, "vec_id long, vector array<long>", rows).withColumns(
        extra_columns
    )


def reference_top_k(queries, candidates, k, skip_own_id=True):
    hits = []
    for query_id, query in {
        (vec_id, tuple(vector))
        for vec_id, vector in queries
        if None not in (vec_id, vector)
    }:
        eligible = [
            row
            for row in candidates
            if None not in row and not (skip_own_id and row[0] == query_id)
        ]
        scores = [
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in eligible
        ]
        top_hits = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )[:k]
        hits += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_hits, start=1)
        ]
    return to_sorted_tuples(hits)


@pytest.mark.parametrize(
    "k, skip_own_id, tile",
    [(1, True, 9999), (20, False, 9999), (20, True, 25), (5000, True, 99)],
)
def test_ranking_matches_full_scan_for_ties_and_edge_cases(spark, k, skip_own_id, tile):
    rng = random.Random(k)
    rows = [(i - 50, [rng.randint(-2, 2) for _ in range(4)]) for i in range(1200)]
    edge_cases = [
        (None, [9]),
        (2000, None),
        (2001, []),
        (2002, [1] * 7),
        (2003, [0] * 4),
        rows[0],
        (rows[1][0], [5, -5]),
    ]
    queries = rows[:30] + edge_cases
    candidates = rows + edge_cases
    result_df = top_k(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, candidates),
        k,
        skip_own_id,
        4 * tile,
        tile,
    )
    assert to_sorted_tuples(result_df, "*") == reference_top_k(
        queries, candidates, k, skip_own_id
    )


def test_large_components_are_multiplied_without_precision_loss(spark):
    rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 - 1, 2]),
        (3, [2**31 - 1, 3]),
        (4, [2**62, 0]),
        (5, [-(2**63), 0]),
    ]
    assert to_sorted_tuples(
        top_k(create_vectors_df(spark, rows), create_vectors_df(spark, rows), 9), "*"
    ) == reference_top_k(rows, rows, 9)


def test_excludes_vectors_with_null_components(spark):
    vectors_df = create_vectors_df(spark, [(1, [1, 2]), (2, [9, None]), (3, [3, 4])])
    assert to_sorted_tuples(top_k(vectors_df, vectors_df, 5), "*") == [
        (1, 1, 3, 11),
        (3, 1, 1, 11),
    ]


def test_prunes_blocks_with_low_upper_bound():
    rng = np.random.default_rng(1)
    clustered = np.repeat(rng.integers(-50, 50, (40, 16)), 160, axis=0) + rng.integers(
        -2, 3, (6400, 16)
    )
    index = BlockIndex(np.arange(6400), clustered, query_magnitude=52)
    _, _, scores = index.search(clustered[::64], 10, None)
    assert (
        scores.reshape(100, 10) == -np.sort(-clustered[::64] @ clustered.T)[:, :10]
    ).all()
    assert index.blocks_scored < 0.1 * 100 * 200


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.001, 0.0157], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_df(
        spark, "embedding array<float>", [(embedding,) for embedding in embeddings]
    )
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [32, -1, 1],
        [],
        *[None] * 4,
    ]


def test_returns_no_hits_without_queries_or_eligible_candidates(spark):
    single_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k(single_df, empty_df, 3).collect()
        == top_k(empty_df, single_df, 3).collect()
        == top_k(single_df, single_df, 3).collect()
        == []
    )
