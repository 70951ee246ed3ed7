"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

A term is a (dimension, sign) pair. Candidates are split into blocks of consecutive ids, and each block stores its
maximum weight per term, which gives an upper bound on the score of any vector in it. A query scores blocks in
descending order of upper bound, and terminates early once the bound falls below its k-th best score.

Candidates are range-partitioned by id into shards and queries are hash-partitioned into groups, both of bounded size.
Each task searches one shard for one group, so neither side is broadcast and only k rows per query and shard are
shuffled afterwards.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from lendfeed.llm.arrays import ragged_range
from lendfeed.llm.frames import checkpoint_result

SHARD_ROWS = 1 << 16
GROUP_ROWS = 1 << 15
BLOCK_ROWS = 32
QUERY_BATCH_SIZE = 1024
MAX_BLOCKS_PER_BATCH = 64

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "variant": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)


def quantize(embedding: Column | str, scale: int = 64) -> Column:
    """Quantize each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite x."""
    all_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Return up to k highest-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with a null id, vector or
    component are dropped, and shorter vectors are zero-padded. Ties are broken by the smaller id. Duplicate queries are
    deduplicated, while duplicate candidates are ranked separately. Scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    num_groups = max(1, math.ceil(queries.count() / group_rows))
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(parallelism / num_groups), math.ceil(candidates.count() / shard_rows)
    )

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    group_id = pmod(xxhash64("vec_id", "vector"), lit(num_groups)).cast("int")
    grouped_queries = queries.withColumns(
        {"variant": xxhash64("vector"), "group": group_id}
    )
    grouped_queries = grouped_queries.withColumn(
        "shard", explode_range(num_shards)
    ).groupBy("shard", "group")

    # Checkpoint the shards: range boundaries are sampled, so they would differ if a task were recomputed.
    partitioned = candidates.repartitionByRange(
        num_shards, "vec_id", xxhash64("vector")
    )
    sharded_candidates = checkpoint_result(
        partitioned.withColumn("shard", spark_partition_id() % num_shards)
    )
    sharded_candidates = sharded_candidates.withColumn(
        "group", explode_range(num_groups)
    )
    hits = grouped_queries.cogroup(
        sharded_candidates.groupBy("shard", "group")
    ).applyInArrow(
        lambda group, shard: _search_shard(group, shard, k, exclude_self),
        "query_id long, variant long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        col("vec_id").isNotNull()
        & forall("vector", lambda component: component.isNotNull())
    )


def _search_shard(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    dim = max(
        1,
        *[
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        ],
    )
    query_matrix = _to_matrix(queries["vector"], dim)
    ids = queries["vec_id"].to_numpy()
    index = BlockIndex(
        candidates["vec_id"].to_numpy(),
        _to_matrix(candidates["vector"], dim),
        _max_abs_value(query_matrix),
    )

    hits = []
    for start in range(0, len(ids), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        idx, vec_id, score = index.search(
            query_matrix[batch], k, ids[batch] if exclude_self else None
        )
        hits.append(
            pa.table(
                [ids[batch][idx], queries["variant"][batch].take(idx), vec_id, score],
                schema=_HITS_SCHEMA,
            )
        )
    return pa.concat_tables(hits)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max()), -int(matrix.min()), 1)


class BlockIndex:
    """Block-max index over one shard's id-sorted vectors, with a forward index and term maxima per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_magnitude: int):
        # Doubles are fast and represent integers exactly up to 2^53. Beyond that, fall back to Python integers.
        self.number = (
            float
            if _max_abs_value(vectors) * query_magnitude * vectors.shape[1] < 2**53
            else object
        )
        row_idx = np.arange(-(-len(ids) // BLOCK_ROWS) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )
        self.filled = row_idx < len(ids)
        row_idx = np.minimum(row_idx, len(ids) - 1)
        self.ids, self.forward = ids[row_idx], vectors.astype(self.number)[row_idx]
        self.maxima = np.hstack([self.forward.max(axis=1), -self.forward.min(axis=1)])
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None
    ) -> np.ndarray:
        """Return each hit's query index, vector id and score. Queries run together over growing batches of blocks."""
        queries = queries.astype(self.number)
        upper_bounds = self._products(
            np.maximum(np.hstack([queries, -queries]), 0), self.maxima
        )
        block_order = np.argsort(~upper_bounds, axis=1)
        upper_bounds = np.take_along_axis(upper_bounds, block_order, axis=1)

        best = np.zeros((3, 0), np.int64)
        kth_scores = np.full(len(queries), _LOWEST)
        offset, batch_size = 0, 1
        while (
            should_score := upper_bounds[:, offset : offset + batch_size]
            >= kth_scores[:, None]
        ).any():
            query_idx, batch_pos = np.nonzero(should_score)
            query_idx, block_idx, scores = self._score(
                queries, query_idx, block_order[query_idx, offset + batch_pos]
            )
            pair_idx, row_idx = np.nonzero(
                self.filled[block_idx] & (scores >= kth_scores[query_idx, None])
            )
            hits = np.stack(
                [
                    query_idx[pair_idx],
                    self.ids[block_idx[pair_idx], row_idx],
                    scores[pair_idx, row_idx],
                ]
            )
            best = np.hstack(
                [
                    best,
                    (
                        hits
                        if exclude_ids is None
                        else hits[:, hits[1] != exclude_ids[hits[0]]]
                    ),
                ]
            )

            best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
            rank = ragged_range(np.bincount(best[0]))[1]
            kth_scores[best[0, rank == k - 1]] = best[2, rank == k - 1]
            best = best[:, rank < k]
            offset = offset + batch_size
            batch_size = min(2 * batch_size, MAX_BLOCKS_PER_BATCH)
        return best

    def _score(
        self, queries: np.ndarray, query_idx: np.ndarray, block_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score (query, block) pairs with one matrix product per block. Results are sorted by block."""
        order = np.argsort(block_idx)
        query_idx = query_idx[order]
        block_idx = block_idx[order]
        unique_blocks, starts = np.unique(block_idx, return_index=True)
        queries_by_block = zip(
            unique_blocks, np.split(query_idx, starts[1:]), strict=True
        )
        self.blocks_scored += len(block_idx)
        return (
            query_idx,
            block_idx,
            np.vstack(
                [
                    self._products(queries[q], self.forward[b])
                    for b, q in queries_by_block
                ]
            ),
        )

    def _products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        products = left @ right.T
        return (
            products if self.number is float else products.clip(_LOWEST, _HIGHEST)
        ).astype(np.int64)
