"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from lendfeed.operators.joins import join_lookup
from lendfeed.sources.scratch import ScratchFolder, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, given edges (a, b) without self-loops.

    Each iteration partitions the edges evenly, regardless of node degree, and merges every node into the minimum-hash
    node reachable from it within any partition. This removes at least a quarter of the nodes in expectation, so even a
    long chain takes a logarithmic number of iterations on a shrinking graph. Each is materialized before the next.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        merge_history = []
        for seed in count():
            edges = scratch.keep(edges)
            num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
            labels = _choose_merges(
                edges.repartitionByRange(num_partitions, "a", "b"), seed
            )
            if num_partitions == 1:
                break
            merge_history.append(scratch.keep(labels))
            edges = _contract_edges(edges, merge_history[-1])

        # Propagate labels backwards: each node inherits its merge target's label, if that target still had edges.
        for merges in reversed(merge_history):
            joined = join_lookup(
                merges.toDF("node", "into"), labels.toDF("into", "component"), ["into"]
            )
            labels = joined.select(
                "node", coalesce("component", "into").alias("component")
            )
        return materialize(labels)


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the ``component`` it merges into in this iteration."""
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.withColumns(
        {f"{endpoint}_hash": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    local_roots = hashed.mapInPandas(
        _local_components, f"node {node_type}, hash long, root {node_type}"
    )
    return local_roots.groupBy("node").agg(
        F.min(struct("hash", "root"))["root"].alias("component")
    )


def _local_components(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the minimum-hash node reachable through a single partition's edges."""
    frames = list(frames)
    if not frames:
        return
    edges = pd.concat(frames)
    endpoints = pd.DataFrame(
        {
            "node": np.append(edges.a, edges.b),
            "hash": np.append(edges.a_hash, edges.b_hash),
        }
    )
    nodes = endpoints.drop_duplicates("node").sort_values("hash", ignore_index=True)
    a, b = np.split(pd.Index(nodes.node).get_indexer(endpoints.node), 2)

    # Vectorized union-find: link each edge's larger root to its smaller root, then apply path compression.
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield nodes.assign(
        hash=nodes.hash.to_numpy()[root], root=nodes.node.to_numpy()[root]
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel endpoints with their merge targets, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, merges.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.withColumn(endpoint, col("component")).drop("component")
    remaining = edges.where(col("a") != col("b"))
    return remaining.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
