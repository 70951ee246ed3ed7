"""Skew-tolerant joins against tables that grow with data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join to a lookup table in a way that lets Spark split a hot key across tasks. Null keys never match.

    No join hint is used: AQE broadcasts the lookup if it is small at runtime, and otherwise splits skewed partitions.
    Skew join optimization only applies when both sides come directly from a shuffle and nothing relies on the join's
    output partitioning, which fails in the common case of a lookup just grouped by the same keys. Adding a hash of the
    keys as an extra join key restores both conditions. It also speeds up the sort, since account numbers and loan ids
    share long prefixes.
    """
    key_hash = xxhash64(*join_keys).alias("_hash")
    joined = df.select("*", key_hash).join(
        lookup.select("*", key_hash), ["_hash", *join_keys], how
    )
    output_cols = [
        *df.columns,
        *[name for name in joined.columns[1:] if name not in df.columns],
    ]
    return joined.selectExpr([f"`{name}`" for name in output_cols])


def filter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key occurs in ``batch``, using a semi-join.

    Pass a materialized batch so that Spark knows its size and can filter the table at scan time if there are few keys.
    """
    return join_lookup(table, batch.select(key).distinct(), [key], "left_semi")
