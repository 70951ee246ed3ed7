"""SimHash near-duplicate detection, joining on the anchor points of a covering code (Afrati et al., ICDE 2012).

Anchors are the 64-bit words whose set-bit positions XOR to zero: a Hamming code with one free bit. Its covering radius
is 1, so every fingerprint is at most one bit from its nearest anchor. Each fingerprint is replicated to all anchors
within that radius plus the distance threshold, so it joins with each near neighbour on that neighbour's nearest anchor.
Fingerprints are deduplicated first, so at most 64 share a nearest anchor, regardless of data skew.

At a threshold of 2, a fingerprint is replicated to 683 anchors. To reduce shuffle volume, anchors are partitioned by
their low-order bits, called the *cell*. A fingerprint is shuffled once per cell, then expanded to that cell's anchors.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftleft,
    struct,
)

from lendfeed.llm.columns import document_key, utf8_bytes
from lendfeed.llm.frames import (
    ScratchTables,
    checkpoint_result,
    wrap_rows,
    shuffle_partitions,
    unwrap_rows,
)
from lendfeed.operators.components import connected_components
from lendfeed.operators.joins import join_lookup
from lendfeed.session import overriding

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
COVERING_RADIUS = 1
VOTE_BATCH_SIZE = 1 << 15

# Allow a join on (cell, anchor) to use inputs partitioned only by cell, avoiding another shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Duplicate shingles count each time. Words are split on ASCII whitespace, and only A-Z are lowercased. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_fingerprint(utf8_bytes(text))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked into connected components. ``component_id`` is the
    component's minimum ``doc_id``, and is null only if all of its ids are null."""
    groups = _assign_groups(documents, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the minimum id, even with duplicate rows or ids."""
    canonical_keys = (
        _assign_groups(documents, shingle_words, max_distance)
        .select("first.key")
        .distinct()
    )
    return unwrap_rows(
        wrap_rows(documents, document_key())
        .dropDuplicates(["key"])
        .join(canonical_keys, "key"),
        {},
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    spark = documents.sparkSession
    with ScratchTables(spark) as scratch:
        fingerprint = simhash("text", shingle_words).alias("fingerprint")
        doc_fingerprints = scratch.keep(
            documents.select("doc_id", document_key().alias("key"), fingerprint)
        )
        first_doc = F.min(
            struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
        ).alias("first")
        deduped = scratch.keep(doc_fingerprints.groupBy("fingerprint").agg(first_doc))
        with overriding(spark, COPARTITIONED_JOIN_CONF):
            edges = scratch.keep(find_hamming_pairs(deduped, max_distance))

        components = connected_components(edges).toDF("fingerprint", "label")
        labelled = join_lookup(deduped, components, ["fingerprint"])
        labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
        canonical_docs = labelled.groupBy("label").agg(F.min("first").alias("first"))
        groups = join_lookup(labelled.drop("first"), canonical_docs, ["label"]).drop(
            "label"
        )
        return checkpoint_result(
            join_lookup(doc_fingerprints.drop("key"), groups, ["fingerprint"])
        )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair ``a < b`` within Hamming distance ``max_distance`` once.

    Run with ``COPARTITIONED_JOIN_CONF`` to avoid shuffling the replicated rows.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(
            "max_distance must be from 0 to 3: beyond that a fingerprint has over 100,000 anchors"
        )
    spark = fingerprints.sparkSession
    num_partitions = shuffle_partitions(spark)
    cell_mask = (16 << num_partitions.bit_length()) - 1
    a = col("a")
    b = col("b")
    flips = col("flips")

    def get_cell(word: Column) -> Column:
        return word.bitwiseAND(cell_mask)

    def build_route_key(syndrome: Column, cell_flips: Column) -> Column:
        return (cell_flips * 64 + syndrome).alias("route")

    # A bit-flip mask maps a fingerprint to an anchor if their syndromes match. There are at most 679,121 masks.
    masks = _bit_flip_masks(spark, COVERING_RADIUS + max_distance)
    masks = masks.select(
        "flips", _syndrome(flips).alias("syndrome"), get_cell(flips).alias("step")
    )
    cell_lookup = masks.select("syndrome", "step").distinct()
    anchor_lookup = masks.select(build_route_key(col("syndrome"), col("step")), "flips")

    partitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    probe_side = (
        partitioned.toDF("a")
        .withColumn("syndrome", _syndrome(a))
        .join(broadcast(cell_lookup), "syndrome")
        .select("a", get_cell(a).bitwiseXOR(col("step")).alias("cell"))
        .repartition(num_partitions, "cell")
        .select(
            "a",
            "cell",
            build_route_key(_syndrome(a), get_cell(a).bitwiseXOR(col("cell"))),
        )
        .join(broadcast(anchor_lookup), "route")
        .select("a", "cell", a.bitwiseXOR(flips).alias("anchor"))
    )
    build_side = (
        partitioned.toDF("b")
        .withColumn("anchor", _nearest_codeword(b))
        .withColumn("cell", get_cell(col("anchor")))
    )
    candidate_pairs = probe_side.join(
        build_side.repartition(num_partitions, "cell").hint("shuffle_hash"),
        ["cell", "anchor"],
    )
    return candidate_pairs.filter(
        (a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance)
    ).select("a", "b")


def _bit_flip_masks(spark: SparkSession, max_bits: int) -> DataFrame:
    """Return all 64-bit masks with at most ``max_bits`` bits set."""
    bits = [1 << pos for pos in range(64)]
    masks = (
        sum(subset)
        for count in range(max_bits + 1)
        for subset in combinations(bits, count)
    )
    return spark.createDataFrame(
        pa.table({"flips": np.fromiter(masks, np.uint64).view(np.int64)})
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of a word's set-bit positions: 0 for an anchor, otherwise the bit to flip to reach one."""
    masks = [
        sum(1 << pos for pos in range(63) if pos >> bit & 1) - (1 << 63)
        for bit in range(6)
    ]
    parity_bits = [
        shiftleft(bit_count(word.bitwiseAND(mask)) % 2, bit)
        for bit, mask in enumerate(masks)
    ]
    return reduce(lambda acc, x: acc.bitwiseOR(x), parity_bits)


def _nearest_codeword(word: Column) -> Column:
    return word.bitwiseXOR(
        call_function("shiftleft", lit(1).cast("long"), _syndrome(word)).bitwiseAND(~1)
    )
