"""Score a corpus with an unpruned n-gram language model built from all of its training documents.

The model grows with the corpus, so it is never held on one machine. The corpus is split into blocks of about a million
tokens. Each block sends its distinct n-grams and local counts to shards, which sum them and return the global counts.
The block then builds only the automaton states and arcs reachable from its own documents and scores its tokens.

A frequent n-gram is therefore shuffled once per block. To keep its shard from receiving a request from every block,
counts use a tree aggregation with bounded fan-in: blocks are assigned to regions with their own shards, and each
regional shard (a pool) merges its requests and queries the next level as a block would. N-grams are identified by
64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from lendfeed.llm.arrays import (
    lengths_to_offsets,
    pack,
    pack_counts,
    split_words,
    text_chunks,
    unpack,
    unpack_counts,
)
from lendfeed.llm.backoff_automaton import END, Automaton, NGrams
from lendfeed.llm.columns import utf8_bytes
from lendfeed.llm.frames import ScratchTables, checkpoint_result

BLOCK_BYTES = 5 << 20
SHARD_KEYS = 1 << 19
FAN_IN = 1 << 13
ROW_GROUP_BYTES = 8 << 20

_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>, vocabulary binary, tokens binary"
_REQUEST_SCHEMA = (
    "shard long, block long, keys binary, counts binary, large_counts binary"
)
_RESPONSE_SCHEMA = (
    "shard long, block long, counts binary, large_counts binary, distinct_seen long"
)
_SCORES_SCHEMA = "doc_id long, in_training boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    shard_keys: int = SHARD_KEYS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Score every document with a model trained on the rows where ``training`` is true (null counts as false).

    Text is tokenized on ASCII whitespace, A to Z are lowercased, and an end token is appended, so a null or empty text
    has one token. Duplicate rows are trained on and scored once per occurrence. With no training rows, every token maps
    to the unknown word and all scores are 0. Other columns are ignored. Returns one row per input row:

    * ``doc_id`` and ``in_training``;
    * ``n_tokens``, of which ``n_known`` occur in training, and ``train_tokens``, the size of the training data;
    * ``score``, the text's log10 probability, and ``unigram_score``, the same under an add-one smoothed unigram model.

    Each shard handles about ``shard_keys`` n-grams from about ``fan_in`` senders. Neither setting affects the scores.
    """
    if order < 1 or fan_in < 2:
        raise ValueError("order must be at least 1, and fan_in at least 2")
    texts = documents.select(
        col("doc_id").cast("long"), coalesce(training, lit(False)), utf8_bytes("text")
    )
    encoded = texts.toDF("doc_id", "training", "text").mapInArrow(
        partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA
    )

    with ScratchTables(documents.sparkSession) as scratch:
        blocks = scratch.keep(
            encoded.withColumn("block", monotonically_increasing_id()), ROW_GROUP_BYTES
        )
        doc_lengths = blocks.select(inline(arrays_zip("lengths", "training")))
        totals = doc_lengths.agg(
            F.sum("lengths"), F.sum(when(col("training"), col("lengths")))
        ).first()
        total_tokens, train_tokens = (total or 0 for total in totals)
        regions = max(1, math.ceil(blocks.count() / fan_in))
        shards = max(2, math.ceil(total_tokens / regions / shard_keys))

        # Process one n-gram order at a time so that only one order's requests are on disk.
        responses_by_order = []
        for length in range(1, order + 1):
            requests = blocks.drop("doc_ids").mapInArrow(
                partial(_build_count_requests, length, shards), _REQUEST_SCHEMA
            )
            responses = _exchange_counts(
                requests, xxhash64("block"), regions, shards, fan_in, scratch
            )
            responses_by_order.append(responses.withColumn("length", lit(length)))
        normalizer = (
            train_tokens
            + (responses_by_order[0].agg(F.sum("distinct_seen")).first()[0] or 0)
            + 1
        )

        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, responses_by_order).groupBy("block")
        )
        scores = cogrouped.applyInArrow(
            lambda block, counts: _score(block, counts, order, normalizer),
            _SCORES_SCHEMA,
        )
        return checkpoint_result(scores).withColumn(
            "train_tokens", lit(train_tokens).cast("long")
        )


def _exchange_counts(
    requests: DataFrame,
    region_key: Column,
    regions: int,
    shards: int,
    fan_in: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Resolve requests to global counts. ``region_key`` assigns each sender to a region of ``shards`` shards."""
    if regions == 1:
        return scratch.keep(
            requests.groupBy("shard").applyInArrow(_resolve_requests, _RESPONSE_SCHEMA)
        )
    parent_regions = math.ceil(regions / fan_in)
    parent_shards = math.ceil(shards * regions / parent_regions)
    pools = requests.withColumn(
        "pool", pmod(region_key, lit(regions)) * shards + col("shard")
    ).groupBy("pool")
    merged = pools.applyInArrow(
        lambda pool: _merge_requests(pool, parent_shards), _REQUEST_SCHEMA
    )
    responses = _exchange_counts(
        merged,
        expr(f"block div {shards}"),
        parent_regions,
        parent_shards,
        fan_in,
        scratch,
    )
    return scratch.keep(
        pools.cogroup(responses.groupBy("block")).applyInArrow(
            _distribute_responses, _RESPONSE_SCHEMA
        )
    )


def _encode_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one dictionary-encoded row per block: a vocabulary of word hashes, and tokens as indices into it."""
    for batch in batches:
        for chunk in text_chunks(batch["text"], block_bytes):
            rows = batch[chunk]
            words = split_words(rows["text"])
            lengths = np.bincount(words.text, minlength=len(rows)) + 1
            tokens = np.full(lengths.sum(), END, np.int32)
            tokens[np.arange(len(words.ids)) + words.text] = words.ids + 1

            # Words are never empty, so the empty string can represent the end token.
            vocabulary = [b"", *words.vocabulary.to_numpy(zero_copy_only=False)]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
            byte_planes = tokens.view(np.uint8).reshape(-1, 4).T.tobytes()
            list_columns = {
                "doc_ids": rows["doc_id"],
                "training": rows["training"],
                "lengths": pa.array(lengths),
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(rows)], values)
                    for name, values in list_columns.items()
                }
                | {
                    "vocabulary": [hashes.tobytes()],
                    "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
                }
            )


def _decode_block(
    blocks: pa.RecordBatch | pa.Table, row: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's token IDs, token hashes and document lengths."""
    lengths = blocks["lengths"][row].values.to_numpy()
    byte_planes = pa.decompress(
        blocks["tokens"][row].as_buffer(), 4 * lengths.sum(), "zstd"
    )
    tokens = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view(np.int32)
        .ravel()
    )
    return (
        tokens,
        np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64)[tokens],
        lengths,
    )


def _build_count_requests(
    length: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield requests holding each block's distinct n-grams and their counts in its training documents."""
    for blocks in batches:
        for row in range(len(blocks)):
            _, hashes, lengths = _decode_block(blocks, row)
            ngrams = NGrams.of(hashes, lengths, length)
            training_mask = np.repeat(
                blocks["training"][row].values.to_numpy(zero_copy_only=False), lengths
            )
            counts = np.bincount(
                ngrams.which[training_mask[ngrams.ends]], minlength=len(ngrams.keys)
            )
            yield pa.record_batch(
                _split_by_shard(
                    blocks["block"][row].as_py(), ngrams.keys, counts, shards
                )
            )


def _split_by_shard(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> dict:
    """Build the columns of one request per shard. Shards are hash ranges, so responses align with the sorted keys."""
    shard_ids, starts = np.unique(
        keys // np.uint64(2**64 // shards + 1), return_index=True
    )
    offsets = np.append(starts, len(counts))
    routing_columns = {
        "shard": shard_ids.astype(np.int64),
        "block": np.full(len(shard_ids), sender_id),
    }
    return (
        routing_columns | {"keys": pack(keys, offsets)} | pack_counts(counts, offsets)
    )


def _merge_requests(pool: pa.Table, shards: int) -> pa.Table:
    """Sum a pool's counts by key and reshard them as requests from a single sender."""
    keys, inverse = np.unique(unpack(pool["keys"], np.uint64)[0], return_inverse=True)
    counts = np.bincount(inverse, unpack_counts(pool)).astype(np.int64)
    return pa.table(_split_by_shard(pool["pool"][0].as_py(), keys, counts, shards))


def _distribute_responses(pool: pa.Table, answers: pa.Table) -> pa.Table:
    """Map the global counts a pool received back to each of its original requests."""
    keys, offsets = unpack(pool["keys"], np.uint64)
    totals = unpack_counts(answers.sort_by("shard"))[
        np.unique(keys, return_inverse=True)[1]
    ]
    return _build_responses(
        pool, totals, offsets, pc.sum(answers["distinct_seen"]).as_py()
    )


def _resolve_requests(requests: pa.Table) -> pa.Table:
    """Compute the global counts for each request to a top-level shard."""
    keys, offsets = unpack(requests["keys"], np.uint64)
    inverse = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(inverse, unpack_counts(requests)).astype(np.int64)
    return _build_responses(
        requests, totals[inverse], offsets, np.count_nonzero(totals)
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray, num_distinct: int
) -> pa.Table:
    """Build one response per request. Only the first holds the number of distinct n-grams seen in training."""
    distinct_seen = np.zeros(len(requests), np.int64)
    distinct_seen[0] = num_distinct
    routing_columns = {"shard": requests["shard"], "block": requests["block"]}
    return pa.table(
        routing_columns
        | pack_counts(totals, offsets)
        | {"distinct_seen": distinct_seen}
    )


def _score(block: pa.Table, answers: pa.Table, order: int, normalizer: int) -> pa.Table:
    tokens, hashes, lengths = _decode_block(block, 0)

    def build_level(length: int) -> tuple[NGrams, np.ndarray]:
        counts = answers.filter(pc.equal(answers["length"], length)).sort_by("shard")
        return NGrams.of(hashes, lengths, length), unpack_counts(counts)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])

    levels = [build_level(length) for length in range(1, order + 1)]
    unigrams, unigram_counts = levels[0]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "in_training": block["training"][0].values,
            "n_tokens": lengths,
            "n_known": sum_by_document(np.sign(unigram_counts)[unigrams.which]),
            "unigram_score": sum_by_document(
                np.log10((unigram_counts + 1) / normalizer)[unigrams.which]
            ),
            "score": sum_by_document(
                Automaton.build(tokens, levels, order, normalizer).traverse(
                    tokens, order
                )
            ),
        }
    )
