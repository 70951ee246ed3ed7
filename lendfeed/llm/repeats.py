"""Exact detection of long repeated substrings across a corpus, using a suffix array partitioned by anchor.

1. Split texts into segments and shuffle only each segment's anchor and position (see ``suffix_array``).
2. Drop segments whose anchor occurs once, as they cannot contain a repeat. Fetch the bytes of the rest and deduplicate
   them, flagging those with copies, so a passage shared by a million documents is indexed once.
3. Build and scan suffix arrays, keeping each anchor in a single task. Suffixes with the same first window share an
   anchor, so no repeat is missed. Matches come from comparing bytes, never hashes.
4. Salt skewed anchors (those with too many distinct segments, such as a common line in varying contexts) into buckets
   that are scanned independently. To find repeats across buckets, run each bucket's distinct windows through the same
   steps again, using the whole window as the anchor.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    inline,
    least,
    left,
    lit,
    lower,
    pmod,
    reverse,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lendfeed.llm.arrays import (
    chunk_slices,
    lengths_to_offsets,
    pack,
    ragged_range,
    unpack,
)
from lendfeed.llm.columns import digest, let, utf8_bytes
from lendfeed.llm.frames import (
    ScratchTables,
    checkpoint_result,
    wrap_rows,
    shuffle_partitions,
    unwrap_rows,
)
from lendfeed.llm.suffix_array import (
    covered_ranges,
    split_into_segments,
    distinct_window_ranges,
    maximal_repeats,
)
from lendfeed.operators.joins import join_lookup, filter_by_keys

MIN_BYTES = 200
SEGMENTS_PER_ANCHOR = 512
SUFFIX_BATCH_SIZE = 1 << 14
INITIAL_CONTEXT_BYTES = 64
CONTEXT_GROWTH_FACTOR = 16
MAX_CONTEXT_BYTES = 1 << 26


def add_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Add ``repeated_spans``: the sorted, zero-based, maximal UTF-8 byte ranges (``start``, ``stop``) covered by
    substrings of length ``min_bytes`` that occur more than once in the corpus.

    Occurrences may be in the same text and may overlap, but never span two texts. Null, empty and short texts have no
    spans. Duplicate rows count as repeats of each other. Ids are ignored.
    """
    with ScratchTables(documents.sparkSession) as scratch:
        matches = _RepeatFinder(
            scratch, min_bytes, segments_per_anchor, name_groups=False
        ).run(documents)
        span = struct("start", "stop")
        spans = (
            _merge_overlapping_ranges(matches, ["key"])
            .groupBy("key")
            .agg(sort_array(collect_list(span)).alias("spans"))
        )
        spans = checkpoint_result(spans)
    with_spans = join_lookup(
        wrap_rows(documents, digest(utf8_bytes("text"))), spans, ["key"]
    )
    return unwrap_rows(with_spans, {"repeated_spans": coalesce("spans", array())})


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove all occurrences of every repeat from ``text``, preserving rows and columns. Null text stays null.

    Spans are expanded to character boundaries so that the remaining text is valid UTF-8.
    """
    with_spans = add_repeated_spans(
        documents.select("text", struct("*").alias("row")), min_bytes
    )

    def remove_aligned_spans(data: Column) -> Column:
        def find_char_boundary(offset: Column, direction: int) -> Column:
            candidates = array(
                *[offset + direction * distance for distance in range(4)]
            )
            boundaries = F.filter(
                candidates,
                lambda pos: ~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
            )
            return coalesce(get(boundaries, 0), offset)

        def align_span(span: Column) -> Column:
            return struct(
                find_char_boundary(span["start"], -1).alias("start"),
                find_char_boundary(span["stop"], 1).alias("stop"),
            )

        return remove_byte_spans(data, transform("repeated_spans", align_span))

    cleaned = when(
        F.size("repeated_spans") > 0,
        let(utf8_bytes("text"), remove_aligned_spans).cast("string"),
    )
    return with_spans.select(
        col("row").withField("text", coalesce(cleaned, "text")).alias("row")
    ).select("row.*")


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove byte ranges from a binary column. ``spans`` must be sorted."""

    def concat_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["stop"])
        stops = concat(spans["start"], array(F.length(data)))
        gaps = zip_with(
            starts,
            stops,
            lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    return let(data, concat_gaps)


def repeat_groups(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: ``repeat_id``, ``length``, ``doc_id``, ``start``.

    The suffix arrays report a long repeat as overlapping pieces. Pieces with the same occurrence pattern are merged,
    then extended through any more frequent repeat they overlap. ``repeat_id`` is a digest of the repeat's bytes.

    A repeat is guaranteed to be reported if it contains a substring of ``min_bytes`` that occurs nowhere else. If it
    consists entirely of more frequent repeats that overlap by nearly that length or more, those may be reported
    instead. Edge cases are handled as in ``add_repeated_spans``, and each duplicate row gets its own occurrences.
    """
    with ScratchTables(documents.sparkSession) as scratch:
        matches = scratch.keep(
            _RepeatFinder(scratch, min_bytes, segments_per_anchor, name_groups=True)
            .run(documents)
            .distinct()
        )
        first_matches = matches.groupBy("piece").agg(
            F.min(struct("key", "start", "stop")).alias("first")
        )
        offsets = join_lookup(matches, first_matches, ["piece"]).withColumn(
            "shift", col("start") - col("first.start")
        )
        offsets = scratch.keep(offsets.select("piece", "first", "key", "shift"))

        # Pieces of the same repeat occur in the same texts at the same offsets from their first occurrence.
        layout_hash = bit_xor(xxhash64("key", "shift")).alias("layout")
        pieces = (
            offsets.groupBy("piece", "first")
            .agg(layout_hash)
            .select("piece", "first.*", "layout")
        )
        merged = _merge_overlapping_ranges(
            pieces, ["key", "layout"], F.min("piece").alias("piece")
        )
        repeats = merged.select(
            "piece", "start", (col("stop") - col("start")).alias("length")
        )
        occurrences = join_lookup(offsets.drop("first"), repeats, ["piece"], "inner")
        occurrences = scratch.keep(
            occurrences.withColumn("start", col("start") + col("shift")).drop("shift")
        )

        texts = documents.select("doc_id", utf8_bytes("text").alias("data")).withColumn(
            "key", digest("data")
        )
        matched_texts = scratch.keep(
            filter_by_keys(texts.drop("doc_id"), occurrences, "key").dropDuplicates(
                ["key"]
            )
        )
        occurrences = checkpoint_result(
            _extend_repeats(occurrences, matched_texts, scratch)
        )
    return join_lookup(texts.drop("data"), occurrences, ["key"], "inner").select(
        "repeat_id", "length", "doc_id", "start"
    )


def _extend_repeats(
    occurrences: DataFrame, texts: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Extend repeats in both directions for as long as all their occurrences match.

    Each iteration compares a larger context, but only for the few repeats that are still growing. Pieces of the same
    repeat extend to identical bytes, so they get the same ``repeat_id``.
    """
    converged = []
    context_bytes = INITIAL_CONTEXT_BYTES
    while True:
        with_context = join_lookup(
            occurrences,
            scratch.keep(_common_context_lengths(occurrences, texts, context_bytes)),
            ["piece"],
            "inner",
        )
        extension = col("before") + col("after")
        converged.append(
            with_context.filter(extension == 0).select(
                "repeat_id", "key", "start", "length"
            )
        )
        start = (col("start") - col("before")).alias("start")
        length = (col("length") + extension).alias("length")
        occurrences = scratch.keep(
            with_context.filter(extension > 0).select("piece", "key", start, length)
        )
        if occurrences.isEmpty():
            return reduce(DataFrame.union, converged).distinct()
        context_bytes = min(context_bytes * CONTEXT_GROWTH_FACTOR, MAX_CONTEXT_BYTES)


def _common_context_lengths(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Return each piece's ``repeat_id`` and the number of bytes ``before`` and ``after`` it that match across all
    occurrences, up to ``context_bytes``.

    The longest common prefix of a set of strings equals that of its minimum and maximum, so no task has to collect all
    occurrences of a piece.
    """
    data = col("data")
    start = col("start")
    length = col("length")
    lookbehind = least(start, lit(context_bytes))
    by_text = occurrences.groupBy("key").agg(
        collect_list(struct("piece", "start", "length")).alias("places")
    )
    with_text = by_text.join(texts, "key").select("data", inline("places"))
    contexts = with_text.select(
        "piece",
        lower(F.hex(digest(data.substr(start + 1, length)))).alias("repeat_id"),
        reverse(F.hex(data.substr(start - lookbehind + 1, lookbehind))).alias("before"),
        F.hex(data.substr(start + length + 1, lit(context_bytes))).alias("after"),
    )

    def count_common_prefix_bytes(bounds: Column) -> Column:
        def extend_prefix(prefix_bytes: Column, stride: Column) -> Column:
            hex_digits = 2 * (prefix_bytes + stride)
            is_match = (F.length(bounds[0]) >= hex_digits) & bounds[1].startswith(
                left(bounds[0], hex_digits)
            )
            return when(is_match, prefix_bytes + stride).otherwise(prefix_bytes)

        return aggregate(
            lit([1 << bit for bit in reversed(range(context_bytes.bit_length()))]),
            lit(0),
            extend_prefix,
        )

    sides = ("before", "after")
    bounds = contexts.groupBy("piece", "repeat_id").agg(
        *[array(F.min(side), F.max(side)).alias(side) for side in sides]
    )
    return bounds.withColumns(
        {side: count_common_prefix_bytes(col(side)) for side in sides}
    )


def _merge_overlapping_ranges(
    ranges: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent ranges per key. Each key covers a single text, which bounds the partition size."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_id = ranges.withColumn("opens", col("start") > prev_max_stop).withColumn(
        "run", count_if("opens").over(window_spec)
    )
    return with_run_id.groupBy(*keys, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), *extra_aggs
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds byte ranges (``key``, ``start``, ``stop``) covered by maximal repeats, keyed by text digest. With
    ``name_groups``, returns each occurrence separately, with the digest of its bytes as ``piece``.
    """

    steps: ScratchTables
    window: int
    segments_per_anchor: int
    name_groups: bool

    def run(self, documents: DataFrame) -> DataFrame:
        if self.window < 1:
            raise ValueError("min_bytes must be at least 1")
        texts = documents.select(
            utf8_bytes("text").alias("data"), lit(False).alias("copied")
        )
        return self._search(texts, anchor_bytes=max(1, self.window // 3))

    def _search(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        segments = self.steps.keep(
            self._candidates(texts.withColumn("key", digest("data")), anchor_bytes)
        )
        deduped = segments.groupBy("anchor", "data").agg(_has_duplicates("copied"))
        if anchor_bytes == self.window:
            return _map_to_source_ranges(self._scan(deduped), segments)

        deduped = self.steps.keep(deduped)
        num_buckets = ceil(count("*") / self.segments_per_anchor).alias("parts")
        skewed_anchors = self.steps.keep(
            deduped.groupBy("anchor").agg(num_buckets).filter(col("parts") > 1)
        )
        matches = self._scan(
            join_lookup(deduped, skewed_anchors, ["anchor"], "left_anti")
        )
        if not skewed_anchors.isEmpty():
            matches = matches.union(
                self._split(join_lookup(deduped, skewed_anchors, ["anchor"], "inner"))
            )
        return _map_to_source_ranges(matches, segments)

    def _split(self, skewed_segments: DataFrame) -> DataFrame:
        if self.name_groups:
            # Repeat groups need every occurrence, so windows cannot be deduplicated here.
            return self._search(
                self.steps.keep(skewed_segments.select("data", "copied")), self.window
            )
        salted = skewed_segments.withColumn(
            "anchor", xxhash64("anchor", pmod(xxhash64("data"), "parts"))
        )
        distinct_windows = self._by_anchor(salted).mapInArrow(
            partial(_distinct_window_batches, self.window),
            "key binary, start int, data binary",
        )
        distinct_windows = self.steps.keep(distinct_windows)
        cross_bucket_matches = self._search(
            distinct_windows.select("data", lit(False).alias("copied")), self.window
        )
        return self._scan(salted).union(
            _map_to_source_ranges(cross_bucket_matches, distinct_windows)
        )

    def _candidates(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return the segments whose anchor occurs more than once, with their bytes, once per distinct text."""
        schema = "key binary, start int, length int, anchor long, copied boolean, periodic boolean"
        segments = self.steps.keep(
            texts.mapInArrow(partial(_segment_texts, self.window, anchor_bytes), schema)
        )
        anchors = segments.select(
            "anchor", (col("copied") | col("periodic")).alias("shared")
        )
        repeated_anchors = (
            anchors.groupBy("anchor")
            .agg(_has_duplicates("shared"))
            .filter("shared")
            .select("anchor")
        )
        candidates = (
            join_lookup(segments, repeated_anchors, ["anchor"], "left_semi")
            .groupBy("key", "start", "length", "anchor")
            .agg(_has_duplicates("copied"))
            .groupBy("key")
            .agg(
                collect_list(struct("start", "length", "anchor", "copied")).alias(
                    "cuts"
                )
            )
        )

        def add_segment_bytes(data: Column) -> Column:
            return transform(
                "cuts",
                lambda seg: seg.withField(
                    "data", data.substr(seg["start"] + 1, seg["length"])
                ),
            )

        distinct_texts = texts.select("key", "data").dropDuplicates(["key"])
        return distinct_texts.join(self.steps.keep(candidates), "key").select(
            "key", inline(let(col("data"), add_segment_bytes))
        )

    def _by_anchor(self, segments: DataFrame) -> DataFrame:
        partitioned = segments.repartition(
            shuffle_partitions(self.steps.spark), "anchor"
        ).sortWithinPartitions("anchor")
        return partitioned.withColumn("key", digest("data"))

    def _scan(self, segments: DataFrame) -> DataFrame:
        scan_partition = partial(_scan, self.window, self.name_groups)
        return self._by_anchor(segments).mapInArrow(
            scan_partition, "key binary, start int, stop int, piece binary"
        )


def _map_to_source_ranges(matches: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Map ranges found in excerpts (``key``, ``start``, ``data``) back to offsets in their source texts."""
    source_offsets = excerpts.select(
        digest("data").alias("segment"), "key", col("start").alias("origin")
    )
    joined = join_lookup(
        source_offsets,
        matches.withColumnRenamed("key", "segment"),
        ["segment"],
        "inner",
    )
    return joined.select(
        "key",
        *[(col("origin") + col(name)).alias(name) for name in ("start", "stop")],
        "piece"
    )


def _has_duplicates(flag_col: str) -> Column:
    """Aggregate to true if a group has multiple rows or any row is already flagged as duplicated in ``flag_col``."""
    return ((count("*") > 1) | F.max(flag_col)).alias(flag_col)


def _segment_texts(
    window: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in batches:
        for segments in split_into_segments(
            *unpack(texts["data"]), window, anchor_bytes
        ):
            yield pa.record_batch(
                {
                    "key": texts["key"].take(segments.text),
                    "start": segments.start.astype(np.int32),
                    "length": segments.length.astype(np.int32),
                    "anchor": segments.anchor,
                    "copied": texts["copied"].take(segments.text),
                    "periodic": segments.periodic,
                }
            )


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Regroup segments into small batches without splitting an anchor. The input must be sorted by anchor."""
    pending = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        anchor_starts = np.unique(segments["anchor"].to_numpy(), return_index=True)[1]
        suffix_counts = np.add.reduceat(
            pc.binary_length(segments["data"]).to_numpy() - window + 1, anchor_starts
        )
        boundaries = [*anchor_starts.tolist(), len(segments)]
        chunks = [
            segments[boundaries[chunk.start] : boundaries[chunk.stop]]
            for chunk in chunk_slices(suffix_counts, SUFFIX_BATCH_SIZE)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _scan(
    window: int, name_groups: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_anchor(batches, window):
        data, offsets = unpack(segments["data"])
        occurrences = maximal_repeats(
            data, offsets, segments["copied"].to_numpy(zero_copy_only=False), window
        )
        if name_groups:
            group, segment, start, length = occurrences
            first_indices = np.unique(group, return_index=True)[1]
            ranges = zip(
                offsets[segment[first_indices]] + start[first_indices],
                length[first_indices],
                strict=True,
            )
            digests = [
                sha256(data[offset : offset + size]).digest()[:16]
                for offset, size in ranges
            ]
            piece = pa.array(digests, pa.binary()).take(group)
        else:
            segment, start, length = covered_ranges(occurrences)
            piece = pa.nulls(len(segment), pa.binary())
        bounds = {
            "start": start.astype(np.int32),
            "stop": (start + length).astype(np.int32),
        }
        yield pa.record_batch(
            {"key": segments["key"].take(segment), **bounds, "piece": piece}
        )


def _distinct_window_batches(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_anchor(batches, window):
        data, offsets = unpack(segments["data"])
        segment, start, length = distinct_window_ranges(data, offsets, window)
        range_idx, byte_idx = ragged_range(length)
        excerpts = pack(
            data[(offsets[segment] + start)[range_idx] + byte_idx],
            lengths_to_offsets(length),
        )
        yield pa.record_batch(
            {
                "key": segments["key"].take(segment),
                "start": start.astype(np.int32),
                "data": excerpts,
            }
        )
