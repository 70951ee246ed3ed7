"""Per-partition routines for repeat detection: segmenting texts by anchor and scanning an enhanced suffix array.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer, the smallest hash among its
substrings of a fixed shorter length, so equal windows have equal anchors. A *segment* is a run of consecutive windows
that share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lendfeed.llm.arrays import chunk_slices, ragged_range

HASH_CHUNK_BYTES = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Segments identified by text index and byte range. ``periodic`` flags those that may contain duplicate windows."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


class Occurrences(NamedTuple):
    """Byte ranges within segments. Ranges in the same ``group`` contain identical bytes."""

    group: np.ndarray
    segment: np.ndarray
    start: np.ndarray
    length: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[Segments]:
    """Assign each window of the texts at ``offsets`` to exactly one segment of at most ``window`` windows."""
    # Hash long texts in blocks aligned to the start of the text, so that duplicate texts are segmented identically.
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    text_idx, block_idx = ragged_range(-(-window_counts // HASH_CHUNK_BYTES))
    block_starts = offsets[text_idx] + block_idx * HASH_CHUNK_BYTES
    block_ends = np.minimum(
        block_starts + HASH_CHUNK_BYTES, offsets[text_idx] + window_counts[text_idx]
    )
    hasher = _RollingHash(2 * HASH_CHUNK_BYTES + window)
    hashes_per_window = window - anchor_bytes + 1

    for chunk in chunk_slices(
        np.diff(block_starts, append=block_ends[-1:]), HASH_CHUNK_BYTES
    ):
        base_offset = block_starts[chunk.start]
        starts = block_starts[chunk] - base_offset
        ends = block_ends[chunk] - base_offset
        hashes = hasher(
            data[base_offset : base_offset + ends[-1] + window - 1], anchor_bytes
        )
        anchors = _sliding_minimum(hashes, hashes_per_window)
        same_anchor = anchors[1:] == anchors[:-1]
        boundaries = np.union1d(
            np.flatnonzero(~same_anchor) + 1, np.append(starts, ends)
        )
        run_block_idx = np.searchsorted(starts, boundaries[:-1], "right") - 1
        in_block = boundaries[:-1] < ends[run_block_idx]

        # A window can only repeat within its own run if the anchor hash reappears at the sliding window's right edge.
        periodic = np.zeros(len(in_block), bool)
        recurrences = (
            np.flatnonzero(same_anchor & (hashes[hashes_per_window:] == anchors[1:]))
            + 1
        )
        periodic[np.searchsorted(boundaries, recurrences, "right") - 1] = True

        run_idx, segment_idx = ragged_range(
            -(-np.diff(boundaries) // window) * in_block
        )
        segment_start = boundaries[run_idx] + segment_idx * window
        source_idx = text_idx[chunk][run_block_idx[run_idx]]
        length = (
            np.minimum(boundaries[run_idx + 1] - segment_start, window) + window - 1
        )
        yield Segments(
            source_idx,
            base_offset + segment_start - offsets[source_idx],
            length,
            anchors[segment_start].view(np.int64),
            periodic[run_idx],
        )


class _RollingHash:
    """Computes polynomial hashes modulo 2^64 for all substrings of a given length, using prefix sums."""

    def __init__(self, max_bytes: int):
        self.powers = np.cumprod(np.full(max_bytes + 1, _HASH_BASE, np.uint64))
        self.inverses = np.cumprod(
            np.full(max_bytes, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.inverses[: len(data)], out=prefix_sums[1:])
        return (prefix_sums[length:] - prefix_sums[:-length]) * self.powers[
            length : len(data) + 1
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, window: int
) -> Occurrences:
    """Find all occurrences of maximal repeats of at least ``window`` bytes in the segments. A repeat is maximal if
    extending it in either direction loses an occurrence (Abouelhoda, Kurtz and Ohlebusch, 2004).

    A segment flagged in ``is_duplicated`` represents multiple identical segments, so it is itself a repeat.
    """
    sizes = np.diff(offsets)
    segment, start = ragged_range(sizes - window + 1)
    num_original = len(segment)
    duplicates = np.flatnonzero(is_duplicated)
    segment = np.append(segment, duplicates)
    start = np.append(start, np.zeros_like(duplicates))

    order, lcp = _sort_suffixes(data, sizes, segment, start)
    segment, start = segment[order], start[order]
    lcp[lcp < window] = 0
    prev_byte = data[offsets[segment] + start - 1]
    left_differs = (lcp > 0) & (
        (prev_byte != np.roll(prev_byte, 1)) | (start == 0) | (np.roll(start, 1) == 0)
    )

    # An LCP interval is left-diverse if any child interval is, so skip trees whose root is not left-diverse.
    tree_id = np.cumsum(lcp == 0)
    ranks = np.flatnonzero(np.bincount(tree_id, left_differs)[tree_id])
    intervals = _left_diverse_intervals(
        lcp[ranks].tolist(), np.cumsum(left_differs[ranks]).tolist()
    )
    depth, left, right = np.array(list(intervals), np.int64).reshape(-1, 3).T

    group, pos = ragged_range(right - left)
    rank = ranks[left[group] + pos]
    group = group[order[rank] < num_original]
    rank = rank[order[rank] < num_original]
    return Occurrences(group, segment[rank], start[rank], depth[group])


def distinct_window_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ranges (segment, start, length) that together contain each distinct window exactly once."""
    sizes = np.diff(offsets)
    segment, start = ragged_range(sizes - window + 1)
    order, lcp = _sort_suffixes(data, sizes, segment, start)
    first_indices = np.sort(np.minimum.reduceat(order, np.flatnonzero(lcp < window)))
    run_starts = np.flatnonzero(
        (np.diff(first_indices, prepend=0) != 1) | (start[first_indices] == 0)
    )
    return (
        segment[first_indices[run_starts]],
        start[first_indices[run_starts]],
        np.diff(run_starts, append=len(first_indices)) + window - 1,
    )


def _sort_suffixes(
    data: np.ndarray, sizes: np.ndarray, segment: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for the given suffixes.

    Segments are short, so suffixes are compared as zero-padded, fixed-width rows. Ties caused by padding are broken
    by suffix length.
    """
    width = int(sizes.max()) + 1
    padded = np.zeros((len(sizes), width + start.max()), np.uint8)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = data
    suffixes = sliding_window_view(padded, width, axis=1)
    lengths = sizes[segment] - start

    order = np.argsort(lengths)
    rows = pa.py_buffer(suffixes[segment[order], start[order]])
    order = order[
        pc.sort_indices(
            pa.Array.from_buffers(pa.binary(width), len(order), [None, rows])
        ).to_numpy()
    ]

    rows = suffixes[segment[order], start[order]]
    lengths = lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    return order, np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )


def _left_diverse_intervals(
    lcp: list[int], change_counts: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding the depth and rank range of each interval whose suffixes are
    not all preceded by the same byte. ``change_counts`` is the cumulative count of changes in that byte by rank.
    """
    stack = [(0, 0)]
    for rank, depth in enumerate([*lcp, 0]):
        left = rank - 1
        while depth < stack[-1][0]:
            interval_depth, left = stack.pop()
            if change_counts[rank - 1] > change_counts[left]:
                yield interval_depth, left, rank
        if depth > stack[-1][0]:
            stack.append((depth, left))


def covered_ranges(
    occurrences: Occurrences,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent occurrences into byte ranges (segment, start, length)."""
    stride = (occurrences.start + occurrences.length).max(initial=0) + 1
    starts = occurrences.segment * stride + occurrences.start
    starts, ends = np.sort(starts), np.sort(starts + occurrences.length)
    is_run_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    return starts // stride, starts % stride, ends - starts
