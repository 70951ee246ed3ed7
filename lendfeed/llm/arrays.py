"""Utilities for the ragged Arrow and NumPy arrays that operators process inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding each slice's last item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes, so task memory does not depend on the session's batch size."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null binary values to a flat numeric array and the offset of each value in it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Inverse of ``unpack``. Spark transfers a binary value whole, whereas it converts arrays element by element."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode ragged counts as two binary columns: one byte per count, and int64 values for counts of 255 or more."""
    overflow_indices = np.flatnonzero(counts >= 255)
    return {
        "counts": pack(np.minimum(counts, 255).astype(np.uint8), offsets),
        "large_counts": pack(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def unpack_counts(table: pa.Table) -> np.ndarray:
    """Decode the columns produced by ``pack_counts`` into a flat array."""
    counts = unpack(table["counts"])[0].astype(np.int64)
    counts[counts == 255] = unpack(table["large_counts"], np.int64)[0]
    return counts


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in order, each stored as a vocabulary index and the index of its source text."""

    ids: np.ndarray
    text: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the ASCII letters in binary texts and split on ASCII whitespace."""
    # Repack so offsets start at 0. Arrow's lowercasing corrupts arrays with a nonzero first offset, e.g. after a cast.
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pack(*unpack(texts)).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(non_empty)
    return TokenizedTexts(
        encoded.indices.to_numpy(), text_indices.to_numpy(), encoded.dictionary
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of unsigned 64-bit hashes element-wise. The result depends on argument order."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted, non-empty array. Return an in-bounds index for each key and a mask of the keys found."""
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys


class HashIndex:
    """Linear-probing hash index over distinct integer keys, with far fewer cache misses than binary search."""

    EMPTY = -1

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = (2 * len(keys)).bit_length()
        self.slots = np.full(1 << self.bits, self.EMPTY, np.int32)
        pending = np.arange(len(keys), dtype=np.int32)
        slots = self._first_slots(keys)
        while len(pending):
            entries = self.slots[slots]
            self.slots[slots] = np.where(entries == self.EMPTY, pending, entries)
            collisions = np.flatnonzero(self.slots[slots] != pending)
            pending = pending[collisions]
            slots = slots[collisions] - 1

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's position in the indexed keys and a mask of the keys found."""
        slots = self._first_slots(keys)
        indices = self.slots[slots]
        pending = np.flatnonzero((indices != self.EMPTY) & (self.keys[indices] != keys))
        while len(pending):
            slots[pending] -= 1
            indices[pending] = entries = self.slots[slots[pending]]
            pending = pending[
                (entries != self.EMPTY) & (self.keys[entries] != keys[pending])
            ]
        return indices, indices != self.EMPTY

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to its initial slot. Probing moves downward and wraps around through negative indexing."""
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
