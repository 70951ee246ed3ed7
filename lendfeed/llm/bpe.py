"""Linear-time byte-level BPE that backtracks over longest token matches.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that encoding their
concatenated bytes yields the same two tokens. The encoder therefore picks the longest token compatible with the
previous one, and backtracks when there is none. A position it has backtracked from is never retried.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from lendfeed.llm.arrays import chunk_slices, lengths_to_offsets, pack, text_chunks
from lendfeed.llm.columns import null_to_empty, utf8_bytes

CACHED_ENTRIES = 1 << 19
CACHED_LENGTH = 1 << 23
ENCODED_BYTES_AT_ONCE = 1 << 18
DECODED_TOKENS_AT_ONCE = 1 << 17

# Byte-level pre-tokenization pattern, with placeholders for the letter, number and whitespace character classes.
_PIECES = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")

# Letters and numbers added after Unicode 16. The tokenizers library does not recognize them and splits them as symbols.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


class Vocabulary(NamedTuple):
    """A tokenizer's lookup tables, by token id. Bytes are stored as Latin-1 strings for Aho-Corasick matching."""

    tokens: list[str]
    ranks: list[int]
    halves: list[tuple[int, int] | None]
    merges: dict[tuple[int, int], int]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a byte-level BPE file of the tokenizers library; by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        spec = json.loads(file.read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        ids = spec["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        size = max([*ids.values(), *special_tokens.values()]) + 1
        vocabulary = cls([""] * size, [-1] * size, [None] * size, {}, special_tokens)
        unicode_to_byte = _byte_unicode_mapping()
        for token_text, token in ids.items():
            vocabulary.tokens[token] = token_text.translate(unicode_to_byte)
        for content, token in special_tokens.items():
            vocabulary.tokens[token] = content.encode().decode("latin-1")
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token, pair = ids[left + right], (ids[left], ids[right])
            if vocabulary.halves[token] or not vocabulary.compatible(*pair):
                raise ValueError(
                    f"the merges of {file} never join {left!r} and {right!r}"
                )
            (
                vocabulary.ranks[token],
                vocabulary.halves[token],
                vocabulary.merges[pair],
            ) = (rank, pair, rank)
        return vocabulary

    def compatible(self, left: int, right: int) -> bool:
        """Check that no merge across two tokens' boundary takes priority, by undoing their merges in reverse order."""
        rank_limit = len(self.tokens)
        while self.merges.get((left, right), rank_limit) >= rank_limit:
            if self.ranks[left] > self.ranks[right]:
                rank_limit = self.ranks[left]
                left = self.halves[left][1]
            elif self.halves[right]:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = self.ranks[right] + 1
                right = self.halves[right][0]
            else:
                return True
        return False


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tok = spec["pre_tokenizer"] or {}
    options = [
        spec["normalizer"],
        pre_tok.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tok.get("type") != "ByteLevel"
        or not pre_tok.get("use_regex")
        or any(options)
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefixes, suffixes or dropout is supported"
        )


def _byte_unicode_mapping() -> dict[int, int]:
    """Map the placeholder code points in vocabulary files (U+0100 onward) back to non-printable Latin-1 bytes."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return dict(enumerate(non_printable, start=0x100))


class _BoundedCache(dict):
    """Memoization cache bounded by both entry count and total key length.

    The cache is cleared when full, which is cheaper than tracking usage for LRU eviction.
    """

    def __init__(self, compute: Callable):
        self.compute = compute
        self.length = 0

    def __missing__(self, key):
        if len(self) >= CACHED_ENTRIES or self.length >= CACHED_LENGTH:
            self.clear()
            self.length = 0
        self.length += len(key)
        result = self[key] = self.compute(key)
        return result


class Encoder:
    """Per-task BPE encoder with bounded caches for encoded pieces and token pair compatibility."""

    def __init__(self, vocabulary: Vocabulary):
        self.specials = vocabulary.specials
        self.lengths = [len(token) for token in vocabulary.tokens]
        entries = enumerate(vocabulary.tokens)
        token_to_id = {
            text: token
            for token, text in entries
            if len(text) == 1 or vocabulary.halves[token]
        }
        self.shorter = [
            _longest_prefix(text, token_to_id) for text in vocabulary.tokens
        ]

        # Matching reversed tokens against reversed input yields the tokens starting at each position, longest first.
        self.automaton = ahocorasick.Automaton()
        for text, token in token_to_id.items():
            self.automaton.add_word(text[::-1], token)
        self.automaton.make_automaton()

        excluded_ranges = regex.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
        )
        classes = {
            "L": rf"[\p{{L}}--[{excluded_ranges}]]",
            "N": rf"[\p{{N}}--[{excluded_ranges}]]",
            "S": r"\s",
        }
        self.any_pieces = regex.compile(_PIECES.format(**classes), regex.V1)
        self.basic_pieces = re.compile(
            _PIECES.format(**{name: _bmp_ranges(classes[name]) for name in classes})
        )
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        self.compatible = _BoundedCache(lambda pair: vocabulary.compatible(*pair))
        self.encoded = _BoundedCache(self._backtrack)

    def encode(self, text: str) -> bytes:
        """Encode text as token ids, packed as 32-bit integers."""
        pattern = (
            self.basic_pieces
            if text.isascii() or not _BEYOND_BASIC_PLANE.search(text)
            else self.any_pieces
        )
        ids = []
        for part in self.special.split(text):
            if part in self.specials:
                ids.append(array("i", [self.specials[part]]).tobytes())
            else:
                ids.extend(map(self.encoded.__getitem__, pattern.findall(part)))
        return b"".join(ids)

    def _backtrack(self, piece: str) -> bytes:
        """Encode one pre-tokenized piece by backtracking. Positions are measured in bytes remaining."""
        reversed_piece = piece.encode()[::-1].decode("latin-1")
        longest_match = dict(reversed(list(self.automaton.iter(reversed_piece))))
        lengths = self.lengths
        prefixes = self.shorter
        compatible = self.compatible
        tokens = []
        failed_positions = set()
        position = len(reversed_piece)
        token = longest_match[position - 1]
        while True:
            remaining = position - lengths[token]
            if remaining not in failed_positions and (
                not tokens or compatible[tokens[-1], token]
            ):
                tokens.append(token)
                if not remaining:
                    return array("i", tokens).tobytes()
                position = remaining
                token = longest_match[remaining - 1]
            else:
                while prefixes[token] is None:
                    failed_positions.add(position)
                    token = tokens.pop()
                    position += lengths[token]
                token = prefixes[token]

    def close(self) -> None:
        """Free the caches eagerly: workers outlive their tasks, and the encoder is part of a reference cycle."""
        del self.encoded, self.compatible


def _bmp_ranges(char_class: str) -> str:
    """Expand a character class to BMP ranges, which ``re`` compiles to a bitmap (faster than Unicode properties)."""
    matches = regex.finditer(
        f"{char_class}+", "".join(map(chr, range(0x10000))), regex.V1
    )
    return "".join(
        rf"\u{match.start():04x}-\u{match.end() - 1:04x}" for match in matches
    )


def _longest_prefix(text: str, tokens: dict[str, int]) -> int | None:
    return next(
        (
            tokens[text[:end]]
            for end in range(len(text) - 1, 0, -1)
            if text[:end] in tokens
        ),
        None,
    )


class Decoder:
    """Vectorized decoder that gathers token bytes from a concatenated buffer using an offset table."""

    def __init__(self, vocabulary: Vocabulary):
        self.spellings = np.frombuffer(
            "".join(vocabulary.tokens).encode("latin-1"), np.uint8
        )
        self.offsets = lengths_to_offsets([*map(len, vocabulary.tokens), 0])
        self.unknown = len(vocabulary.tokens)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        tokens = id_lists.flatten().fill_null(self.unknown).to_numpy()
        tokens = np.where((tokens < 0) | (tokens > self.unknown), self.unknown, tokens)
        lengths = self.offsets[tokens + 1] - self.offsets[tokens]
        starts = lengths_to_offsets(lengths)
        data = self.spellings[
            np.repeat(self.offsets[tokens] - starts[:-1], lengths)
            + np.arange(starts[-1])
        ]
        texts = pack(
            data, starts[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _encode_in_chunks(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    with closing(Encoder(vocabulary)) as encoder:
        for texts in batches:
            for chunk in text_chunks(texts, ENCODED_BYTES_AT_ONCE):
                encoded = [
                    encoder.encode(text.decode(errors="replace"))
                    for text in texts[chunk].to_pylist()
                ]
                offsets = lengths_to_offsets([len(ids) // 4 for ids in encoded])
                yield pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(encoded), np.int32)
                )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, without truncation or a shuffle. Null or empty text yields an empty array.

    Special tokens are not added, but any that appear in the text are encoded. Invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_in_chunks(vocabulary, batches)

    return bpe_encode(utf8_bytes(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    A null array is treated as empty. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = Decoder(vocabulary)

    @arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in chunk_slices(
                id_lists.value_lengths().to_numpy(), DECODED_TOKENS_AT_ONCE
            ):
                yield decoder.decode(id_lists[chunk])

    return bpe_decode(coalesce(ids, F.array()))


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""

    @arrow_udf("ids array<int>, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for ids in _encode_in_chunks(vocabulary, batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    return bpe_round_trip(utf8_bytes(text))


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``round_trip`` flag for whether the ids decode to the original text."""
    ids = col("round_trip.ids")
    is_lossless = col("round_trip.decoded") == null_to_empty("text")
    encoded_df = documents.withColumn("round_trip", round_trip("text", vocabulary))
    return encoded_df.withColumns(
        {
            "token_ids": ids,
            "n_tokens": F.size(ids).cast("long"),
            "round_trip": is_lossless,
        }
    )
