"""Test paragraph sketches against exact set differences."""

import random

import pytest
import xxhash
from pyspark.sql.functions import array, lit

from lendfeed.llm.paragraph_sketch import (
    NUM_SUBTABLES,
    INITIAL_WIDTH,
    compare,
    compare_fingerprints,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.frames import create_df


def split_long_line(line):
    start = 0
    while start < len(line):
        stop = start + 400
        for is_terminator in (False, True):
            while stop < len(line) and (line[stop] in ".!?。！？") == is_terminator:
                stop += 1
        yield line[start:stop]
        start = stop


def digests(text):
    paragraphs = {
        part.strip(" \t\r")
        for line in (text or "").split("\n")
        for part in split_long_line(line)
    } - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), 42), signed=True)
        for paragraph in paragraphs
    }


def make_numbered_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


@pytest.fixture
def evaluate(spark):
    def evaluate_pairs(pairs, build_expr):
        versions_df = create_df(spark, "old string, new string", pairs)
        return [
            row[0]
            for row in versions_df.select(
                build_expr(*map(paragraph_digests, versions_df.columns))
            ).collect()
        ]

    return evaluate_pairs


def test_peeling_recovers_exact_paragraph_diff(evaluate):
    rng = random.Random(1)
    pairs = [
        (old, new)
        for old in EDGE_CASE_TEXTS
        for new in EDGE_CASE_TEXTS[:4] + EDGE_CASE_TEXTS[-1:]
    ]
    pairs += [
        tuple(make_numbered_paragraphs(rng.choices(range(size), k=size)) for _ in "ab")
        for size in range(1, 150)
    ]
    for pair, diff in zip(pairs, evaluate(pairs, compare), strict=True):
        old, new = map(digests, pair)
        assert (diff.decoded, diff.removed, diff.added) == (
            True,
            sorted(old - new),
            sorted(new - old),
        )
        assert diff.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )


def test_sketch_width_scales_with_diff_size_not_text_length(evaluate):
    long_text = make_numbered_paragraphs(range(20_000))
    small_diff, large_diff = evaluate(
        [
            (long_text, make_numbered_paragraphs(range(2, 20_001))),
            (long_text, make_numbered_paragraphs(range(19_000))),
        ],
        compare,
    )
    assert (small_diff.width, len(small_diff.removed), len(small_diff.added)) == (
        INITIAL_WIDTH,
        2,
        1,
    )
    assert (large_diff.width, len(large_diff.removed), len(large_diff.added)) == (
        INITIAL_WIDTH * 64,
        1000,
        0,
    )


@pytest.mark.parametrize("sentence", ["This is sentence {}. ", "第{}文🙂です。"])
def test_edit_to_single_line_text_yields_small_diff(evaluate, sentence):
    old = "".join(map(sentence.format, range(2000)))
    new = old.replace("1000", "many")
    (diff,) = evaluate([(old, new)], compare)
    assert (diff.removed, diff.added) == (
        [*digests(old) - digests(new)],
        [*digests(new) - digests(old)],
    )
    assert diff.likeness > 0.9


def test_fingerprints_are_compact_and_ignore_order_and_blank_lines(evaluate):
    texts = [
        "a\nb",
        " b\r\n\na\na",
        "a\nc",
        None,
        "",
        make_numbered_paragraphs(range(5000)),
    ]
    fingerprints = evaluate(
        [(text, None) for text in texts], lambda old, _: fingerprint(old)
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert fingerprints[3] == fingerprints[4] == str(INITIAL_WIDTH)
    assert fingerprints[5].count(";") == NUM_SUBTABLES * INITIAL_WIDTH


def test_fingerprints_decode_small_diff_and_report_failure_on_large_diff(evaluate):
    pairs = [
        (
            make_numbered_paragraphs(range(300)),
            make_numbered_paragraphs(range(start, 300)),
        )
        for start in (3, 200)
    ]
    small_diff, large_diff = evaluate(
        pairs, lambda old, new: compare_fingerprints(fingerprint(old), fingerprint(new))
    )
    assert (small_diff.removed, small_diff.added, small_diff.likeness) == (
        sorted(digests(make_numbered_paragraphs(range(3)))),
        [],
        0.99,
    )
    assert (large_diff.decoded, large_diff.likeness) == (False, None)


def test_null_or_mismatched_width_fingerprints_are_not_decoded(evaluate):
    def get_decoded_flags(old, new):
        incompatible = fingerprint(new, 32), lit(None).cast("string")
        return array(
            *[
                compare_fingerprints(fingerprint(old), other)["decoded"]
                for other in incompatible
            ]
        )

    assert evaluate([("a", "a")], get_decoded_flags) == [[False, False]]


def test_empty_input_returns_no_rows(evaluate):
    assert evaluate([], compare) == []
