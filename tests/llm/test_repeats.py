"""Tests for repeated substring detection, checked against brute-force substring counts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendfeed.llm.arrays import unpack
from lendfeed.llm.repeats import add_repeated_spans, remove_repeats, repeat_groups
from lendfeed.llm.suffix_array import (
    HASH_CHUNK_BYTES,
    split_into_segments,
    maximal_repeats,
)
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    generate_edge_case_rows,
    generate_prose,
)


def reference_spans(texts, window):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + window]
        for data in texts
        for pos in range(len(data) - window + 1)
    )
    for data in texts:
        spans = []
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + window,
                    )
                )
        yield spans


def assert_spans_match_reference(spark, rows, window, **options):
    result_rows = add_repeated_spans(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.repeated_spans)), row.key, row["a.b"])
        for row in result_rows
    ]
    expected = zip(rows, reference_spans([row[1] for row in rows], window), strict=True)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(row[0], spans, "extra", "extra") for row, spans in expected]
    )


def collect_groups(spark, rows):
    groups = defaultdict(list)
    for row in repeat_groups(documents(spark, rows)).collect():
        groups[row.repeat_id].append((row.doc_id, row.start, row.length))
    return sorted(map(sorted, groups.values()))


def noise(rng, length):
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))


def test_marks_only_repeats_meeting_minimum_length(spark):
    rng = random.Random(1)
    exact, short, long, split, unit = (
        noise(rng, length) for length in (200, 199, 5000, 300, 7)
    )
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        f"{long}|{long[100:900]}",
        long[2500:] + "é",
    ]
    texts += [split[:150], split[150:], split, unit * 29, unit[::-1] * 30]
    texts += ["é" * 101, "z" * 200, "y" * 201, "\x00" * 999]
    assert_spans_match_reference(
        spark, [*generate_edge_case_rows(), *enumerate(texts, start=1000)], 200
    )


@pytest.mark.parametrize("window, segments_per_anchor", [(1, 512), (9, 512), (12, 1)])
def test_dense_repeats_match_reference_with_and_without_anchor_splitting(
    spark, window, segments_per_anchor
):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab\x00", [5, 3, 1], k=rng.randrange(80))))
        for doc_id in range(60)
    ]
    assert_spans_match_reference(
        spark, rows, window, segments_per_anchor=segments_per_anchor
    )


def test_high_frequency_passage_is_fully_marked(spark):
    rng = random.Random(1)
    passage, line = noise(rng, 400), noise(rng, 150)
    rows = [
        (doc_id, noise(rng, 99) + rng.choice([passage, line]) + noise(rng, 99))
        for doc_id in range(300)
    ]
    assert_spans_match_reference(spark, rows + rows[:3], 200, segments_per_anchor=16)


def test_each_window_is_in_one_segment_and_equal_windows_share_anchor():
    rng = random.Random(1)
    long_text = noise(rng, 140_000).encode()
    texts = [
        b"short",
        long_text,
        *[b"x" * 29] * 5000,
        long_text[60_000:70_000],
        b"",
        b"ab" * 70_000,
    ]
    anchors, window_counts = {}, Counter()
    for segments in split_into_segments(
        *unpack(pa.array(texts)), window=30, anchor_bytes=10
    ):
        for text_idx, start, length, anchor, _ in zip(
            *[column.tolist() for column in segments], strict=True
        ):
            assert 30 <= length < 60
            for pos in range(start, start + length - 29):
                window_counts[text_idx, pos] += 1
                assert (
                    anchors.setdefault(texts[text_idx][pos : pos + 30], anchor)
                    == anchor
                )
    assert window_counts == {
        (text_idx, pos): 1
        for text_idx, data in enumerate(texts)
        for pos in range(len(data) - 29)
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\x00", min_size=3, max_size=14).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_interval_scan_finds_all_occurrences_of_all_maximal_repeats(texts):
    occurrences = defaultdict(set)
    for text_idx, data in enumerate(texts):
        for start in range(len(data)):
            for stop in range(start + 3, len(data) + 1):
                occurrences[data[start:stop]].add((text_idx, start, stop - start))

    def is_maximal(repeat):
        extensions = [
            extended
            for byte in (b"a", b"b", b"\x00")
            for extended in (byte + repeat, repeat + byte)
        ]
        return max(
            1, *[len(occurrences.get(extended, ())) for extended in extensions]
        ) < len(occurrences[repeat])

    groups = defaultdict(set)
    for group, *occurrence in zip(
        *maximal_repeats(*unpack(pa.array(texts)), np.zeros(len(texts), bool), 3),
        strict=True,
    ):
        groups[group].add(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == sorted(
        sorted(occurrences[text]) for text in occurrences if is_maximal(text)
    )


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    rng = random.Random(1)
    passage = noise(rng, 1500)
    duplicate = noise(rng, 700)
    rows = list(
        enumerate(
            [
                f"1{passage}2",
                f"33{passage}4{passage}",
                duplicate,
                duplicate,
                noise(rng, 900),
                None,
            ],
            start=1,
        )
    )
    assert collect_groups(spark, rows) == [
        [(1, 1, 1500), (2, 2, 1500), (2, 1503, 1500)],
        [(3, 0, 700), (4, 0, 700)],
    ]


def test_repeat_containing_more_frequent_repeat_is_not_split(spark):
    rng = random.Random(1)
    head = noise(rng, 300)
    quote = noise(rng, 898) + "é"
    tail = noise(rng, 300)
    prefix = noise(rng, 50)
    texts = [
        f"1{head}{quote}{tail}2",
        f"33{head}{quote}{tail}",
        f"4{quote}5",
        f"{prefix}|{quote}6",
        f"7{prefix}|{quote}8",
    ]
    assert collect_groups(spark, list(enumerate(texts, start=1))) == [
        [(1, 1, 1500), (2, 2, 1500)],
        [(1, 301, 900), (2, 302, 900), (3, 1, 900), (4, 51, 900), (5, 52, 900)],
        [(4, 0, 951), (5, 1, 951)],
    ]


def test_repeat_spanning_hash_chunks_forms_one_group(spark):
    rng = random.Random(1)
    passage = noise(rng, 800)
    start = HASH_CHUNK_BYTES - 300
    rows = [
        (1, f"{noise(rng, start - 1)}1{passage}2"),
        (2, f"3{passage}4"),
        (3, f"5{passage}6"),
    ]
    assert collect_groups(spark, rows) == [[(1, start, 800), (2, 1, 800), (3, 1, 800)]]


def test_removal_respects_utf8_boundaries_and_preserves_other_texts(spark):
    rng = random.Random(1)
    passage = noise(rng, 250)
    unique_text = generate_prose(rng, 300)
    # The characters before the passage share their last UTF-8 byte; those after it share their leading bytes.
    rows = [
        (1, f"aé{passage}€b"),
        (2, f"cũ{passage}₭d"),
        (3, unique_text),
        (4, None),
        (5, passage),
        (6, ""),
    ]
    input_df = documents(spark, rows)
    cleaned_df = remove_repeats(input_df)
    assert cleaned_df.columns == input_df.columns
    assert to_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (1, "ab"),
        (2, "cd"),
        (3, unique_text),
        (4, None),
        (5, ""),
        (6, ""),
    ]


@pytest.mark.parametrize("operator", [remove_repeats, repeat_groups])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
