"""Test license scanning against a brute-force phrase search and on notices modified for the tests."""

import random
import re

import pytest

from lendfeed.llm.license_templates import NOTICES, Template
from lendfeed.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpora import documents, to_sorted_tuples, generate_edge_case_rows

MIT_NOTICE = next(notice.text for notice in NOTICES if notice.label == "mit")


def tokenize_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def test_finds_all_exact_phrase_matches(spark):
    rng = random.Random(1)
    phrases = [
        "gpl",
        "mit license",
        "license license",
        "general public license",
        "gnu general public license",
    ]
    fragments = [
        "MIT ",
        "License, ",
        "license\n",
        "GNU ",
        "general public ",
        "gpl_",
        "licenſe ",
        "é",
        "mit ",
    ]
    rows = [
        (1000 + i, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for i in range(150)
    ]
    rows += [
        *generate_edge_case_rows(),
        rows[0],
        rows[1],
        (None, "MIT License"),
        (1002, "gpl"),
    ]
    scan = scan_licenses(
        documents(spark, rows), [Template(phrase, phrase) for phrase in phrases]
    )

    expected_spans, expected_summaries = [], []
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        spans = [
            (phrase, start, start + phrase.count(" "))
            for start in range(len(words))
            for phrase in phrases
        ]
        spans = [
            span for span in spans if words[span[1] : span[2] + 1] == span[0].split()
        ]
        expected_spans += [(doc_id, *span) for span in spans]
        expected_summaries.append(
            (
                doc_id,
                len(words),
                sorted({span[0] for span in spans}),
                float(bool(spans)),
            )
        )
    assert to_sorted_tuples(
        scan.spans(), "doc_id", "label", "first_word", "last_word"
    ) == to_sorted_tuples(expected_spans)
    assert to_sorted_tuples(
        scan.per_document(), "doc_id", "n_words", "labels", "score"
    ) == to_sorted_tuples(expected_summaries)


def test_fuzzy_match_merges_adjacent_diagonals_into_one_span(spark):
    words = tokenize_words(MIT_NOTICE)
    variants = {
        "intact": ["some", "words", *words, "follow"],
        "longer": [*words[:9], "or", "company", *words[9:]],
        "shorter": words[:12] + words[13:],
        "changed": [*words[:14], "program", *words[15:]],
        "twice": words * 2,
        "half": words[:14],
        "swapped": words[14:] + words[:14],
        "torn": [*words[:14], *["filler"] * 40, *words[14:]],
    }
    rows = [
        (doc_id, " ".join(variant)) for doc_id, variant in enumerate(variants.values())
    ]
    scan = scan_licenses(documents(spark, rows))
    spans = to_sorted_tuples(
        scan.spans(), "doc_id", "label", "first_word", "last_word", "similarity"
    )
    assert [(list(variants)[doc_id], *span) for doc_id, *span in spans] == [
        ("intact", "mit", 2, 30, 1),
        ("longer", "mit", 0, 30, 29 / 31),
        ("shorter", "mit", 0, 27, 28 / 29),
        ("changed", "mit", 0, 28, 28 / 29),
        ("twice", "mit", 0, 28, 1),
        ("twice", "mit", 29, 57, 1),
    ]


def test_returns_all_matching_labels_per_document(spark):
    text = "(c) All rights reserved. Images: CC BY-NC 4.0. Code: GNU Lesser General Public License."
    (summary,) = scan_licenses(documents(spark, [(1, text)])).per_document().collect()
    assert summary.labels == ["cc-by-nc", "gpl", "lgpl", "proprietary"]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).per_document().collect() == []


@pytest.mark.parametrize(
    "templates", [[], [Template("a", "...")], [Template("a", "a", 0)]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(documents(spark, []), templates)
