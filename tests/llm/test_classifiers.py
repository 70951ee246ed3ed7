"""Test held-out accuracy of the quality and toxicity classifiers, using synthetic low-quality and toxic text."""

import random

import numpy as np
import pytest

from lendfeed.llm.boosting import Forest
from lendfeed.llm.frames import labelled_sample
from lendfeed.llm.kneser_ney import ClassModels, pair_keys
from lendfeed.llm.quality import (
    STATISTICS,
    quality_score,
    text_statistics,
    train_quality_model,
)
from lendfeed.llm.toxicity import drop_toxic, toxicity_score, train_toxicity_model
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    generate_edge_case_rows,
    generate_prose,
)
from tests.support.frames import create_df

LABELS_SCHEMA = "doc_id long, label int"
CLASSIFIERS = [
    (train_quality_model, quality_score),
    (train_toxicity_model, toxicity_score),
]


def junk(rng, text):
    words = text.split()
    return rng.choice(
        [
            " >> ".join(words),
            text.upper(),
            " ".join(words[:3] * 30),
            " ".join(map(str, range(99))),
        ]
    )


def insulting(rng, text):
    words = text.split(" ")
    for _ in range(2 + len(words) // 50):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["Blockhead!", "nitwit", "dunce,", "OAF"]),
        )
    return " ".join(words)


def corpus(corrupt):
    """Generate 600 documents, applying ``corrupt`` to every fifth one."""
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(600)]
    return [
        (doc_id, corrupt(rng, text) if doc_id % 5 == 0 else text)
        for doc_id, text in enumerate(texts)
    ]


def test_quality_model_classifies_held_out_documents(spark):
    docs_df = documents(spark, corpus(junk))
    model = train_quality_model(
        docs_df,
        create_df(spark, LABELS_SCHEMA, [(n, int(n % 5 != 0)) for n in range(400)]),
    )
    held_out = (
        docs_df.filter("doc_id >= 400")
        .select("doc_id", quality_score("text", model))
        .collect()
    )
    assert sum((score >= 0.5) == (doc_id % 5 != 0) for doc_id, score in held_out) >= 197


def test_drops_only_toxic_documents_including_held_out(spark):
    docs_df = documents(
        spark,
        [
            *corpus(insulting),
            (601, None),
            (602, "wholly unknown words"),
            (603, "de " * 500),
        ],
    )
    model = train_toxicity_model(
        docs_df,
        create_df(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(400)]),
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert {row.doc_id for row in non_toxic_df.collect()} == {
        doc_id for doc_id in range(604) if doc_id % 5
    }


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_edge_case_rows_and_labels_yield_valid_probabilities(spark, train, score):
    rows = generate_edge_case_rows()
    labels = [(row[0], [0, 1, None, 7][i % 4]) for i, row in enumerate(rows)] + [
        (rows[0][0], 1),
        (10**9, 1),
    ]
    docs_df = documents(spark, rows)
    scores = docs_df.select(
        "text", score("text", train(docs_df, create_df(spark, LABELS_SCHEMA, labels)))
    ).collect()
    assert len(scores) == len(rows)
    assert all(0 <= probability <= 1 for _, probability in scores)
    assert dict(scores)[None] == dict(scores)[""]


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_single_class_training_yields_constant_score(spark, train, score):
    docs_df = documents(spark, [(1, "a b"), (2, "c"), (3, None)])
    model = train(docs_df, create_df(spark, LABELS_SCHEMA, [(1, 0), (2, 0)]))
    (probability,) = {row[0] for row in docs_df.select(score("text", model)).collect()}
    assert probability < 0.5


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_empty_training_data_yields_neutral_model(spark, train, score):
    model = train(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert documents(spark, []).select(score("text", model)).collect() == []
    assert (
        0.3
        < documents(spark, [(1, "a")]).select(score("text", model)).first()[0]
        <= 0.5
    )


def test_training_sample_respects_per_class_limits(spark):
    docs_df = documents(spark, corpus(insulting))
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, int(n < 9)) for n in range(5000)])
    assert to_sorted_tuples(
        labelled_sample(docs_df, labels_df, 20).groupBy("label").count(), "*"
    ) == [(0, 20), (1, 9)]
    assert (
        len(
            train_toxicity_model(docs_df, labels_df, tokens_per_class=300).classes.pairs
        )
        <= 600
    )


def test_text_statistics_match_expected_values(spark):
    docs_df = documents(spark, [(1, "Go go 12!\nGo go 12!\n"), (2, None)]).orderBy(
        "doc_id"
    )
    rows = docs_df.select(text_statistics("text")).collect()
    text_stats, null_stats = (
        dict(zip(STATISTICS, row[0], strict=True)) for row in rows
    )
    expected = dict(
        bytes=20,
        words=6,
        upper_case_share=0.1,
        digit_share=0.2,
        sentence_end_share=0.1,
        symbol_share=0,
    )
    expected |= dict(
        distinct_word_share=2 / 6, top_word_share=4 / 6, doubled_word_share=2 / 6
    )
    expected |= dict(
        repeated_pair_share=2 / 6, repeated_line_share=0.5, mean_word_bytes=14 / 6
    )
    assert {name: text_stats[name] for name in expected} == pytest.approx(expected)
    assert set(null_stats.values()) == {0}


def test_text_statistics_are_independent_of_other_rows_in_batch(spark):
    docs_df = documents(
        spark, [(1, generate_prose(random.Random(1), 9000))] * 40
    ).coalesce(1)
    assert docs_df.select(text_statistics("text")).distinct().count() == 1


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(1).random((3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 2] > 0.6)).astype(int)
    forest = Forest.fit(rows[:2000], labels[:2000], trees=30, depth=3, rate=0.3)
    assert ((forest.predict(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97

    def traverse(row, tree, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        above_threshold = (
            row[forest.features[tree, node]] > forest.thresholds[tree, node]
        )
        return traverse(row, tree, 2 * node + (2 if above_threshold else 1))

    margins = np.array(
        [
            forest.bias + sum(traverse(row, tree) for tree in range(30))
            for row in rows[:50]
        ]
    )
    assert forest.predict(rows[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_class_language_models_are_normalized_and_differ_on_marker_word():
    rng = np.random.default_rng(1)
    words = np.arange(60)
    prev_word, word = np.divmod(np.arange(3600), 60)
    bigram_counts = rng.poisson([0.9, 0.2], (3600, 2))
    bigram_counts[word == 7] = [0, 2]
    singleton_counts = rng.poisson([0.9, 0.2], (2, 61, 2))
    singleton_counts[1, 7] = [0, 2]
    models = ClassModels.fit(
        words, pair_keys(prev_word, word), bigram_counts, singleton_counts
    )
    for history in (0, 7, 999):
        probabilities = np.vstack(
            [
                models.probabilities(np.array([history, next_word]))
                for next_word in [*words, 999]
            ]
        )
        assert probabilities.sum(axis=0) == pytest.approx([1, 1])
        ratios = probabilities[:, 1] / probabilities[:, 0]
        assert ratios[7] > 20 > 2 > np.delete(ratios, 7).max()
