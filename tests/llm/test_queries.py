"""Test the queries and the pipeline on sample data and on a synthetic corpus with injected test cases."""

import os
import random
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lendfeed.llm import queries, queries_sql
from lendfeed.llm.frames import checkpoint_result
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    to_sorted_tuples,
    generate_edge_case_rows,
    generate_prose,
)
from tests.llm.test_classifiers import corpus, insulting
from tests.llm.test_repeats import reference_spans
from tests.llm.test_simhash import reference_groups
from tests.support.frames import create_df


def write_corpus(spark, dataset_dir, rows, toxic_labels):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    docs_df = docs_df.selectExpr(
        "doc_id", "text", "source AS lang", "source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{dataset_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", toxic_labels).write.parquet(
        f"{dataset_dir}/labels.parquet"
    )
    return str(dataset_dir)


@pytest.fixture(scope="module")
def sample(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(sample):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.license_scan, queries_sql.CORE_LICENSE_POSITIONS),
        (queries.exact_top_k, queries_sql.EXACT_TOP_K),
    ],
    ids=["language_model_scores", "license_scan", "exact_top_k"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        actual = to_sorted_tuples(query(spark, sample), *expected.columns)
        assert actual == [
            pytest.approx(row) for row in to_sorted_tuples(expected.fetchall())
        ]


def test_bpe_round_trip_digests_match_library(spark, sample, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                *[
                    sha256(t.encode()).hexdigest()
                    for t in (",".join(map(str, ids)), text)
                ],
            )
        )
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample), "*"
    ) == to_sorted_tuples(expected)


def test_dedup_digests_are_byte_exact_when_spans_split_characters(
    spark, tmp_path, texts
):
    rows = [
        *texts[:60],
        (1000, f"é{'x' * 199}€"),
        (1001, f"ũ{'x' * 199}₭"),
        (1002, None),
    ]
    expected = []
    for (doc_id, text), spans in zip(
        rows, reference_spans([text for _, text in rows], 200), strict=True
    ):
        remaining = bytearray(data := (text or "").encode())
        for start, stop in reversed(spans):
            del remaining[start:stop]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    dataset_dir = write_corpus(spark, tmp_path, [(*row, "a") for row in rows], [])
    assert to_sorted_tuples(
        queries.suffix_array_dedup(spark, dataset_dir), "*"
    ) == to_sorted_tuples(expected)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, sample, texts):
    groups = reference_groups(texts)
    expected = [
        (doc_id, f"{bits % 2**64:016x}", min_doc_id)
        for min_doc_id, group in groups
        for doc_id, bits in group
    ]
    assert to_sorted_tuples(
        queries.simhash_groups(spark, sample), "*"
    ) == to_sorted_tuples(expected)


def test_each_source_is_within_one_document_of_target(spark, test_data_dir):
    dataset_dir = os.path.join(test_data_dir, "sf0.01")
    shares_df = queries.source_mix(spark, dataset_dir).join(
        queries.read_corpus_table(spark, dataset_dir), "doc_id"
    )
    sources = (
        shares_df.groupBy("source", "source_size", "target")
        .agg({"taken": "sum", "size": "max"})
        .collect()
    )
    assert sum(source.target for source in sources) == pytest.approx(
        sum(source.source_size for source in sources)
    )
    assert all(
        abs(source["sum(taken)"] - source.target) <= source["max(size)"]
        for source in sources
    )


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, test_data_dir, query, label, folds, fold
):
    dataset_dir = os.path.join(test_data_dir, "sf0.1")
    rows = (
        query(spark, dataset_dir)
        .join(queries.read_labels(spark, dataset_dir, label), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    confusion_matrix = Counter(
        (row.label, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = dict(corpus(insulting))
    passage = generate_prose(rng, 80)
    long_text = generate_prose(rng, 5000)
    texts |= {
        601: texts[1],
        602: long_text,
        603: f"{long_text} more",
        604: f"one|{passage}|two",
        606: f"<{passage}>",
    }
    rows = [(doc_id, text, "abbb"[doc_id % 4]) for doc_id, text in texts.items()]
    dataset_dir = write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )

    stage_dfs = [queries.read_corpus_table(spark, dataset_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_result(stage(spark, stage_dfs[-1], dataset_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, non_toxic, deduplicated, cleaned, mixed, encoded = (
        [(row.doc_id, row.text) for row in df.collect()] for df in stage_dfs
    )

    assert dict(non_toxic).keys() == {doc_id for doc_id in texts if doc_id % 5}
    assert dict(non_toxic).keys() - dict(deduplicated).keys() == {601, 603}
    assert dict(cleaned) == dict(deduplicated) | {604: "one||two", 606: "<>"}
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) <= set(cleaned)
    word_counts = [
        sum(len(text.split()) for doc_id, text in mixed if (doc_id % 4 > 0) == is_b)
        for is_b in (False, True)
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(2, rel=0.15)
    assert sorted(encoded) == sorted(mixed)
    assert stage_dfs[-1].filter("NOT round_trip OR n_tokens = 0").isEmpty()


@pytest.mark.parametrize("rows", [[], generate_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    labels = [(row[0], [0, None][i % 2]) for i, row in enumerate(rows)]
    encoded = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels)
    ).collect()
    assert bool(encoded) == bool(rows)
    assert all(row.round_trip and row.n_tokens for row in encoded)
