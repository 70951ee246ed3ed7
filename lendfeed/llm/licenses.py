"""License detection by diagonal voting, using only built-in DataFrame functions.

Each word n-gram of a text is joined on its hash to its occurrences in the templates. Each hit votes for a diagonal:
its position in the text minus its offset in the template. An exact copy puts all votes on one diagonal, and each
inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged into a
candidate span, whose words are then verified against the template in order.

Texts are read once and never shuffled. Only the hits and one small row per document are shuffled.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    from_json,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendfeed.llm.columns import ascii_lower, digest, null_to_empty
from lendfeed.llm.frames import checkpoint_result
from lendfeed.llm.license_templates import TEMPLATES, Template
from lendfeed.operators.joins import join_lookup

# Matches runs of digits, a to z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3

# Template n-grams are broadcast and take about 100 bytes each.
MAX_TEMPLATE_WORDS = 500_000

_TEMPLATE_COLUMNS = (
    "template",
    "label",
    "min_similarity",
    "template_words",
    "gram_words",
    "drift",
)


@dataclass(frozen=True)
class LicenseScan:
    """Scan results linked by ``key``: ``documents`` has a row per input row, ``matches`` per span of a distinct text."""

    documents: DataFrame
    matches: DataFrame

    def spans(self) -> DataFrame:
        """Return one row per document and match: ``doc_id``, the ``template`` index, its ``label``, the span's
        zero-based ``first_word`` and ``last_word``, and its ``similarity``."""
        return join_lookup(
            self.documents.drop("n_words"), self.matches, ["key"], "inner"
        ).drop("key")

    def per_document(self, *extra_aggs: Column) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``n_words``, sorted ``labels`` and ``score`` (the highest
        similarity, or 0). ``extra_aggs`` are additional aggregates over its spans, null if it has none.
        """
        labels = sort_array(collect_set("label")).alias("labels")
        score = F.max("similarity").alias("score")
        summary = join_lookup(
            self.documents,
            self.matches.groupBy("key").agg(labels, score, *extra_aggs),
            ["key"],
        )
        defaults = {
            "labels": coalesce("labels", array()),
            "score": coalesce("score", lit(0.0)),
        }
        return summary.withColumns(defaults).drop("key")


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> LicenseScan:
    """Find all spans that match a template, ignoring ASCII case and punctuation.

    Similarity is the number of words matched in order, divided by the length of the template or the span, whichever is
    longer. Matches may overlap, and every occurrence is reported. Null and empty texts have no words. Other columns are
    ignored.
    """
    ngrams = _template_ngrams(templates)
    lengths = sorted({ngram["gram_words"] for ngram in ngrams})
    index = _ngrams_to_dataframe(documents.sparkSession, ngrams).withColumn(
        "hash", _ngram_hash(col("gram_words"), "expected")
    )

    # Keep each text's first n-gram even if it is unmatched, so that every document retains a row.
    joined = _text_ngrams(documents, lengths).join(broadcast(index), "hash", "left")
    filtered = joined.filter(col("template").isNotNull() | col("opens_text"))
    same_words = F.slice(
        array(*_word_column_names(lengths)), 1, col("gram_words")
    ) == col("expected")
    hit = struct("position", "offset", same_words.alias("same_words")).alias("hit")
    filtered = checkpoint_result(
        filtered.select(
            "doc_id", "key", "n_words", "opens_text", *_TEMPLATE_COLUMNS, hit
        )
    )

    hits = filtered.filter(col("template").isNotNull()).select(
        "key", *_TEMPLATE_COLUMNS, "hit"
    )
    return LicenseScan(
        filtered.filter("opens_text").select("doc_id", "key", "n_words"),
        _align_bands(_merge_diagonals(_group_hits_by_diagonal(hits))),
    )


def _template_ngrams(templates: Sequence[Template]) -> list[dict]:
    """Return the n-grams of every template. A template shorter than ``NGRAM_SIZE`` words yields a single n-gram."""
    ngrams = []
    for template_id, (label, text, min_similarity) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.encode().lower().decode())
        if not words or not 0 < min_similarity <= 1:
            raise ValueError(
                f"template {template_id} needs a word, and a least similarity above 0 and up to 1"
            )
        length = min(NGRAM_SIZE, len(words))
        drift = int((1 - min_similarity) * len(words))
        template = dict(
            zip(
                _TEMPLATE_COLUMNS,
                (template_id, label, float(min_similarity), len(words), length, drift),
                strict=True,
            )
        )
        for offset in range(len(words) - length + 1):
            ngrams.append(
                template
                | {"offset": offset, "expected": words[offset : offset + length]}
            )
    if not 0 < len(ngrams) <= MAX_TEMPLATE_WORDS:
        raise ValueError(f"give templates of 1 to {MAX_TEMPLATE_WORDS} words in all")
    return ngrams


def _ngrams_to_dataframe(spark: SparkSession, ngrams: list[dict]) -> DataFrame:
    fields = "template int, label string, min_similarity double, template_words int, gram_words int, drift int"
    parsed = from_json(
        lit(json.dumps(ngrams)),
        f"array<struct<{fields}, offset int, expected array<string>>>",
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def _ngram_hash(length: Column, *words: Column | str) -> Column:
    """Hash an n-gram given as an array or as separate columns, which Spark hashes identically. Including the length
    distinguishes a truncated n-gram from a shorter one."""
    return xxhash64(length, *words)


def _word_column_names(lengths: Sequence[int]) -> list[str]:
    return [f"word_{i}" for i in range(max(lengths))]


def _text_ngrams(documents: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode texts into one row per word position and n-gram length, with the n-gram's words and hash. A text with no
    words yields one row of null words per length."""
    word_columns = _word_column_names(lengths)
    words = regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0)
    text_struct = struct(
        digest(null_to_empty("text")).alias("key"), words.alias("words")
    )

    # Use a generator to compute the key and words once per text; a projection might be re-evaluated for every word.
    tokenized = documents.select("doc_id", inline(array(text_struct)))
    shifted = [
        F.slice("words", i + 1, size("words")).alias(name)
        for i, name in enumerate(word_columns)
    ]
    exploded = posexplode_outer(arrays_zip(*shifted)).alias("position", "gram")
    ngrams = tokenized.withColumn("n_words", size("words").cast("long")).select(
        "doc_id", "key", "n_words", exploded
    )
    ngrams = ngrams.select("doc_id", "key", "n_words", "position", "gram.*")

    hashes = array(
        *[_ngram_hash(lit(length), *word_columns[:length]) for length in lengths]
    )
    hashed = ngrams.select("*", posexplode(hashes).alias("variant", "hash"))
    return hashed.withColumn(
        "opens_text", (coalesce("position", lit(0)) == 0) & (col("variant") == 0)
    )


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect the hits on each diagonal, at most one per template n-gram. Duplicate texts are counted once."""
    diagonal = (col("hit.position") - col("hit.offset")).alias("diagonal")
    return hits.groupBy("key", *_TEMPLATE_COLUMNS, diagonal).agg(
        collect_set("hit").alias("hits")
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most the template's ``drift`` apart into bands, and drop bands with too few hits to match."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("drift")
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(window)
    )
    bands = banded.groupBy("key", *_TEMPLATE_COLUMNS, "band").agg(
        sort_array(flatten(collect_list("hits"))).alias("hits")
    )
    return bands.filter(
        size("hits") * col("gram_words")
        >= col("min_similarity") * col("template_words")
    )


def _align_bands(bands: DataFrame) -> DataFrame:
    """Align each band with its template and keep the spans that reach ``min_similarity``. A hit counts only if its
    words match, and adds only those that advance the alignment in both the text and the template.
    """
    length = col("gram_words")

    def build_alignment(
        matched: Column, text_end: Column, template_end: Column
    ) -> Column:
        return struct(
            matched.alias("matched"),
            text_end.alias("text_end"),
            template_end.alias("template_end"),
        )

    def extend(acc: Column, hit: Column) -> Column:
        text_end = hit["position"] + length
        template_end = hit["offset"] + length
        num_new_words = least(
            length, text_end - acc["text_end"], template_end - acc["template_end"]
        )
        extended = build_alignment(
            acc["matched"] + num_new_words, text_end, template_end
        )
        return when(hit["same_words"] & (num_new_words > 0), extended).otherwise(acc)

    aligned = bands.withColumn(
        "aligned", aggregate("hits", build_alignment(lit(0), lit(0), lit(0)), extend)
    )
    start = col("hits")[0]["position"].cast("long")
    end = col("aligned.text_end").cast("long")
    similarity = col("aligned.matched") / greatest("template_words", end - start)
    span_columns = (
        start.alias("first_word"),
        (end - 1).alias("last_word"),
        similarity.alias("similarity"),
    )
    return aligned.filter(similarity >= col("min_similarity")).select(
        "key", "template", "label", *span_columns
    )
