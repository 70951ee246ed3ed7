"""Toxicity classifier that compares a text's likelihood under toxic and non-toxic language models."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from lendfeed.llm.arrays import chunk_slices, sigmoid
from lendfeed.llm.columns import null_to_empty
from lendfeed.llm.frames import ScratchTables, labelled_sample
from lendfeed.llm.kneser_ney import ClassModels, pair_keys

ROWS_PER_CLASS = 10_000
TOKENS_PER_CLASS = 1_250_000
NUM_FOLDS = 4
SCORING_BATCH_TOKENS = 1 << 18
BOUNDARY_TOKEN = 0

# A text that is equally likely under both models (e.g. only out-of-vocabulary words) is never classified as toxic.
MIN_THRESHOLD = 0.002


class ToxicityModel(NamedTuple):
    """Per-class language models and the linear calibration that maps a text's margin to log-odds."""

    classes: ClassModels
    slope: float
    intercept: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    tokens_per_class: int = TOKENS_PER_CLASS,
) -> ToxicityModel:
    """Fit both language models on a sample of whole texts, using ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The sample is capped at ``rows_per_class`` ids and ``tokens_per_class`` tokens per class, which bounds the counts
    collected to the driver and sent to the executors. Texts are deduplicated, and scores are calibrated by
    cross-validation on the sample. Null labels are ignored. With no toxic labels, no text is classified as toxic.
    """
    with ScratchTables(documents.sparkSession) as scratch:
        texts = _training_texts(
            documents, labels, rows_per_class, tokens_per_class, scratch
        )
        vocab, bigrams, counts, singletons = _count_bigrams(texts, scratch)
        total_counts = counts.sum(axis=0)
        total_singletons = singletons.sum(axis=0)
        margins, true_labels = [], []
        for fold in range(NUM_FOLDS):
            held_out = texts.filter(col("fold") == fold).toArrow()
            fold_models = ClassModels.fit(
                vocab,
                bigrams,
                total_counts - counts[fold],
                total_singletons - singletons[fold],
            )
            margins.append(_margins(fold_models, held_out["tokens"].combine_chunks()))
            true_labels.append(held_out["label"].to_numpy())
    class_models = ClassModels.fit(vocab, bigrams, total_counts, total_singletons)
    return ToxicityModel(
        class_models, *_calibrate(np.concatenate(margins), np.concatenate(true_labels))
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the whole text is toxic. Null is scored as an empty string. Requires no shuffle."""

    @arrow_udf("double")
    def kneser_ney_toxicity(tokens: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(model.slope * _margins(model.classes, tokens) + model.intercept)
        )

    return kneser_ney_toxicity(_token_hashes(text))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold, preserving all columns."""
    return documents.filter(toxicity_score("text", model) < threshold)


def _token_hashes(text: Column | str) -> Column:
    """Tokenize text into hashes of its lowercased words, with a boundary token at each end."""
    words = regexp_extract_all(
        lower(null_to_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    boundary = array(lit(BOUNDARY_TOKEN).cast("long"))
    return concat(boundary, transform(words, lambda word: xxhash64(word)), boundary)


def _training_texts(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_tokens: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Sample distinct labelled texts within the per-class limits, returning ``label``, ``fold`` and ``tokens``."""
    # Materialize first, or Spark would push the size filter below the join and tokenize every document.
    sample = scratch.keep(
        labelled_sample(documents, labels, max_rows).select(
            "label", _token_hashes("text").alias("tokens")
        )
    )
    sample = sample.withColumn("draw", xxhash64("label", "tokens"))
    sizes = (
        sample.select("draw", "label", size("tokens").alias("size"))
        .filter(col("size") <= max_tokens)
        .distinct()
    )

    class_window = Window.partitionBy("label").orderBy("draw")
    window_cols = {
        "spent": F.sum("size").over(class_window),
        "fold": row_number().over(class_window) % NUM_FOLDS,
    }
    selected = (
        sizes.orderBy("draw")
        .limit(2 * max_rows)
        .withColumns(window_cols)
        .filter(col("spent") <= max_tokens)
    )
    texts = sample.join(broadcast(selected.select("draw", "fold")), "draw")
    return scratch.keep(
        texts.dropDuplicates(["draw"]).drop("draw").repartition(2 * NUM_FOLDS)
    )


def _count_bigrams(texts: DataFrame, scratch: ScratchTables) -> tuple[np.ndarray, ...]:
    """Compute the arguments for ``ClassModels.fit``, with counts indexed by fold along the first axis.

    Uses continuation counts: a bigram counts once per distinct preceding word, so near-duplicates and repeated lines
    do not inflate the counts.
    """
    padded = array_prepend("tokens", lit(BOUNDARY_TOKEN).cast("long"))
    fields = enumerate(("context", "previous", "word"), start=1)
    trigrams = arrays_zip(
        *[
            F.slice(padded, start, size("tokens") - 1).alias(name)
            for start, name in fields
        ]
    )
    deduped = texts.select(
        (col("fold") * 2 + col("label")).cast("byte").alias("cell"), inline(trigrams)
    ).distinct()
    cell_counts = array(
        *[count_if(col("cell") == cell).cast("int") for cell in range(2 * NUM_FOLDS)]
    )
    agg_exprs = (
        F.min("cell").alias("cell"),
        when(count("*") > 1, cell_counts).alias("counts"),
    )
    bigram_counts = scratch.keep(deduped.groupBy("previous", "word").agg(*agg_exprs))

    is_singleton = col("counts").isNull()
    endpoints = bigram_counts.filter(is_singleton).select(
        "cell", posexplode(array("previous", "word")).alias("side", "word")
    )
    endpoints = (
        endpoints.groupBy("word", col("side").cast("byte"), "cell")
        .agg(count("*").cast("int"))
        .toArrow()
    )
    endpoint, side, cell, frequency = (
        column.to_numpy() for column in endpoints.columns
    )
    recurring = (
        bigram_counts.filter(~is_singleton)
        .toArrow()
        .sort_by([("previous", "ascending"), ("word", "ascending")])
    )
    previous = recurring["previous"].to_numpy()
    word = recurring["word"].to_numpy()

    vocab, vocab_idx = np.unique(
        np.concatenate([previous, word, endpoint, [BOUNDARY_TOKEN]]),
        return_inverse=True,
    )
    previous, word, endpoint = np.split(vocab_idx[:-1], [len(word), 2 * len(word)])
    singletons = np.zeros((NUM_FOLDS, 2, len(vocab) + 1, 2), np.int32)
    singletons[cell // 2, side, endpoint, cell % 2] = frequency
    counts = (
        pc.list_flatten(recurring["counts"])
        .to_numpy()
        .reshape(-1, NUM_FOLDS, 2)
        .swapaxes(0, 1)
    )
    return vocab, pair_keys(previous, word), counts, singletons


def _margins(class_models: ClassModels, tokens: pa.Array) -> np.ndarray:
    lengths = tokens.value_lengths().to_numpy()
    margins = np.zeros(len(tokens))
    for batch in chunk_slices(lengths, SCORING_BATCH_TOKENS):
        margins[batch] = class_models.margins(
            tokens[batch].flatten().to_numpy(), lengths[batch]
        )
    return margins


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept, choosing the decision threshold by error count and the slope by log loss.

    Falls back to the class prior if no threshold beats the majority-class baseline.
    """
    order = np.lexsort((labels, margins))
    margins, labels = margins[order], labels[order]
    num_toxic = labels.sum()
    num_non_toxic = len(labels) - labels.sum()
    splits = np.flatnonzero(np.diff(margins) > 0)
    errors = (num_non_toxic + np.cumsum(2 * labels - 1))[splits]
    if not len(splits) or errors.min() >= min(num_toxic, num_non_toxic):
        return 0.0, float(np.log((num_toxic + 0.5) / (num_non_toxic + 1)))

    best_split = splits[errors == errors.min()][-1]
    threshold = max((margins[best_split] + margins[best_split + 1]) / 2, MIN_THRESHOLD)
    slopes = np.geomspace(0.1, 1000, 81) / margins.std()
    losses = np.logaddexp(
        0, np.outer(slopes, (margins - threshold) * (1 - 2 * labels))
    ).sum(axis=1)
    slope = slopes[np.argmax(losses <= losses.min() + 1)]
    return float(slope), float(-slope * threshold)
