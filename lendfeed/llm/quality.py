"""A document quality classifier using boosted trees over language-independent text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lendfeed.llm.arrays import split_words, text_chunks, unpack
from lendfeed.llm.boosting import Forest
from lendfeed.llm.columns import utf8_bytes
from lendfeed.llm.frames import labelled_sample

ROWS_PER_CLASS = 20_000
MAX_CHUNK_BYTES = 1 << 19

_BYTE_CLASSES = {
    "control": bytes([*range(0x20), 0x7F]),
    "symbol": string.punctuation.encode(),
    "sentence_end": b".!?",
    "pause": b",;:",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t\r",
    "line_end": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    "bytes",
    *[f"{name}_share" for name in _BYTE_CLASSES],
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "repeated_line_share",
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit boosted trees to ``labels`` (``doc_id``, ``label``), sampling at most ``rows_per_class`` IDs per class.

    Features are computed from the full texts on the executors, and at most ``2 * rows_per_class`` feature vectors are
    collected to the driver. Null labels are ignored. With only one class the model predicts a constant score, and with
    no labels it predicts 0.5.
    """
    sample = labelled_sample(documents, labels, rows_per_class)
    featurized = sample.select("draw", "label", text_statistics("text").alias("values"))
    table = featurized.orderBy("draw", "values").limit(2 * rows_per_class).toArrow()
    features = pc.list_flatten(table["values"]).to_numpy().reshape(-1, len(STATISTICS))
    return Forest.fit(features, table["label"].to_numpy(), trees, depth, learning_rate)


def quality_score(text: Column | str, model: Forest) -> Column:
    """Predict the probability of label 1 from the full text alone, without a shuffle. Null is scored as empty text."""

    @arrow_udf("double")
    def boosted_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_compute_statistics(texts)))

    return boosted_quality(utf8_bytes(text))


def text_statistics(text: Column | str) -> Column:
    """Return the ``STATISTICS`` features as an array. All values are 0 for a null or empty text."""

    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS),
            _compute_statistics(texts).ravel(),
        )

    return statistics(utf8_bytes(text))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    features = np.zeros((len(texts), len(STATISTICS)))
    for chunk in text_chunks(texts, MAX_CHUNK_BYTES):
        columns = (
            _byte_statistics(texts[chunk])
            | _word_statistics(texts[chunk])
            | _line_statistics(texts[chunk])
        )
        features[chunk] = np.column_stack([columns[name] for name in STATISTICS])
    return features


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(byte_values)] = class_id
    data, offsets = unpack(texts)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES)
    bins = np.repeat(np.arange(len(texts)) * num_classes, sizes) + byte_to_class[data]
    shares = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    ).T / np.maximum(sizes, 1)
    return {"bytes": sizes} | {
        f"{name}_share": share
        for name, share in zip(_BYTE_CLASSES, shares, strict=True)
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    word_ids, text_indices, vocabulary = split_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    vocab_size = max(len(vocabulary), 1)

    def average_over_words(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / np.maximum(word_counts, 1)

    word_lengths = pc.binary_length(vocabulary).to_numpy()[word_ids]
    text_word_keys = text_indices * vocab_size + word_ids
    distinct_keys, frequencies = np.unique(text_word_keys, return_counts=True)
    max_frequencies = np.zeros(len(texts), int)
    np.maximum.at(max_frequencies, distinct_keys // vocab_size, frequencies)
    bigram_keys = (text_word_keys[:-1] * vocab_size + word_ids[1:])[
        text_indices[:-1] == text_indices[1:]
    ]
    return {
        "words": word_counts,
        "mean_word_bytes": average_over_words(text_indices, word_lengths),
        "short_word_share": average_over_words(text_indices[word_lengths <= 3]),
        "long_word_share": average_over_words(text_indices[word_lengths > 20]),
        "distinct_word_share": average_over_words(distinct_keys // vocab_size),
        "top_word_share": max_frequencies / np.maximum(word_counts, 1),
        "doubled_word_share": average_over_words(
            text_indices[1:][text_word_keys[1:] == text_word_keys[:-1]]
        ),
        "repeated_pair_share": average_over_words(
            _find_duplicates(bigram_keys) // vocab_size**2
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, b"\n")
    lines = lines_by_text.flatten()
    non_empty = pc.binary_length(lines).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[non_empty]
    duplicates = _find_duplicates(
        text_indices * len(lines)
        + lines.dictionary_encode().indices.to_numpy()[non_empty]
    ) // len(lines)
    duplicate_counts, line_counts = (
        np.bincount(indices, minlength=len(texts))
        for indices in (duplicates, text_indices)
    )
    return {"repeated_line_share": duplicate_counts / np.maximum(line_counts, 1)}


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the duplicate values, excluding the first occurrence of each."""
    sorted_values = np.sort(values)
    return sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
