"""Run the operators with production settings on a dataset with ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from lendfeed.llm import bpe
from lendfeed.llm.columns import utf8_bytes
from lendfeed.llm.language_model import score_documents
from lendfeed.llm.license_templates import CORE_NAMES, TEMPLATES
from lendfeed.llm.licenses import scan_licenses
from lendfeed.llm.mixing import plan_mix
from lendfeed.llm.quality import quality_score, train_quality_model
from lendfeed.llm.repeats import remove_byte_spans, add_repeated_spans
from lendfeed.llm.simhash import near_duplicate_groups
from lendfeed.llm.top_k import quantize, top_k
from lendfeed.llm.toxicity import toxicity_score, train_toxicity_model
from lendfeed.sources.dataset import table_location

SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_location(sf_dir, name))


def read_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = read_corpus_table(spark, sf_dir).select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("bpe")
    )
    return encoded.select(
        "doc_id",
        size("bpe.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("bpe.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 6/7 of the corpus."""
    scores = score_documents(read_corpus_table(spark, sf_dir), training=~_in_fold(7, 2))
    held_out = (~col("in_training")).alias("held_out")
    base_score = col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 200 bytes, and hash the remaining bytes."""
    with_spans = add_repeated_spans(
        read_corpus_table(spark, sf_dir).select("doc_id", "text"), min_bytes=200
    )
    data = utf8_bytes("text")
    spans = col("repeated_spans")
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + (span["stop"] - span["start"])
    )
    return with_spans.select(
        "doc_id",
        length(data).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_byte_spans(data, spans), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix, capped at three epochs."""
    shares = plan_mix(
        read_corpus_table(spark, sf_dir), SOURCE_WEIGHTS, budget_share=1.0, max_epochs=3
    ).shares()
    return shares.select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained on 2/3 of the labels."""
    documents = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(3, 1)
    model = train_quality_model(
        documents, read_labels(spark, sf_dir, "quality").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, quality_score("text", model))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, plus baseline statistics on mentions of the three core licenses."""
    is_core = col("template").isin([TEMPLATES.index(name) for name in CORE_NAMES])
    matches = scan_licenses(read_corpus_table(spark, sf_dir), TEMPLATES).per_document(
        count_if(is_core).alias("n_base"),
        F.min(when(is_core, col("first_word"))).alias("first_word"),
        F.max(when(is_core, col("first_word"))).alias("last_word"),
        sort_array(collect_set(when(is_core, col("label")))).alias("base_labels"),
    )
    n_base = coalesce("n_base", lit(0)).alias("n_base")
    labels = [concat_ws(",", name).alias(name) for name in ("base_labels", "labels")]
    return matches.select(
        "doc_id", "n_words", n_base, "first_word", "last_word", *labels, "score"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th vector by quantized inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=64).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, from a model trained on 4/5 of the labels."""
    documents = read_corpus_table(spark, sf_dir)
    held_out = _in_fold(5, 0)
    model = train_toxicity_model(
        documents, read_labels(spark, sf_dir, "toxic").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, toxicity_score("text", model))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
