"""Prepare raw documents for training: filter, deduplicate, mix sources and tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lendfeed.llm import bpe
from lendfeed.llm.frames import ScratchTables, checkpoint_result
from lendfeed.llm.mixing import plan_mix
from lendfeed.llm.queries import SOURCE_WEIGHTS, read_corpus_table, read_labels
from lendfeed.llm.repeats import remove_repeats
from lendfeed.llm.simhash import drop_near_duplicates
from lendfeed.llm.toxicity import drop_toxic, train_toxicity_model
from lendfeed.session import build_session, overriding
from lendfeed.sources.folder import Folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the dataset's labelled documents and drop the documents it flags."""
    model = train_toxicity_model(
        read_corpus_table(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes. Documents left empty are dropped by the mixing stage."""
    return remove_repeats(docs, min_bytes=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, preserving total size. Each document appears zero to three times."""
    return plan_mix(docs, SOURCE_WEIGHTS, budget_share=1.0, max_epochs=3).rows()


def bpe_encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``round_trip`` flag for whether the tokens decode to the original text."""
    return bpe.tokenize(docs, bpe.Vocabulary.load())


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("mix_sources", mix_sources),
    ("bpe_encode", bpe_encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in the shared folder."""
    *cleaning_stages, (_, encode) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with ScratchTables(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return checkpoint_result(encode(spark, docs, sf_dir))


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> str:
    """Write each stage's result to ``output/<stage>/<attempt>`` and return the final stage's location.

    An interrupted run resumes after its last completed stage, so the dataset must not change between runs. Nothing is
    overwritten: a failed stage gets a new attempt, and an output folder created from another dataset is rejected.
    """
    root = Folder.at(spark, output)
    source_uri = Folder.at(spark, sf_dir).uri
    if root.read_json("_SOURCE") not in (None, source_uri):
        raise ValueError(
            f"{output} holds the stages of {root.read_json('_SOURCE')}; give a new folder"
        )
    root.write("_SOURCE", json.dumps(source_uri).encode())

    location, pending = None, []
    for name, stage in reversed(STAGES):
        if location := _find_completed_attempt(root / name):
            break
        pending.insert(0, (root / name, stage))

    for folder, stage in pending:
        result = stage(
            spark,
            (
                spark.read.parquet(location)
                if location
                else read_corpus_table(spark, sf_dir)
            ),
            sf_dir,
        )
        location = (folder / str(max(_list_attempts(folder), default=0) + 1)).uri
        with overriding(spark, ScratchTables.SETTINGS):
            result.write.parquet(location)
    return location


def _list_attempts(folder: Folder) -> list[int]:
    return [int(name) for name in folder.names() if name.isdecimal()]


def _find_completed_attempt(folder: Folder) -> str | None:
    return next(
        (
            (folder / str(n)).uri
            for n in _list_attempts(folder)
            if folder.has(f"{n}/_SUCCESS")
        ),
        None,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for training, and print where its token ids are."
    )
    parser.add_argument(
        "data_set", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="a shared folder for the stages; give it again to resume a run that broke off",
    )
    args = parser.parse_args(argv)
    print(write_stages(build_session("corpus pipeline"), args.data_set, args.output))


if __name__ == "__main__":
    main()
