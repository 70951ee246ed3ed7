"""Test pipeline failure and resumption, using stub stages that each append a letter to the text."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, to_sorted_tuples
from tests.support.frames import create_df


class StageRecorder:
    """Record which stages start. The stage named by ``failing`` raises an error while its output is being written."""

    def __init__(self):
        self.started, self.failing = [], None

    def adding(self, letter):
        def stage(spark, docs_df, sf_dir):
            self.started.append(letter)
            suffix = (
                raise_error("broke off").cast("string")
                if letter == self.failing
                else lit(letter)
            )
            return docs_df.withColumn("text", concat("text", suffix))

        return letter, stage


@pytest.fixture
def stages(monkeypatch):
    recorder = StageRecorder()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [recorder.adding(letter) for letter in "abc"]
    )
    return recorder


@pytest.fixture
def data_set(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, [(1, "x", None), (2, None, "s")]).write.parquet(
        str(tmp_path / "in/documents.parquet")
    )
    return str(tmp_path / "in")


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, stages, data_set
):
    output_dir, stages.failing = str(tmp_path / "out"), "b"
    with pytest.raises(SparkRuntimeException, match="broke off"):
        corpus_pipeline.write_stages(spark, data_set, output_dir)

    stages.failing = None
    result_path = corpus_pipeline.write_stages(spark, data_set, output_dir)
    assert to_sorted_tuples(spark.read.parquet(result_path), "doc_id", "text") == [
        (1, "xabc"),
        (2, None),
    ]
    assert corpus_pipeline.write_stages(spark, data_set, output_dir) == result_path
    assert stages.started == ["a", "b", "b", "c"]


def test_partial_output_is_neither_read_nor_deleted(spark, tmp_path, stages, data_set):
    # Simulate a truncated Parquet file left by an incomplete attempt.
    partial_file = tmp_path / "out/c/1/part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")
    assert (
        spark.read.parquet(
            corpus_pipeline.write_stages(spark, data_set, str(tmp_path / "out"))
        ).count()
        == 2
    )
    assert partial_file.exists()


def test_rejects_resume_with_different_dataset(spark, tmp_path, stages, data_set):
    corpus_pipeline.write_stages(spark, data_set, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="give a new folder"):
        corpus_pipeline.write_stages(
            spark, str(tmp_path / "other"), str(tmp_path / "out")
        )
