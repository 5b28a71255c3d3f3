"""Tests that a pipeline resumes from its last checkpoint and ignores incomplete or stale output."""

import shutil

import pytest
from pyspark.sql import functions as F

from coplay.llm.stages import run_with_checkpoints
from tests.compare import assert_same_rows
from tests.llm.tables import table


class RecordingPipeline:
    """Test pipeline whose stages append their name to every text and record that they ran."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = str(folder / "docs")
        self.folder = folder / "stages"
        self.ran = []

    def add(self, rows):
        table(self.spark, rows).write.mode("append").parquet(self.source)

    def run(self, stage_names, failing=None):
        def make_stage(name):
            def append_suffix(spark, docs_df, data_dir):
                self.ran.append(name)
                suffix = F.raise_error("stopped") if name == failing else F.lit(name)
                return docs_df.withColumn("text", F.concat("text", suffix))

            return name, append_suffix

        docs_df = self.spark.read.parquet(self.source)
        stages = list(map(make_stage, stage_names))
        self.ran = []
        return run_with_checkpoints(
            docs_df, stages, "", [self.source], str(self.folder)
        )


@pytest.fixture
def chain(spark, tmp_path):
    return RecordingPipeline(spark, tmp_path)


def test_resume_runs_only_failed_and_downstream_stages(spark, chain):
    chain.add([(1, "é"), (2, None)])
    with pytest.raises(Exception, match="stopped"):
        chain.run("abc", failing="b")
    assert not list(chain.folder.glob("2-*"))
    assert_same_rows(chain.run("abc"), [(1, "éabc"), (2, None)])
    assert chain.ran == ["b", "c"]
    metrics_df = spark.read.json(f"{chain.folder}/receipts").select(
        "stage", "rows", "text_bytes"
    )
    assert_same_rows(metrics_df, [("a", 2, 3), ("b", 2, 4), ("c", 2, 5)])


def test_changed_stages_or_inputs_invalidate_checkpoints(chain):
    chain.add([(1, "")])
    chain.run("abc")
    assert_same_rows(chain.run("axc"), [(1, "axc")])
    assert chain.ran == ["x", "c"]
    chain.add([(2, "")])
    assert_same_rows(chain.run("abc"), [(1, "abc"), (2, "abc")])


def test_checkpoint_requires_output_and_completion_marker(chain):
    chain.add([(1, "")])
    chain.run("abcd")
    for output_dir in chain.folder.glob("[14]-*"):
        shutil.rmtree(output_dir)
    next(chain.folder.glob("receipts/3-*")).unlink()
    assert_same_rows(chain.run("abcd"), [(1, "abcd")])
    assert chain.ran == ["c", "d"]


def test_resumes_from_empty_checkpoint(chain):
    chain.add([])
    assert chain.run("ab").collect() == chain.run("ab").collect() == chain.ran == []
