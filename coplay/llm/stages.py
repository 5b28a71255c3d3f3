"""Run pipeline stages with checkpoints so that a later Spark application can resume the run.

Each stage writes to a new directory and then publishes a commit marker that identifies it. The
marker's name contains a hash of the input files and of all stages up to this one. As a result,
partial or stale output is never read, and nothing needs to be overwritten.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coplay.session import step_settings
from coplay.sources import files
from coplay.sources.workspace import scratch_scope

log = logging.getLogger(__name__)

# A stage name and a transform that takes the session, the current documents and the input directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_with_checkpoints(
    docs: DataFrame,
    stages: Sequence[Stage],
    data_dir: str,
    source_paths: Sequence[str],
    folder: str,
) -> DataFrame:
    """Run the stages, resuming after the latest completed checkpoint in ``folder``.

    Each commit marker is a JSON file in ``receipts`` that also records the stage's output ``rows``
    and ``text_bytes``. Outputs can safely be deleted between runs; only the latest one is needed.

    Args:
        source_paths: Paths of all tables that the stages read. Changing any of these tables, or the
            names or order of the stages, invalidates checkpoints. Code changes are not detected.
    """
    spark = docs.sparkSession
    marker_dir = f"{folder}/receipts"
    lineage = [files.fingerprint(spark, path) for path in source_paths]
    checkpoint_keys = []
    for number, (name, _) in enumerate(stages, 1):
        lineage.append(name)
        checkpoint_keys.append(
            f"{number}-{name}-{sha256(json.dumps(lineage).encode()).hexdigest()[:16]}"
        )

    outputs = (
        name.removesuffix(".json") for name in files.list_names(spark, marker_dir)
    )
    checkpoints = {
        output.rpartition("-")[0]: f"{folder}/{output}"
        for output in outputs
        if files.exists(spark, f"{folder}/{output}")
    }
    num_completed = max(
        (n for n, key in enumerate(checkpoint_keys, 1) if key in checkpoints), default=0
    )
    if num_completed:
        log.info("going on after the stage %s", stages[num_completed - 1][0])
        docs = spark.read.parquet(checkpoints[checkpoint_keys[num_completed - 1]])

    for (name, transform), key in zip(
        stages[num_completed:], checkpoint_keys[num_completed:]
    ):
        with scratch_scope():
            output, metrics = _write_stage_output(
                transform(spark, docs, data_dir), folder, key
            )
        marker = json.dumps({"stage": name, **metrics})
        files.publish_text(spark, marker_dir, f"{output.name}.json", marker)
        log.info("finished %s", marker)
        docs = spark.read.parquet(output.path)
    return docs


def _write_stage_output(
    docs: DataFrame, parent_dir: str, prefix: str
) -> tuple[files.OwnFolder, dict[str, int]]:
    """Write documents to a new directory and return it with its metrics. Delete it on failure."""
    output = files.OwnFolder(docs.sparkSession, parent_dir, prefix)
    observation = Observation()
    text_bytes = F.zeroifnull(F.sum(F.octet_length("text"))).alias("text_bytes")
    try:
        observed_docs = docs.observe(
            observation, F.count("*").alias("rows"), text_bytes
        )
        with step_settings(docs.sparkSession):
            observed_docs.write.mode("append").parquet(output.path)
    except Exception:
        output.remove()
        raise
    return output, observation.get
