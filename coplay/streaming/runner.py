"""Exactly-once merging of streaming micro-batches into persistent tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from coplay.sources.keyed_table import KeyedTable
from coplay.sources.workspace import scratch_scope

Progress = dict[str, int]


def is_batch_merged(table: KeyedTable, progress: Progress) -> bool:
    """Return whether the table has already committed the batch identified by ``progress``."""
    return table.progress.get("batch", -1) >= progress["batch"]


def run_merge_stream(
    table: KeyedTable,
    stream: DataFrame,
    merge_batch: Callable[[DataFrame, Progress], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Call ``merge_batch`` on each micro-batch, and return the table's rows when the stream ends.

    Args:
        merge_batch: Takes a micro-batch and the progress to record. It must commit to ``table``
            as its final step; it is not called again for a committed batch.
        interval: Processing-time trigger interval, such as "1 minute". By default the stream
            processes all available data and stops, and a later call resumes from the checkpoint.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = {"batch": batch_id}
        if not is_batch_merged(table, progress):
            with scratch_scope():
                merge_batch(batch, progress)
        elif output_mode == "update":
            # A replayed aggregation must be consumed for Spark to commit its state.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = writer.option("checkpointLocation", f"{table.path}/checkpoint")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
    return table.read()
