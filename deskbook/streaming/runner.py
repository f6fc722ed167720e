"""Start checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskbook.storage.scratch import scratch_scope

REFRESH_INTERVAL = "1 minute"


def start_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    interval: str | None,
    process_batch: Callable[[DataFrame, int], None],
    reads_once: bool = False,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID, checkpointing under `output_dir`.

    Without an `interval`, the query processes all available data and then stops, which suits scheduled runs. Each
    batch is cached unless `reads_once` indicates that `process_batch` reads it only once.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df if reads_once else batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/progress"
    ).foreachBatch(process_batch_with_cleanup)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
