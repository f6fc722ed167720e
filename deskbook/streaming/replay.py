"""Replay stored tables through a streaming job to test it on real data before deployment."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskbook.operators.parallel import run_in_parallel
from deskbook.sources.catalog import Sources
from deskbook.sources.csv_files import LINE_END, restore_files, read_lines_stream
from deskbook.sources.schemas import SCHEMAS
from deskbook.storage.files import FileSystemClient
from deskbook.storage.parquet import write_partitioned
from deskbook.storage.scratch import new_scratch_path

StreamingJob = Callable[[Sources, str, str | None], StreamingQuery]

ARCHIVED_FILES_TABLE = "trade_csv_lines"


class _ReplaySources(Sources):
    """Sources that stream from a landing directory, which is fed from the source tables one batch at a time."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__(spark, source_dir)
        self._landing = new_scratch_path(spark, "landing")
        self._mover = FileSystemClient(spark, self._landing)

    def watch(self, table: str) -> DataFrame:
        return self.spark.readStream.schema(SCHEMAS[table]).parquet(
            self._watched(table), recursiveFileLookup=True
        )

    def watch_trade_files(self) -> DataFrame:
        return read_lines_stream(
            self.spark, self._watched(ARCHIVED_FILES_TABLE), LINE_END
        )

    def cut(self, table: str, batches: int) -> None:
        """Split a table into staged batches.

        Rows are assigned round-robin, so every batch contains late data and related rows arrive in different batches.
        Archived CSV files are assigned by file name hash, so a file is never split.
        """
        df = self.read(table)
        staging_dir = f"{self._landing}/waiting/{table}"
        if table == ARCHIVED_FILES_TABLE:
            restore_files(
                df.selectExpr("*", f"pmod(xxhash64(file_name), {batches}) AS batch"),
                staging_dir,
                "batch",
            )
        else:
            batched_df = df.selectExpr(
                "*", f"monotonically_increasing_id() % {batches} AS batch"
            )
            write_partitioned(batched_df, "batch", staging_dir)
        self._mover.make_folder(self._watched(table))

    def land(self, table: str, batch_id: int) -> None:
        """Move a batch into the watched directory. An empty batch is written as an empty file so the job still runs."""
        staged_path = f"{self._landing}/waiting/{table}/batch={batch_id}"
        target_path = f"{self._watched(table)}/{batch_id}"
        if self._mover.exists(staged_path):
            self._mover.move(staged_path, target_path)
        elif table == ARCHIVED_FILES_TABLE:
            self._mover.create_text(target_path, "")
        else:
            self.read(table).limit(0).write.parquet(target_path)

    def _watched(self, table: str) -> str:
        return f"{self._landing}/watched/{table}"


def replay(
    spark: SparkSession,
    source_dir: str,
    job: StreamingJob,
    tables: Sequence[str],
    batches: int = 3,
) -> str:
    """Run a streaming job over the tables in batches and return the scratch directory containing its output.

    The job stops after each batch and restarts using only its persisted state.
    """
    sources = _ReplaySources(spark, source_dir)
    output_dir = new_scratch_path(spark, "replay")
    run_in_parallel(spark, *[partial(sources.cut, table, batches) for table in tables])
    for batch_id in range(batches):
        for table in tables:
            sources.land(table, batch_id)
        job(sources, output_dir, None).awaitTermination()
    return output_dir
