"""Parquet writer settings and helpers shared by all tables."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Maximum number of partition directories a task writes to concurrently.
MAX_OPEN_FILES = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_active_write_counts: Counter[SparkSession] = Counter()
_setting_lock = Lock()

# Attempting dictionary encoding on these high-cardinality columns costs about a quarter of the trade book's write time.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in ("trade_id", "price", "notes")
}


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a zstd-compressed Parquet writer that fails if the output path already exists."""
    return rows.write.format("parquet").options(
        compression="zstd", **_NO_DICTIONARY_OPTIONS
    )


def write_partitioned(rows: DataFrame, partition_column: str, path: str) -> None:
    """Write Parquet partitioned by a low-cardinality column. Tasks keep one file open per partition to avoid a sort."""
    with _enable_concurrent_writers(rows.sparkSession):
        parquet_writer(rows).partitionBy(partition_column).save(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, which Spark only supports as a session-level setting.

    A value already set on the session takes precedence. Otherwise the override is unset when the last write finishes.
    """
    with _setting_lock:
        if (
            owns_setting := spark in _active_write_counts
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            # Add one because Spark falls back to sorting as soon as the limit is reached.
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES + 1)
            _active_write_counts[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _setting_lock:
                _active_write_counts[spark] -= 1
                if not _active_write_counts[spark]:
                    del _active_write_counts[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
