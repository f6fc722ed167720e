"""Ingestion jobs for manually maintained files."""

from pyspark.sql import DataFrame, SparkSession

from deskbook.sources import csv_files
from deskbook.sources.catalog import Sources
from deskbook.sources.seeds import with_archived_trades
from deskbook.storage.scratch import resolve_output_path


def load_trade_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files in the `trade_files` directory into `trades`, and write malformed lines to `quarantine`."""
    lines = csv_files.read_lines(spark, Sources(spark, source_dir).trade_files)
    return csv_files.store_trade_lines(lines, resolve_output_path(spark, output_dir))


def seed_trades_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the CSV files archived in the table `trade_csv_lines`, and load them as `load_trade_files` does."""
    restored_path = with_archived_trades(Sources(spark, source_dir)).location(
        "trading_books"
    )
    lines = csv_files.read_lines(spark, restored_path, csv_files.LINE_END)
    return csv_files.store_trade_lines(lines, resolve_output_path(spark, output_dir))
