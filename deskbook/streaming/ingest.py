"""Streaming ingestion jobs: CSV trade file loading, trade validation, and change feed monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskbook.domain import IS_VALID_TRADE, TRADE_ERROR_HOURS, TRADE_WARN_HOURS
from deskbook.functions.columns import named_columns
from deskbook.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    utc_hour_start,
    micros_to_seconds,
)
from deskbook.operators.copies import deduplicate_rows
from deskbook.operators.joins import semi_join
from deskbook.operators.parallel import run_in_parallel
from deskbook.quality.rules import failed_trade_checks_expr
from deskbook.sources import csv_files
from deskbook.sources.catalog import Sources
from deskbook.storage.partitions import date_partition_expr, utc_day_partition_expr
from deskbook.storage.table import Table
from deskbook.streaming.runner import REFRESH_INTERVAL, start_foreach_batch


def ingest_trade_files(
    sources: Sources, output_dir: str, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Load each incoming CSV file exactly once into the `trades`, `quarantine` and `load_log` tables."""
    trades_table = Table(sources.spark, f"{output_dir}/trades")
    quarantine_table = Table(sources.spark, f"{output_dir}/quarantine")
    load_log_table = Table(sources.spark, f"{output_dir}/load_log")

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = csv_files.parse_trade_lines(lines_df)
        run_in_parallel(
            sources.spark,
            lambda: trades_table.append(
                csv_files.select_loaded_trades(parsed_df), batch=batch_id
            ),
            lambda: quarantine_table.append(
                csv_files.rejected_lines(parsed_df), batch=batch_id
            ),
        )
        # Write the load log last so that it only lists fully committed files.
        load_log_table.append(csv_files.build_load_log(parsed_df), batch=batch_id)

    return start_foreach_batch(
        sources.watch_trade_files(),
        output_dir,
        interval,
        process_batch,
        reads_once=True,
    )


def clean_trades(
    sources: Sources, output_dir: str, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Append deduplicated valid trades to `clean_trades` and invalid trades to `quarantine`.

    Duplicates of valid trades are dropped no matter how late they arrive.
    """
    clean_table = Table(
        sources.spark,
        f"{output_dir}/clean_trades",
        partition=date_partition_expr("trade_date"),
    )
    quarantine_table = Table(sources.spark, f"{output_dir}/quarantine")

    def append_valid_trades(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(IS_VALID_TRADE)
        existing_df = clean_table.read_near(valid_df) if clean_table.exists() else None
        clean_table.append(
            deduplicate_rows(valid_df, ["trade_id"], existing_df), batch=batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(f"NOT ({IS_VALID_TRADE})").selectExpr(
            "*", f"{failed_trade_checks_expr()} AS failed_checks"
        )
        run_in_parallel(
            sources.spark,
            lambda: append_valid_trades(batch_df, batch_id),
            lambda: quarantine_table.append(invalid_df, batch=batch_id),
        )

    return start_foreach_batch(
        sources.watch("trading_books"), output_dir, interval, process_batch
    )


def hourly_changes(
    sources: Sources, output_dir: str, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain `hourly_changes`: change counts by hour and type, including how many exceeded the freshness thresholds.

    A redelivered change falls in the same hour as the original, so only the hours present in a batch are recomputed.
    """
    deliveries_table = Table(
        sources.spark,
        f"{output_dir}/deliveries",
        partition=utc_day_partition_expr("hour_start"),
    )
    hourly_table = Table(sources.spark, f"{output_dir}/hourly_changes", ["hour_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = batch_df.selectExpr(
            f"{utc_hour_start('changed_at')} AS hour_start",
            "change_type",
            "change_id",
            f"{micros_between('changed_at', 'received_at')} AS delay",
        )
        deliveries_table.append(deliveries_df, batch=batch_id)
        hourly_table.upsert(
            _count_hourly_changes(
                semi_join(
                    deliveries_table.read_near(deliveries_df),
                    deliveries_df,
                    ["hour_start"],
                )
            ),
            batch=batch_id,
        )

    return start_foreach_batch(
        sources.watch("trade_changes"), output_dir, interval, process_batch
    )


def _count_hourly_changes(deliveries_df: DataFrame) -> DataFrame:
    thresholds = (TRADE_WARN_HOURS, TRADE_ERROR_HOURS)
    late_counts = {
        f"over_{hours}_hours": f"count_if(delay > {hours * MICROS_PER_HOUR})"
        for hours in thresholds
    }
    aggregations = named_columns(
        changes="count(*)",
        **late_counts,
        max_delay_seconds=micros_to_seconds("max(delay)"),
    )
    return (
        deliveries_df.distinct().groupBy("hour_start", "change_type").agg(*aggregations)
    )
