"""Entry points that run the streaming jobs on replayed data.

Each replays stored tables through a job in micro-batches (three by default), restarting the query after every batch,
and returns the job's final output. To run a job on live directories, call it directly from `ingest` or `reports`.
"""

from pyspark.sql import DataFrame, SparkSession

from deskbook.storage.table import Table
from deskbook.streaming import ingest, reports
from deskbook.streaming.replay import ARCHIVED_FILES_TABLE, replay


def stream_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the archived CSV files through a landing directory, load each exactly once, and return the load log."""
    output_dir = replay(
        spark, source_dir, ingest.ingest_trade_files, [ARCHIVED_FILES_TABLE]
    )
    return Table(spark, f"{output_dir}/load_log").read()


def stream_clean_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the valid, deduplicated trades from the streamed trade book."""
    output_dir = replay(spark, source_dir, ingest.clean_trades, ["trading_books"])
    return Table(spark, f"{output_dir}/clean_trades").read()


def stream_hourly_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count bookings, amendments and cancellations per hour, including how many exceeded the freshness thresholds."""
    output_dir = replay(spark, source_dir, ingest.hourly_changes, ["trade_changes"])
    return Table(spark, f"{output_dir}/hourly_changes").read()


def stream_trade_vs_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each incoming trade from the two priced desks with that day's open and close."""
    output_dir = replay(spark, source_dir, reports.trade_vs_market, ["trading_books"])
    return Table(spark, f"{output_dir}/trade_vs_market").read()


def stream_fx_matched_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return same-day FX matches, each valued as soon as both its buy and sell have arrived."""
    output_dir = replay(spark, source_dir, reports.fx_matches, ["trading_books"])
    return Table(spark, f"{output_dir}/fx_matches").read()


def stream_pnl_by_desk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily and cumulative P&L by desk and ticker, updated as trades arrive."""
    output_dir = replay(spark, source_dir, reports.desk_pnl, ["trading_books"])
    return Table(spark, f"{output_dir}/pnl_by_desk").read()


def stream_pnl_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the allocation report, updated as trades, stock bars and FX bars arrive in two batches each."""
    source_tables = ["trading_books", "us_stock_metrics", "forex_metrics"]
    output_dir = replay(spark, source_dir, reports.allocation, source_tables, batches=2)
    return Table(spark, f"{output_dir}/pnl_vs_target").read()


def stream_trader_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each trader's drivers and signals, updated as trades arrive."""
    output_dir = replay(spark, source_dir, reports.trader_profiles, ["trading_books"])
    return Table(spark, f"{output_dir}/trader_drivers").read()


def stream_live_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each trader's positions, updated as trades are added, amended and cancelled."""
    output_dir = replay(spark, source_dir, reports.live_positions, ["trade_changes"])
    return Table(spark, f"{output_dir}/positions").read()
