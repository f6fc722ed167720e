"""Execution quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from deskbook.domain import IS_EQUITY_DESK, IS_FX_DESK
from deskbook.execution import market, reports, styles
from deskbook.notes.lexicon import Lexicon
from deskbook.sources.catalog import Sources
from deskbook.storage.scratch import resolve_output_path
from deskbook.storage.table import Table


def equity_trade_vs_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each equity trade, matched or unmatched, with the same day's open and close."""
    sources = Sources(spark, source_dir)
    return market.compare_with_market(
        sources.trades.filter(IS_EQUITY_DESK), sources.equity_bars
    )


def fx_trade_vs_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each FX trade, matched or unmatched, with the same day's opening and closing rates."""
    sources = Sources(spark, source_dir)
    return market.compare_with_market(
        sources.trades.filter(IS_FX_DESK), sources.fx_bars
    )


def trade_vs_last_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each trade with the last known close, so that trades on days without a bar are not dropped."""
    sources = Sources(spark, source_dir)
    return market.compare_with_last_close(sources.trades, sources.bars)


def execution_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank traders within each desk by median performance against the close, which is robust to data entry errors."""
    sources = Sources(spark, source_dir)
    return reports.build_scorecard(sources.trades, sources.bars)


def volume_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the equity desk's share of each stock's daily volume, an indicator of potential market impact."""
    sources = Sources(spark, source_dir)
    return reports.compute_volume_participation(sources.trades, sources.equity_bars)


def approx_execution_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of execution quality per desk and ticker."""
    sources = Sources(spark, source_dir)
    return reports.estimate_edge_quantiles(sources.trades, sources.bars)


def execution_cost_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress performance against the open on trade size and the daily market move, per instrument."""
    sources = Sources(spark, source_dir)
    return reports.fit_cost_regression(sources.trades, sources.bars)


def trader_style_clusters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster traders into four styles by side, execution quality and trade driver, and write `style_centres`."""
    sources = Sources(spark, source_dir)
    lexicon = Lexicon.of(sources, "signal_phrases", "driver_terms")
    trader_styles = styles.assign_styles(
        styles.trader_shares(sources.trades, sources.bars, lexicon)
    )
    Table(spark, f"{resolve_output_path(spark, output_dir)}/style_centres").replace(
        styles.compute_style_centroids(trader_styles)
    )
    return trader_styles
