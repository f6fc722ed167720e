"""Job entry points for position reports."""

from pyspark.sql import DataFrame, SparkSession

from deskbook.pnl.cross_rates import compute_usd_rates
from deskbook.positions import currencies, lots, risk, swings, valuation
from deskbook.sources.catalog import Sources


def fifo_realized_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute realised P&L with FIFO lot matching, so each bought unit is matched to at most one sale."""
    return lots.match_fifo_lots(Sources(spark, source_dir).trades)


def average_cost_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each trader's final position, average cost and realised P&L using the moving average cost method."""
    return lots.compute_average_costs(Sources(spark, source_dir).trades)


def position_mark_to_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value each desk's daily position in each instrument at the close, including days without trades."""
    sources = Sources(spark, source_dir)
    return valuation.mark_to_market(sources.trades, sources.bars)


def exposure_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the USD exposure of open positions (not P&L) with target allocations and compute rebalancing amounts."""
    sources = Sources(spark, source_dir)
    marked_positions = valuation.mark_to_market(sources.trades, sources.bars)
    return valuation.compute_exposure_vs_target(
        marked_positions, compute_usd_rates(sources.fx_bars), sources.weights
    )


def currency_net_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the FX desk's daily open position per currency, netted across all currency pairs and valued in USD."""
    sources = Sources(spark, source_dir)
    return currencies.compute_net_currency_positions(
        sources.trades, compute_usd_rates(sources.fx_bars)
    )


def trader_risk_adjusted_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each equity trader's mark-to-market P&L, including open positions, relative to its daily volatility."""
    sources = Sources(spark, source_dir)
    return swings.compute_risk_adjusted_pnl(sources.trades, sources.equity_bars)


def trader_value_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the one-day 95% historical value at risk of each trader's open equity positions."""
    sources = Sources(spark, source_dir)
    return risk.compute_value_at_risk(sources.trades, sources.equity_bars)
