"""Matched P&L jobs. The models published to the warehouse are in `deskbook.plans.jobs`."""

from pyspark.sql import DataFrame, SparkSession

from deskbook.domain import IS_EQUITY_DESK, IS_FX_DESK
from deskbook.pnl import detail, marts, pairs, reports
from deskbook.pnl.cross_rates import compute_usd_rates
from deskbook.sources.catalog import Sources


def equity_trade_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match equity buys to sells by the same trader in the same ticker, on the same day or later."""
    return pairs.match_trades(Sources(spark, source_dir).trades.filter(IS_EQUITY_DESK))


def fx_trade_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match FX buys to sells on trader, currency pair and day, whether or not a rate is available."""
    return pairs.match_trades(Sources(spark, source_dir).trades.filter(IS_FX_DESK))


def equity_matched_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the P&L of each matched equity pair as the price difference times the buy quantity."""
    return pairs.compute_equity_pair_pnl(Sources(spark, source_dir).trades)


def fx_matched_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the P&L of each same-day FX buy/sell pair, valued at the day's closing rate."""
    sources = Sources(spark, source_dir)
    return pairs.fx_pairs(sources.trades, sources.fx_bars)


def fx_overnight_matched_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute hypothetical FX P&L where buys also match sells on later days, as on the equity desk."""
    sources = Sources(spark, source_dir)
    return pairs.fx_pairs(sources.trades, sources.fx_bars, overnight=True)


def trade_pnl_keep_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute trade-level P&L for all equity and FX trades, including those with no bar or matching trade."""
    sources = Sources(spark, source_dir)
    return detail.compute_trade_pnl(sources.trades, sources.bars, keep_unmatched=True)


def pnl_by_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate trade-level P&L by trade id. Unlike the detail rows, the output does not fan out for large books."""
    sources = Sources(spark, source_dir)
    return detail.aggregate_pnl_by_trade_id(sources.trades, sources.bars)


def daily_desk_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute P&L and execution quality per desk, ticker and day directly from the sources, without running totals."""
    sources = Sources(spark, source_dir)
    return marts.compute_daily_metrics(sources.trades, sources.bars)


def portfolio_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily P&L and execution quality per desk and region, including those with no target allocation."""
    return marts.compute_portfolio_values(daily_desk_metrics(spark, source_dir))


def total_portfolio_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute firm-wide P&L per day."""
    return marts.compute_firm_pnl(daily_desk_metrics(spark, source_dir))


def pnl_period_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up monthly P&L by desk and region, with subtotals and a firm-wide total."""
    return reports.compute_period_rollup(daily_desk_metrics(spark, source_dir))


def pnl_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the maximum drawdown of cumulative P&L, and its recovery date, per desk and ticker."""
    sources = Sources(spark, source_dir)
    return reports.compute_max_drawdowns(
        marts.pnl_by_desk(sources.trades, sources.bars)
    )


def allocation_status_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how long each desk and region stayed overweight, underweight or on target."""
    weights = Sources(spark, source_dir).weights
    return reports.find_status_streaks(
        marts.pnl_vs_target(daily_desk_metrics(spark, source_dir), weights)
    )


def pnl_target_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the allocation report with desk P&L: groups with no target are dropped, and those with several repeat."""
    return reports.compute_target_coverage(
        daily_desk_metrics(spark, source_dir), Sources(spark, source_dir).weights
    )


def trader_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten traders by matched P&L per desk and month."""
    sources = Sources(spark, source_dir)
    return reports.build_leaderboard(sources.trades, sources.fx_bars)


def pnl_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each trader's monthly equity P&L to market movement and execution quality."""
    sources = Sources(spark, source_dir)
    return reports.compute_pnl_attribution(sources.trades, sources.equity_bars)


def fx_usd_cross_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily USD rate of every quoted currency, using any number of intermediate currencies."""
    return compute_usd_rates(Sources(spark, source_dir).fx_bars)


def fx_pnl_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert FX P&L to USD from the currency it was earned in, alongside the figure reported by the marts."""
    sources = Sources(spark, source_dir)
    return reports.compute_pnl_by_currency(
        sources.trades, sources.fx_bars, compute_usd_rates(sources.fx_bars)
    )
