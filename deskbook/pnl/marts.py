"""P&L marts: daily P&L by desk and ticker, and each desk's share of P&L versus its target allocation."""

from pyspark.sql import DataFrame

from deskbook.domain import REGION
from deskbook.functions.columns import named_columns
from deskbook.functions.money import safe_divide
from deskbook.pnl.leg_totals import compute_leg_totals

_PORTFOLIO_EXECUTION_AGGS = {
    "portfolio_vs_open_performance": "avg(avg_vs_open_performance_pct)",
    "portfolio_vs_close_performance": "avg(avg_vs_close_performance_pct)",
    "portfolio_market_performance": "avg(avg_market_performance_pct)",
    "portfolio_relative_performance": "avg(avg_relative_performance_pct)",
    "total_best_price_trades": "sum(best_price_trades)",
    "total_worst_price_trades": "sum(worst_price_trades)",
    "total_middle_price_trades": "sum(middle_price_trades)",
}


def compute_daily_metrics(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute P&L and execution quality per desk, ticker and sell date. A pair usually counts twice, once per leg."""
    return derive_metrics_from_totals(compute_leg_totals(trades, bars))


def derive_metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the daily metrics from the sums and counts returned by `compute_leg_totals`."""
    return totals.selectExpr(
        "desk",
        "ticker",
        "trade_date",
        f"{REGION} AS region",
        "buy_ids AS total_trades",
        "if(quantity_count > 0, quantity_sum, NULL) AS total_quantity",
        "if(pnl_count > 0, pnl_sum, NULL) AS total_pnl_usd",
        f"{safe_divide('quantity_sum', 'quantity_count')} AS avg_trade_size",
        f"{safe_divide('pnl_sum', 'pnl_count')} AS avg_pnl_usd",
        "try_divide(vs_open_sum, 100D * vs_open_count) AS avg_vs_open_performance_pct",
        "try_divide(vs_close_sum, 100D * vs_close_count) AS avg_vs_close_performance_pct",
        "try_divide(market_sum, 100D * market_count) AS avg_market_performance_pct",
        "try_divide(relative_sum, 100D * relative_count) AS avg_relative_performance_pct",
        "best_count AS best_price_trades",
        "worst_count AS worst_price_trades",
        "middle_count AS middle_price_trades",
    )


def pnl_by_desk(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the daily metrics with cumulative P&L per desk and ticker."""
    return with_running_pnl(compute_daily_metrics(trades, bars))


def with_running_pnl(metrics: DataFrame) -> DataFrame:
    running_pnl_expr = "sum(total_pnl_usd) OVER (PARTITION BY ticker, desk ORDER BY trade_date) AS cumulative_pnl_usd"
    return metrics.selectExpr("*", running_pnl_expr)


def compute_portfolio_values(desk_pnl: DataFrame) -> DataFrame:
    """Aggregate desk P&L by date, desk and region. The performance columns weight each ticker equally."""
    grouped = desk_pnl.groupBy("trade_date", "desk", "region")
    return grouped.agg(
        *named_columns(
            portfolio_value_usd="sum(total_pnl_usd)", **_PORTFOLIO_EXECUTION_AGGS
        )
    )


def compute_firm_pnl(desk_pnl: DataFrame) -> DataFrame:
    """Compute firm-wide P&L per date."""
    return desk_pnl.groupBy("trade_date").agg(
        *named_columns(total_portfolio_value_usd="sum(total_pnl_usd)")
    )


def pnl_vs_target(desk_pnl: DataFrame, weights: DataFrame) -> DataFrame:
    """Compare each desk and region's share of daily P&L with its target allocation, returning one row per target.

    Groups with no target are omitted from the output but still count toward the daily total.
    """
    shares = compute_portfolio_values(desk_pnl).selectExpr(
        "*",
        "sum(portfolio_value_usd) OVER (PARTITION BY trade_date) AS total_portfolio_value_usd",
    )
    shares = shares.selectExpr(
        "*",
        f"{safe_divide('portfolio_value_usd', 'total_portfolio_value_usd')} AS actual_allocation",
    )
    return shares.join(weights, ["desk", "region"]).selectExpr(
        "trade_date",
        "desk",
        "region",
        "target_allocation",
        "portfolio_value_usd",
        "total_portfolio_value_usd",
        *_PORTFOLIO_EXECUTION_AGGS,
        "actual_allocation",
        "actual_allocation - target_allocation AS allocation_variance",
        """CASE WHEN actual_allocation > target_allocation THEN 'Overweight'
                WHEN actual_allocation < target_allocation THEN 'Underweight'
                ELSE 'On Target' END AS allocation_status""",
    )
