"""Compare trades with market bars. `bars` always has the schema returned by `staging.union_market_bars`."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from deskbook.domain import (
    BEST_PRICE,
    HAS_VALID_SIDE,
    IS_BUY,
    MIDDLE_PRICE,
    IS_PRICED_DESK,
    SIDE_SIGN,
    VS_CLOSE_LABELS,
    VS_OPEN_LABELS,
    WORST_PRICE,
)
from deskbook.functions.columns import aliased_exprs, all_not_null, named_columns
from deskbook.functions.money import safe_divide, rounded_percent
from deskbook.operators.joins import skew_aware_join

INSTRUMENT_KEY = ["desk", "ticker"]
BAR_KEY = ["ticker", "trade_date", "desk"]


def compare_with_market(
    trades: DataFrame, bars: DataFrame, keep_without_bar: bool = False
) -> DataFrame:
    """Join trades to same-day bars and add execution quality percentages and labels.

    `trades` may be a streaming DataFrame. Duplicate bars produce one output row each.
    """
    return add_execution_metrics(
        join_daily_prices(trades, bars, keep_without_bar)
    ).withColumnRenamed("price", "trade_price")


def join_daily_prices(
    trades: DataFrame, bars: DataFrame, keep_without_bar: bool = False
) -> DataFrame:
    """Return one row per trade and same-day bar, with the bar's day_open and day_close."""
    joined = trades.filter(IS_PRICED_DESK).join(
        bars, BAR_KEY, "left" if keep_without_bar else "inner"
    )
    return joined.select(*trades.columns, "day_open", "day_close")


def add_execution_metrics(
    priced_trades: DataFrame, percent_fn: Callable[[str, str], str] = rounded_percent
) -> DataFrame:
    """Add performance percentages and labels. Requires trade_type, price, day_open and day_close.

    An edge is the price improvement over a market benchmark. Relative performance measures a buy against the close
    and a sell against the open.
    """
    edge_template = "CASE trade_type WHEN 'BUY' THEN day_{0} - price WHEN 'SELL' THEN price - day_{0} END AS {0}_edge"
    with_edges = priced_trades.selectExpr(
        "*",
        f"{HAS_VALID_SIDE} AS has_side",
        edge_template.format("open"),
        edge_template.format("close"),
    )
    metric_exprs = {
        "vs_open_performance_pct": percent_fn("open_edge", "day_open"),
        "vs_close_performance_pct": percent_fn("close_edge", "day_close"),
        "market_daily_performance_pct": percent_fn(
            "(day_close - day_open)", "day_open"
        ),
        "vs_open_price": _edge_label_expr(["open_edge"], *VS_OPEN_LABELS),
        "vs_close_price": _edge_label_expr(["close_edge"], *VS_CLOSE_LABELS),
        "price_performance": _edge_label_expr(
            ["open_edge", "close_edge"], BEST_PRICE, WORST_PRICE, MIDDLE_PRICE
        ),
        "relative_performance_pct": percent_fn(
            f"if({IS_BUY}, close_edge, open_edge)", f"if({IS_BUY}, price, day_open)"
        ),
    }
    return with_edges.selectExpr(*priced_trades.columns, *aliased_exprs(metric_exprs))


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the highest positive day_close per desk, ticker and day, so that duplicate bars cannot fan out a join."""
    valid_bars = bars.filter("day_close > 0 AND ticker IS NOT NULL")
    return valid_bars.groupBy(*BAR_KEY).agg(*named_columns(day_close="max(day_close)"))


def compare_with_last_close(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each equity and FX trade with the latest close on or before its trade date.

    The as-of lookup runs on distinct days, at most two rows per ticker and calendar day, and is joined back.
    """
    trades = trades.filter(IS_PRICED_DESK)
    trade_dates = trades.filter(all_not_null(*BAR_KEY)).select(*BAR_KEY).distinct()
    timeline = trade_dates.unionByName(get_daily_closes(bars), allowMissingColumns=True)
    window_clause = "IGNORE NULLS OVER (PARTITION BY ticker, desk ORDER BY trade_date)"
    last_closes = timeline.selectExpr(
        "*",
        f"last(if(day_close IS NULL, NULL, trade_date)) {window_clause} AS bar_date",
        f"last(day_close) {window_clause} AS last_close",
    ).filter("day_close IS NULL")
    return skew_aware_join(trades, last_closes, BAR_KEY, "left").selectExpr(
        "trade_id",
        "trade_date",
        "trader_name",
        "desk",
        "ticker",
        "trade_type",
        "price",
        "bar_date",
        "last_close",
        "datediff(trade_date, bar_date) AS age_days",
        f"{safe_divide(f'100 * {SIDE_SIGN} * (last_close - price)', 'last_close')} AS vs_last_close_pct",
    )


def _edge_label_expr(
    edge_cols: list[str], better_label: str, worse_label: str, neutral_label: str
) -> str:
    return f"""
        CASE WHEN {" AND ".join(f"{edge} > 0" for edge in edge_cols)} THEN '{better_label}'
             WHEN {" AND ".join(f"{edge} < 0" for edge in edge_cols)} THEN '{worse_label}'
             WHEN has_side THEN '{neutral_label}' END"""
