"""Daily mark-to-market P&L and its volatility for each equity trader, including open positions."""

from pyspark.sql import DataFrame

from deskbook.domain import IS_VALID_TRADE, IS_EQUITY_DESK
from deskbook.execution.market import get_daily_closes
from deskbook.functions.columns import aliased_exprs, named_columns, sum_columns
from deskbook.functions.money import AMOUNT_TYPE
from deskbook.operators.joins import skew_aware_join
from deskbook.operators.skew import get_shuffle_partitions
from deskbook.positions.valuation import FLOW_MEASURES
from deskbook.storage.scratch import materialize

# Maximum number of tasks that a trader's tickers are distributed across.
BUCKETS_PER_TRADER = 8


def compute_risk_adjusted_pnl(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each trader's P&L, daily volatility and Sharpe ratio over the market days since their first trade."""
    return (
        compute_daily_pnl(trades, bars)
        .groupBy("trader_name")
        .agg(
            *named_columns(
                market_days="count(*)",
                pnl_usd=f"CAST(sum(pnl) AS {AMOUNT_TYPE})",
                volatility_usd="if(min(pnl) < max(pnl), stddev_samp(pnl), if(count(*) > 1, 0D, NULL))",
            )
        )
        .selectExpr(
            "*",
            "try_divide(double(pnl_usd) / market_days, volatility_usd) AS sharpe_ratio",
        )
    )


def compute_daily_pnl(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each trader's mark-to-market `pnl` per market `day` (an integer index), starting from their first trade.

    Trades are valued at zero until their ticker's first close. Each ticker's closes are packed into one array with at
    most one element per day. Holdings are exploded into days only after repartitioning by trader, so the many
    position-day rows are aggregated locally, never shuffled.
    """
    fills = trades.filter(f"{IS_EQUITY_DESK} AND {IS_VALID_TRADE}")
    closes = materialize(get_daily_closes(bars.filter(IS_EQUITY_DESK)), "closes")
    calendar = _build_market_calendar(fills, closes)
    prev_quantity, prev_cash = (
        f"({name} - if(day = since, new_{name}, 0))" for name in ("quantity", "cash")
    )
    pnl_expr = f"{_market_value_expr('quantity', 'cash', 'day')} - {_market_value_expr(prev_quantity, prev_cash, 'day - 1')}"
    return (
        skew_aware_join(
            _build_holding_intervals(fills.join(calendar, "trade_date")),
            _forward_fill_closes(closes, calendar),
            ["ticker"],
            "left",
        )
        .selectExpr("*", f"pmod(xxhash64(ticker), {BUCKETS_PER_TRADER}) AS part")
        .repartition(get_shuffle_partitions(trades.sparkSession), "trader_name", "part")
        .selectExpr("*", "explode(sequence(since, until - 1)) AS day")
        .groupBy("trader_name", "day")
        .agg(*named_columns(pnl=f"sum({pnl_expr})"))
    )


def _market_value_expr(quantity: str, cash: str, day: str) -> str:
    return f"coalesce(CAST({quantity} * get(closes, {day} - first_close_day) + {cash} AS {AMOUNT_TYPE}), 0)"


def _build_market_calendar(fills: DataFrame, closes: DataFrame) -> DataFrame:
    """Map each date to the index of the first market `day` on or after it, with the market day count as `all_days`.

    Dates after the last market day are dropped.
    """
    dates = fills.selectExpr("trade_date", "0 AS is_open").union(
        closes.selectExpr("trade_date", "1")
    )
    indexed_dates = (
        dates.groupBy("trade_date")
        .agg(*named_columns(is_open="max(is_open)"))
        .selectExpr(
            "trade_date",
            "int(sum(is_open) OVER (ORDER BY trade_date)) - is_open AS day",
            "int(sum(is_open) OVER ()) AS all_days",
        )
    )
    return materialize(indexed_dates.filter("day < all_days"), "calendar")


def _build_holding_intervals(fills: DataFrame) -> DataFrame:
    """Return cumulative `quantity` and `cash` per trader and ticker for each [since, until) interval between trades."""
    group_key = ["trader_name", "ticker", "day", "all_days"]
    flow_exprs = {
        "new_quantity": FLOW_MEASURES["net_quantity"],
        "new_cash": FLOW_MEASURES["net_cash"],
    }
    window_spec = "OVER (PARTITION BY trader_name, ticker ORDER BY day)"
    return (
        fills.selectExpr(*group_key, *aliased_exprs(flow_exprs))
        .groupBy(*group_key)
        .agg(*sum_columns(flow_exprs))
        .selectExpr(
            "trader_name",
            "ticker",
            *flow_exprs,
            "day AS since",
            f"coalesce(lead(day) {window_spec}, all_days) AS until",
            f"sum(new_quantity) {window_spec} AS quantity",
            f"sum(new_cash) {window_spec} AS cash",
        )
    )


def _forward_fill_closes(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close into a `closes` array with one element per market day from `first_close_day`."""
    repeat_expr = "array_repeat(day_close, coalesce(lead(day) OVER (PARTITION BY ticker ORDER BY day), all_days) - day) AS run"
    repeated_closes = closes.join(calendar, "trade_date").selectExpr(
        "ticker", "day", repeat_expr
    )
    return repeated_closes.groupBy("ticker").agg(
        *named_columns(
            first_close_day="min(day)",
            closes="flatten(sort_array(collect_list(struct(day, run))).run)",
        )
    )
