"""Realised P&L using FIFO and moving average cost. Unlike matched P&L, both use each bought unit only once.

Both methods are usually computed sequentially, but here they are derived from running sums over a position's trades,
so a position of any size can be distributed across many tasks.
"""

from pyspark.sql import DataFrame

from deskbook.domain import IS_BUY, IS_SELL, IS_VALID_TRADE, SIDE_SIGN
from deskbook.functions.columns import named_columns
from deskbook.functions.money import AMOUNT_TYPE
from deskbook.operators.ordered import (
    LastNonNull,
    WindowFn,
    RunningSum,
    GroupTotal,
    apply_skew_aware_windows,
)

POSITION_KEY = ["desk", "trader_name", "ticker"]

_WINDOW_PARTITION_KEY = ["trader_name", "ticker", "desk"]
_TRADE_ORDER = ["trade_date", "trade_id", "trade_type", "price", "quantity"]


def match_fifo_lots(trades: DataFrame) -> DataFrame:
    """Return one row per FIFO-matched buy and sell, where the nth unit bought is matched to the nth unit sold."""
    return apply_skew_aware_windows(
        _select_valid_fills(trades), _WINDOW_PARTITION_KEY, _match_lots
    )


def compute_average_costs(trades: DataFrame) -> DataFrame:
    """Compute each position's trade count, final net_quantity, and moving-average average_cost and realized_pnl."""
    return apply_skew_aware_windows(
        _select_valid_fills(trades), _WINDOW_PARTITION_KEY, _compute_final_cost
    )


def _select_valid_fills(trades: DataFrame) -> DataFrame:
    return trades.filter(IS_VALID_TRADE).select(*POSITION_KEY, *_TRADE_ORDER)


def _match_lots(fills: DataFrame, over: WindowFn) -> DataFrame:
    """Match lots by overlapping cumulative quantity ranges. Each trade starts an interval with one buy and one sell."""
    running_totals = over(
        fills,
        _TRADE_ORDER,
        bought=RunningSum(f"if({IS_BUY}, quantity, 0)"),
        sold=RunningSum(f"if({IS_SELL}, quantity, 0)"),
    )
    lots = running_totals.selectExpr(
        "*", f"if({IS_BUY}, bought, sold) AS unit_to", "unit_to - quantity AS unit_from"
    )
    lot_struct = "struct(trade_id, trade_date, price, unit_to)"
    intervals = over(
        lots,
        ["unit_from", "trade_type"],
        buy=LastNonNull(f"if({IS_BUY}, {lot_struct}, NULL)"),
        sell=LastNonNull(f"if({IS_SELL}, {lot_struct}, NULL)"),
    )
    matched_quantity = "(least(buy.unit_to, sell.unit_to) - unit_from)"
    return intervals.filter(
        "buy.unit_to > unit_from AND sell.unit_to > unit_from"
    ).selectExpr(
        *POSITION_KEY,
        "buy.trade_id AS buy_trade_id",
        "sell.trade_id AS sell_trade_id",
        "buy.trade_date AS buy_date",
        "sell.trade_date AS sell_date",
        "buy.price AS buy_price",
        "sell.price AS sell_price",
        f"{matched_quantity} AS quantity",
        f"CAST((sell.price - buy.price) * {matched_quantity} AS {AMOUNT_TYPE}) AS pnl",
        "datediff(sell.trade_date, buy.trade_date) AS holding_days",
    )


def _compute_final_cost(fills: DataFrame, over: WindowFn) -> DataFrame:
    """Compute average cost and realised P&L from the remainder of the lots added since the position was last opened.

    A reduction closes the same fraction of every lot. The remaining fractions compound, so their product is computed as
    a running sum of logarithms in reverse trade order. Realised P&L is the total cash flow minus that of the remaining
    units. To preserve precision on large positions, only the closed portion of the final lots is valued in doubles, and
    prices are taken relative to the first trade's price.
    """
    signed_quantity = f"{SIDE_SIGN} * quantity"
    position_changes = over(
        fills,
        _TRADE_ORDER,
        held=RunningSum(signed_quantity),
        backwards=RunningSum("-1L"),
    ).selectExpr(
        *POSITION_KEY,
        "backwards",
        "price",
        f"{signed_quantity} AS change",
        "held - change AS before",
        "sign(held) != sign(before) AS opens",
        "CASE WHEN opens THEN held WHEN sign(change) = sign(held) THEN change ELSE 0L END AS added",
        """CASE WHEN opens OR added != 0 THEN 0D
                WHEN abs(change) < abs(held) THEN log1p(change / before)
                ELSE ln(held / before) END AS log_kept""",
    )
    reverse_totals = over(
        position_changes,
        ["backwards"],
        openings=RunningSum("if(opens, 1L, 0L)"),
        log_left=RunningSum("log_kept"),
        first_price=GroupTotal("if(backwards = -1, price, 0)"),
    )
    lots = reverse_totals.selectExpr(
        "*",
        "if(openings = int(opens), added, 0L) AS lot",
        "CAST(price - first_price AS decimal(18,4)) AS premium",
    )
    return lots.groupBy(*POSITION_KEY).agg(
        *named_columns(
            trades="count(*)",
            net_quantity="sum(change)",
            average_cost="try_divide(sum(lot * exp(log_left) * price), sum(lot * exp(log_left)))",
            realized_pnl="double(sum((lot - change) * premium)) + sum(lot * expm1(log_left) * premium)",
        )
    )
