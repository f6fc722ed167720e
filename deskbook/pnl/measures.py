"""Additive measures used to aggregate desk P&L.

Each trade has two sets: TRADE_MEASURES describe its contribution to a buy/sell pair, and LEG_MEASURES describe the legs
of its id, which the report sums. A leg is a trade row joined to one bar for its trade date.
"""

from pyspark.sql import DataFrame

from deskbook.domain import BEST_PRICE, IS_BUY, MIDDLE_PRICE, WORST_PRICE
from deskbook.execution.market import add_execution_metrics
from deskbook.functions.columns import aliased_exprs
from deskbook.functions.money import AMOUNT_TYPE, basis_points, price_to_ticks
from deskbook.pnl.books import HAS_VALUE, WEIGHT, usd_pnl_expr

PERCENTAGE_COLUMNS = {
    "vs_open": "vs_open_performance_pct",
    "vs_close": "vs_close_performance_pct",
    "market": "market_daily_performance_pct",
    "relative": "relative_performance_pct",
}
PRICE_CLASSES = {"best": BEST_PRICE, "worst": WORST_PRICE, "middle": MIDDLE_PRICE}

TRADE_MEASURES = {
    "trades": "1L",
    "valued": f"if({HAS_VALUE}, 1L, 0L)",
    "weight": f"if({HAS_VALUE}, {WEIGHT}, 0L)",
    "value": f"coalesce(CAST({WEIGHT} * price AS {AMOUNT_TYPE}), 0)",
}

# Each row represents `legs` identical legs. Percentages are whole basis points, so sums do not depend on row order.
LEG_MEASURES = {
    "legs": "legs",
    "quantity_sum": "coalesce(quantity * legs, 0L)",
    "quantity_count": "if(quantity IS NULL, 0L, legs)",
    **{
        f"{name}_sum": f"coalesce({pct} * legs, 0D)"
        for name, pct in PERCENTAGE_COLUMNS.items()
    },
    **{
        f"{name}_count": f"if({pct} IS NULL, 0L, legs)"
        for name, pct in PERCENTAGE_COLUMNS.items()
    },
    **{
        f"{name}_count": f"if(price_performance = '{label}', legs, 0L)"
        for name, label in PRICE_CLASSES.items()
    },
}

# Pair aggregates, computed from each trade's TRADE_MEASURES, those of its partners (`other_*`), and the daily rates.
_PARTNER_PNL_EXPR = (
    f"if({IS_BUY}, -1, 1) * (value * other_weight - other_value * weight)"
)
PAIR_AGGREGATES = {
    "pairs": "sum(trades * other_trades * bars)",
    "valued_pairs": "sum(valued * other_valued * rates)",
    "pnl_usd": f"sum({usd_pnl_expr(_PARTNER_PNL_EXPR)})",
}

# Columns totaled per desk, ticker and sell date.
TOTAL_COLUMNS = [*LEG_MEASURES, "pnl_count", "pnl_sum", "buy_ids"]

# Number of buy ids that a book's sells on one day contribute to their ticker's row. If a sell has a leg, all its
# matched buys are counted. Otherwise, only buys that have their own leg are counted.
REPORTED_BUY_IDS_EXPR = "if(sell_legs > 0, buy_ids, buy_ids_with_legs)"


def with_measures(priced_trades: DataFrame, keys: list[str]) -> DataFrame:
    """Return `keys`, TRADE_MEASURES and LEG_MEASURES. The input must have day_open, day_close and a `legs` count."""
    tick_exprs = {
        name: price_to_ticks(name) for name in ("price", "day_open", "day_close")
    }
    trades_in_ticks = priced_trades.selectExpr(
        *keys,
        "quantity",
        "coalesce(legs, 0L) AS legs",
        *aliased_exprs(TRADE_MEASURES | tick_exprs),
    )
    return add_execution_metrics(trades_in_ticks, basis_points).selectExpr(
        *keys, *TRADE_MEASURES, *aliased_exprs(LEG_MEASURES)
    )
