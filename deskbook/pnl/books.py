"""Trade matching rules, and aggregations over matched pairs that avoid enumerating them.

A book groups the trades that can match each other: those with the same trader, ticker and desk, and for FX the same
trade date. Within a book, every buy matches every sell on the same or a later date; matching does not consume quantity.
The number of pairs is therefore quadratic, but sums over pairs factor into sums over each side:

    sum of (sell price - buy price) * buy quantity  =  sell value * buy weight - buy value * sell weight

where weight is the quantity for a buy and 1 for a sell, and value is weight times price.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from deskbook.domain import (
    HAS_VALID_SIDE,
    IS_BUY,
    IS_SELL,
    IS_EQUITY_DESK,
    IS_FX_DESK,
    IS_PRICED_DESK,
)
from deskbook.execution.market import BAR_KEY
from deskbook.functions.columns import (
    aliased_exprs,
    all_not_null,
    named_columns,
    sum_columns,
)
from deskbook.functions.money import USD, multiply_by_rate
from deskbook.operators.joins import skew_aware_join

# Put the most selective column first, since Spark's fast sort prefix comparison only uses the leading column.
BOOK_KEY = ["trader_name", "ticker", "desk", "match_day"]
DESK_TRADE_KEY = ["trade_id", "desk"]

# A downstream join on desk would add its own not-null filter. Including it here keeps plans identical for shuffle reuse.
IS_MATCHABLE = f"{IS_PRICED_DESK} AND {HAS_VALID_SIDE} AND {all_not_null('desk', 'trader_name', 'ticker', 'trade_date')}"
WEIGHT = f"if({IS_BUY}, quantity, 1L)"
HAS_VALUE = f"price IS NOT NULL AND {WEIGHT} IS NOT NULL"
PAIRED_PNL_EXPR = "sell_value * buy_weight - buy_value * sell_weight"

# Placeholder match_day for books that span all dates.
_SENTINEL_DATE = "DATE '1970-01-01'"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def match_day_expr(fx_overnight: bool = False) -> str:
    return (
        _SENTINEL_DATE
        if fx_overnight
        else f"if({IS_FX_DESK}, trade_date, {_SENTINEL_DATE})"
    )


def select_matchable_trades(trades: DataFrame, fx_overnight: bool = False) -> DataFrame:
    """Return matchable trades with all BOOK_KEY columns. `fx_overnight` also allows FX trades to match across days."""
    return trades.filter(IS_MATCHABLE).selectExpr(
        "*", f"{match_day_expr(fx_overnight)} AS match_day"
    )


def aggregate_daily_sides(sides: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum measures by book, date and side, reducing even a skewed book to at most two rows per calendar day."""
    return sides.groupBy(*BOOK_KEY, "trade_date", "trade_type").agg(
        *sum_columns(measures)
    )


def match_sells_to_buy_totals(
    sides: DataFrame,
    measures: Sequence[str],
    rank_measure: str,
    add_measures: Callable[[DataFrame], DataFrame] = lambda df: df,
    partition_keys: Sequence[str] = BOOK_KEY,
) -> DataFrame:
    """Return each matched sell row with its own `sell_<measure>` and `buy_<measure>` summed over its matching buys.

    `first_of_day` flags one sell row per book and date, one with the highest `rank_measure`. The input must already be
    partitioned by `partition_keys`, so skewed books must be pre-aggregated with `aggregate_daily_sides`. Row-level
    measures from `add_measures` are added after the sort, which keeps them out of it.
    """
    order_cols = ["trade_date", "trade_type"]
    window_spec = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order_cols)}, {rank_measure} DESC"
    # Sort explicitly to keep the window function arguments, a second copy of every measure, out of the sort.
    sorted_df = sides.sortWithinPartitions(
        *partition_keys, *order_cols, desc(rank_measure)
    )
    running_totals = add_measures(sorted_df).selectExpr(
        *BOOK_KEY,
        *order_cols,
        f"NOT ({' AND '.join(f'{name} <=> lag({name}) OVER ({window_spec})' for name in order_cols)}) AS first_of_day",
        *[f"{name} AS sell_{name}" for name in measures],
        *[
            f"sum(if({IS_BUY}, {name}, NULL)) OVER ({window_spec} {_CUMULATIVE_FRAME}) AS buy_{name}"
            for name in measures
        ],
    )
    return running_totals.filter(f"{IS_SELL} AND buy_{measures[0]} IS NOT NULL").drop(
        "trade_type"
    )


def aggregate_sell_days(sides: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Apply `match_sells_to_buy_totals` to daily totals, returning one row per book and date with matched sells."""
    daily_totals = aggregate_daily_sides(sides, measures).repartition(*BOOK_KEY)
    return match_sells_to_buy_totals(daily_totals, measures, measures[0]).drop(
        "first_of_day"
    )


def select_valued_sides(trades: DataFrame) -> DataFrame:
    """Return matchable trades with a non-null price and weight, adding the `trades`, `weight` and `value` measures."""
    measures = {"trades": "1L", "weight": WEIGHT, "value": f"{WEIGHT} * price"}
    return (
        select_matchable_trades(trades)
        .filter(HAS_VALUE)
        .selectExpr("*", *aliased_exprs(measures))
    )


def join_daily_rates(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Join daily FX rate aggregates, which determine how many times each matched pair counts and at which rates.

    An FX match counts once per bar on its date, so FX rows with no bar are dropped. An equity match counts once, at
    rate 1. Adds the counts `bars`, `rates`, `positive_rates` and `negative_rates`, plus `rate_sum` for `usd_pnl_expr`.
    """
    rate_aggs = {
        "bars": "count(*)",
        "rates": "count(day_close)",
        "positive_rates": "count_if(day_close > 0)",
        "negative_rates": "count_if(day_close < 0)",
        "rate_sum": "sum(day_close)",
    }
    daily_rates = (
        bars.filter(IS_FX_DESK).groupBy(*BAR_KEY).agg(*named_columns(**rate_aggs))
    )
    joined_df = skew_aware_join(df, daily_rates, BAR_KEY, "left").filter(
        f"{IS_EQUITY_DESK} OR bars IS NOT NULL"
    )
    return joined_df.fillna(
        {"bars": 1, "rates": 1, "positive_rates": 1, "negative_rates": 0}
    )


def usd_pnl_expr(pnl: str, rate: str = "rate_sum") -> str:
    """Return the SQL expression for reported USD P&L. FX P&L is multiplied by the close regardless of quote direction."""
    return f"if({IS_FX_DESK}, {multiply_by_rate(pnl, rate)}, CAST({pnl} AS {USD}))"
