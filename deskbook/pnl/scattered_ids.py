"""Desk P&L contributions from trade ids that appear in multiple books.

Legs join to pairs on id alone, so each pair of a multi-book id is attributed to every ticker in which that id has a
leg. Pairs and legs are both pre-aggregated per id before the join, so even a placeholder id that covers a third of all
rows produces at most one row per ticker and day.
"""

from functools import reduce

from pyspark.sql import DataFrame

from deskbook.domain import IS_BUY, IS_SELL
from deskbook.execution.market import BAR_KEY
from deskbook.functions.columns import aliased_exprs, named_columns, sum_columns
from deskbook.functions.money import multiply_usd
from deskbook.operators.joins import skew_aware_join, semi_join
from deskbook.pnl import books
from deskbook.pnl.books import BOOK_KEY, IS_MATCHABLE, DESK_TRADE_KEY
from deskbook.pnl.measures import (
    LEG_MEASURES,
    TRADE_MEASURES,
    PAIR_AGGREGATES,
    REPORTED_BUY_IDS_EXPR,
)
from deskbook.storage.scratch import materialize_all

_BOOK_DAY_KEY = [*BOOK_KEY, "trade_date"]
_SELLER_SET_KEY = ["desk", "sellers"]


def compute_multi_book_totals(
    multi_book_trades: DataFrame, sides: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return adjustment rows to add to the totals of `sides`, which includes `multi_book_trades` without legs or ids."""
    matchable = multi_book_trades.filter(IS_MATCHABLE)
    sells = matchable.filter(IS_SELL).select(*_BOOK_DAY_KEY, "trade_id")
    # Fingerprint the set of multi-book sell ids per book and day. Identical sets map to the same tickers.
    fingerprint_expr = "struct(min(trade_id) AS least, max(trade_id) AS greatest, bit_xor(xxhash64(trade_id)) AS checksum)"
    seller_sets = sells.groupBy(*_BOOK_DAY_KEY).agg(
        *named_columns(sellers=fingerprint_expr)
    )
    sell_days = books.aggregate_sell_days(
        semi_join(sides, matchable, BOOK_KEY),
        [*TRADE_MEASURES, "legs", "ids", "ids_with_legs"],
    )
    legs = (
        multi_book_trades.filter("first_in_book AND legs > 0")
        .groupBy(*DESK_TRADE_KEY, "ticker")
        .agg(*sum_columns(LEG_MEASURES))
    )
    seller_ids = (
        skew_aware_join(sells, seller_sets, _BOOK_DAY_KEY)
        .select("sellers", *DESK_TRADE_KEY)
        .distinct()
    )
    seller_tickers = (
        seller_ids.join(legs, DESK_TRADE_KEY)
        .select(*_SELLER_SET_KEY, "ticker")
        .distinct()
    )
    sell_days = books.join_daily_rates(sell_days, bars).join(
        seller_sets, _BOOK_DAY_KEY, "left"
    )
    sell_days, legs, seller_tickers = materialize_all(
        [sell_days, legs, seller_tickers], "scattered-ids"
    )
    matched = _join_sell_days(matchable, sell_days)
    buy_ids = _count_single_book_buy_ids(sell_days, seller_tickers).unionByName(
        _count_multi_book_buy_ids(matched.filter(IS_BUY), legs, seller_tickers)
    )
    return _compute_leg_contributions(matched, legs).unionByName(
        buy_ids, allowMissingColumns=True
    )


def _join_sell_days(bookings: DataFrame, sell_days: DataFrame) -> DataFrame:
    """Join each buy to its book's sell days on or after its trade date, and each sell to its own day.

    The opposite side's TRADE_MEASURES are added as `other_<measure>`. Sells exclude buys with the same trade id,
    because those pairs are counted on the buy side.
    """
    trade_measures = bookings.selectExpr(
        *BOOK_KEY,
        "trade_id",
        "trade_type",
        "trade_date AS own_date",
        *TRADE_MEASURES,
        *[f"buy_{name} AS same_{name}" for name in TRADE_MEASURES],
    )
    matched = trade_measures.join(sell_days, BOOK_KEY).filter(
        f"own_date = trade_date OR ({IS_BUY} AND own_date < trade_date)"
    )
    opposite_side_exprs = {
        f"other_{name}": f"if({IS_BUY}, sell_{name}, buy_{name} - same_{name})"
        for name in TRADE_MEASURES
    }
    return matched.selectExpr("*", *aliased_exprs(opposite_side_exprs))


def _compute_leg_contributions(matched: DataFrame, legs: DataFrame) -> DataFrame:
    pair_totals = matched.groupBy(*DESK_TRADE_KEY, "trade_date").agg(
        *named_columns(**PAIR_AGGREGATES)
    )
    return pair_totals.join(legs, DESK_TRADE_KEY).selectExpr(
        *BAR_KEY,
        *[f"{name} * pairs AS {name}" for name in LEG_MEASURES],
        "valued_pairs * legs AS pnl_count",
        f"{multiply_usd('pnl_usd', 'legs')} AS pnl_sum",
    )


def _count_single_book_buy_ids(
    sell_days: DataFrame, seller_tickers: DataFrame
) -> DataFrame:
    """Count single-book buy ids in each ticker where a matched multi-book sell has a leg.

    If those tickers include the book's own, its existing count is reversed to avoid double counting.
    """
    additions = (
        sell_days.groupBy(*_SELLER_SET_KEY, "trade_date")
        .agg(*sum_columns(["buy_ids"]))
        .join(seller_tickers, _SELLER_SET_KEY)
    )
    reversals = sell_days.join(
        seller_tickers, [*_SELLER_SET_KEY, "ticker"], "left_semi"
    ).selectExpr(*BAR_KEY, f"-{REPORTED_BUY_IDS_EXPR} AS buy_ids")
    return additions.select(*BAR_KEY, "buy_ids").unionByName(reversals)


def _count_multi_book_buy_ids(
    buys: DataFrame, legs: DataFrame, seller_tickers: DataFrame
) -> DataFrame:
    """Count each multi-book buy id once per ticker in which it, or a sell matched to it, has a leg."""
    attribution_dfs = [
        buys.select(*DESK_TRADE_KEY, "trade_date")
        .distinct()
        .join(legs, DESK_TRADE_KEY),
        buys.filter("sell_legs > 0"),
        buys.select(*DESK_TRADE_KEY, "trade_date", "sellers")
        .distinct()
        .join(seller_tickers, _SELLER_SET_KEY),
    ]
    attributed_ids = reduce(
        DataFrame.union, [df.select(*BAR_KEY, "trade_id") for df in attribution_dfs]
    )
    return attributed_ids.distinct().selectExpr(*BAR_KEY, "1L AS buy_ids")
