"""Per-trade counts of winning pairs and their P&L.

Whether a pair wins depends on both its dates and its prices, so unlike P&L, win counts cannot be derived from running
sums alone. Small books, where each trade has a bounded number of matches, use a pairwise join. Large books use an exact
divide-and-conquer algorithm that recursively bisects the date range: each buy and later sell are separated by exactly
one split, and within a split only prices need comparing, which is done with a running count ordered by price.
"""

from pyspark.sql import DataFrame

from deskbook.domain import IS_BUY, IS_SELL
from deskbook.functions.columns import named_columns, sum_columns
from deskbook.operators.joins import (
    skew_aware_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from deskbook.operators.ordered import RunningSum, GroupTotal, apply_skew_aware_windows
from deskbook.operators.skew import hot_groups
from deskbook.pnl.books import (
    BOOK_KEY,
    usd_pnl_expr,
    select_valued_sides,
    join_daily_rates,
)
from deskbook.storage.scratch import materialize

# Approximate number of trades per book up to which a pairwise join is cheaper than sorting.
SMALL_BOOK_MAX_TRADES = 2048

_TRADE_KEY = [*BOOK_KEY, "trade_id", "trade_date", "trade_type"]
_OUTCOME_COLUMNS = ["pairs", "gains", "losses", "pnl"]
_SPLIT_KEY = [*BOOK_KEY, "same_id_only", "scope", "level", "span"]
_SIDE_CATEGORIES = ["longs", "shorts", "sells"]


def compute_pair_outcomes(
    trades: DataFrame, bars: DataFrame, sells_only: bool = False
) -> DataFrame:
    """Compute `pairs`, `winning_pairs` and `pnl_usd` per book, trade_id, date and side, for pairs with a USD P&L.

    Each pair is attributed to its sell. Unless `sells_only` is set, it is also attributed to its buy if the ids differ.
    """
    sides = select_valued_sides(trades).select(*_TRADE_KEY, "price", "weight", "value")
    large_books = hot_groups(sides, BOOK_KEY, SMALL_BOOK_MAX_TRADES)
    if large_books is None:
        outcomes = _compute_outcomes_pairwise(sides, sells_only)
    else:
        small_book_outcomes = _compute_outcomes_pairwise(
            null_safe_anti_join(sides, large_books, BOOK_KEY), sells_only
        )
        outcomes = small_book_outcomes.unionByName(
            _compute_outcomes_by_split(
                null_safe_semi_join(sides, large_books, BOOK_KEY), sells_only
            )
        )
    totals = outcomes.groupBy(*_TRADE_KEY).agg(*sum_columns(_OUTCOME_COLUMNS))
    return (
        join_daily_rates(totals, bars)
        .filter("pairs * rates > 0")
        .selectExpr(
            *_TRADE_KEY,
            "pairs * rates AS pairs",
            "gains * positive_rates + losses * negative_rates AS winning_pairs",
            f"{usd_pnl_expr('pnl')} AS pnl_usd",
        )
    )


def _compute_outcomes_pairwise(sides: DataFrame, sells_only: bool) -> DataFrame:
    buys = sides.filter(IS_BUY).selectExpr(
        *BOOK_KEY,
        "trade_id AS buy_id",
        "trade_date AS buy_date",
        "price AS buy_price",
        "weight",
    )
    sells = sides.filter(IS_SELL).selectExpr(
        *BOOK_KEY, "trade_id AS sell_id", "trade_date AS sell_date", "price"
    )
    matches = sells.join(buys.hint("merge"), BOOK_KEY).filter("buy_date <= sell_date")
    stack_rows = ["sell_id, sell_date, 'SELL'"] + (
        [] if sells_only else ["buy_id, buy_date, 'BUY'"]
    )
    return (
        matches.selectExpr("*", "(price - buy_price) * weight AS pnl")
        .selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (trade_id, trade_date, trade_type)",
        )
        .filter(f"{IS_SELL} OR NOT buy_id <=> sell_id")
        .selectExpr(
            *_TRADE_KEY,
            "1L AS pairs",
            "if(pnl > 0, 1L, 0L) AS gains",
            "if(pnl < 0, 1L, 0L) AS losses",
            "pnl",
        )
    )


def _compute_outcomes_by_split(sides: DataFrame, sells_only: bool) -> DataFrame:
    price_points = sides.groupBy(
        *_TRADE_KEY, "price", *named_columns(direction="sign(weight)")
    )
    price_points = materialize(
        price_points.agg(
            *named_columns(trades="count(*)"), *sum_columns(["weight", "value"])
        ),
        "price-points",
    )
    date_ranges = price_points.groupBy(*BOOK_KEY).agg(
        *named_columns(first_day="min(trade_date)", last_day="max(trade_date)")
    )
    price_points = skew_aware_join(price_points, date_ranges, BOOK_KEY)
    scoped_points = price_points.selectExpr("*", "false AS same_id_only", "0L AS scope")
    if not sells_only:
        # Count pairs that share a trade id again in a separate scope, so they can be subtracted from the buy totals.
        id_flags = price_points.groupBy(*BOOK_KEY, "trade_id").agg(
            *named_columns(both=f"bool_or({IS_BUY}) AND bool_or({IS_SELL})")
        )
        same_id_points = skew_aware_join(
            price_points, id_flags.filter("both"), [*BOOK_KEY, "trade_id"], "left_semi"
        )
        scoped_points = scoped_points.unionByName(
            same_id_points.selectExpr("*", "true AS same_id_only", "trade_id AS scope")
        )

    split_points = _explode_to_splits(scoped_points)
    output_filter = IS_SELL if sells_only else f"{IS_BUY} OR NOT same_id_only"
    ranked_points = split_points.filter(output_filter).join(
        _compute_price_rank_counts(split_points), [*_SPLIT_KEY, "price"]
    )
    sign = "if(same_id_only, -1, 1)"

    def outcome_count_expr(
        sell_matches: str, long_matches: str, short_matches: str
    ) -> str:
        return f"""{sign} * trades * CASE WHEN {IS_SELL} THEN {sell_matches}
                                          WHEN direction > 0 THEN {long_matches}
                                          WHEN direction < 0 THEN {short_matches} ELSE 0L END"""

    return ranked_points.selectExpr(
        *_TRADE_KEY,
        f"{sign} * trades * if({IS_SELL}, cut_buys, cut_sells) AS pairs",
        f"{outcome_count_expr('longs_below + shorts_above', 'sells_above', 'sells_below')} AS gains",
        f"{outcome_count_expr('longs_above + shorts_below', 'sells_below', 'sells_above')} AS losses",
        f"""{sign} * if({IS_SELL}, value * cut_buy_weight - cut_buy_value * weight,
                                   cut_sell_value * weight - value * cut_sells) AS pnl""",
    )


def _explode_to_splits(price_points: DataFrame) -> DataFrame:
    """Emit one row per split that a buy precedes or a sell follows.

    Each day has two time slots (`moment`), with buys before sells. The split between two slots is identified by their
    highest differing bit: `level` is that bit's position and `span` holds the bits above it.
    """
    exploded = price_points.selectExpr(
        "*",
        f"2L * datediff(trade_date, first_day) + if({IS_SELL}, 1, 0) AS moment",
        "explode(sequence(0, length(bin(2L * datediff(last_day, first_day) + 1)) - 1)) AS level",
    )
    split_points = exploded.filter(f"(bit_get(moment, level) = 1) = ({IS_SELL})")
    return split_points.selectExpr("*", "shiftright(moment, level + 1) AS span")


def _compute_price_rank_counts(split_points: DataFrame) -> DataFrame:
    """Count the long buys, short buys and sells below and above each price in a split, and add the split's totals."""
    price_aggs = {
        "longs": f"sum(if({IS_BUY} AND direction > 0, trades, 0))",
        "shorts": f"sum(if({IS_BUY} AND direction < 0, trades, 0))",
        "sells": f"sum(if({IS_SELL}, trades, 0))",
        "buys": f"sum(if({IS_BUY}, trades, 0))",
        "buy_weight": f"sum(if({IS_BUY}, weight, 0))",
        "buy_value": f"sum(if({IS_BUY}, value, 0))",
        "sell_value": f"sum(if({IS_SELL}, value, 0))",
    }
    price_levels = materialize(
        split_points.groupBy(*_SPLIT_KEY, "price").agg(*named_columns(**price_aggs)),
        "price-ladders",
    )
    totals = {f"cut_{name}": GroupTotal(name) for name in price_aggs}
    running_sums = {
        f"{category}_up_to": RunningSum(category) for category in _SIDE_CATEGORIES
    }
    return apply_skew_aware_windows(
        price_levels,
        _SPLIT_KEY,
        lambda df, over: over(df, ["price"], **totals, **running_sums),
    ).selectExpr(
        *_SPLIT_KEY,
        *totals,
        "price",
        *[
            f"{category}_up_to - {category} AS {category}_below"
            for category in _SIDE_CATEGORIES
        ],
        *[
            f"cut_{category} - {category}_up_to AS {category}_above"
            for category in _SIDE_CATEGORIES
        ],
    )
