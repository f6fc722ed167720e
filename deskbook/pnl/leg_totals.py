"""Trade-level P&L totals per desk, ticker and sell date, computed without enumerating pairs or legs.

The totals aggregate the rows of `detail.compute_trade_pnl`, where each pair appears once per leg of its buy id and
once per leg of its sell id. Each total is therefore the leg measures of one side times the trade measures of the
other. One factor comes from running sums over a book's buys, and the other from each sell.

Almost every id has at most one leg, the trade itself. Multi-leg ids (duplicate ids, or ids on a day with several bars)
have their legs pre-aggregated and then feed the same running sums. The legs of ids that span several books cannot be
aggregated within one book, so `scattered_ids` adds them separately.
"""

from pyspark.sql import DataFrame

from deskbook.domain import IS_BUY, IS_SELL, IS_PRICED_DESK
from deskbook.execution.market import BAR_KEY
from deskbook.functions.columns import (
    aliased_exprs,
    all_not_null,
    named_columns,
    sum_columns,
)
from deskbook.operators.joins import null_safe_semi_join, null_safe_anti_join
from deskbook.operators.parallel import run_in_parallel
from deskbook.operators.sieve import BloomFilter
from deskbook.operators.skew import hot_groups, find_duplicate_keys
from deskbook.pnl import books
from deskbook.pnl.books import BOOK_KEY, IS_MATCHABLE, DESK_TRADE_KEY
from deskbook.pnl.layout import SALTED_BOOK_KEY, BookPartitioner
from deskbook.pnl.measures import (
    LEG_MEASURES,
    TRADE_MEASURES,
    REPORTED_BUY_IDS_EXPR,
    TOTAL_COLUMNS,
    with_measures,
)
from deskbook.pnl.scattered_ids import compute_multi_book_totals
from deskbook.storage.scratch import materialize

_SIDE_KEY = [*BOOK_KEY, "trade_date", "trade_type"]
_PRICING_COLUMNS = ["quantity", "price", "day_open", "day_close"]

# Each row's contribution to the running sums. A row represents `trades` trades that share the legs of one id.
# An id is counted once, at its first buy.
_SIDE_MEASURES = {
    **{name: name for name in TRADE_MEASURES},
    **{name: f"{name} * trades" for name in LEG_MEASURES},
    **{f"leg_{name}": f"{name} * legs" for name in ("valued", "weight", "value")},
    "ids": "if(first_buy, 1L, 0L)",
    "ids_with_legs": "if(first_buy AND legs > 0, 1L, 0L)",
}


def compute_leg_totals(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute TOTAL_COLUMNS per desk, ticker and sell date (trade_date), over the legs of pairs with a non-null buy id.

    `buy_ids` is the number of distinct buy ids. `<x>_sum` and `<x>_count` aggregate the non-null values of quantity,
    pnl (in USD) and the percentages. Each price class also has an `<x>_count`.
    """
    trades = trades.filter(f"{IS_PRICED_DESK} AND {all_not_null(*BAR_KEY)}").drop(
        "notes"
    )
    trades = trades.selectExpr(
        "*", f"{books.match_day_expr()} AS match_day", "trade_id IS NOT NULL AS has_id"
    )
    bars = bars.select(*BAR_KEY, "day_open", "day_close")
    duplicate_ids, duplicate_bar_keys, hot_books, partitioner = run_in_parallel(
        trades.sparkSession,
        lambda: _find_duplicate_ids(trades),
        lambda: find_duplicate_keys(bars, BAR_KEY, "day_bars"),
        lambda: hot_groups(trades.filter(IS_MATCHABLE), BOOK_KEY),
        lambda: BookPartitioner(trades.filter(IS_MATCHABLE), bars),
    )
    flagged_trades = trades.join(duplicate_ids, DESK_TRADE_KEY, "left").join(
        duplicate_bar_keys, BAR_KEY, "left"
    )
    is_multi_leg = "has_id AND (in_several_books IS NOT NULL OR day_bars IS NOT NULL)"
    # A sell with a null id can still be matched, but has no leg.
    single_leg_trades = flagged_trades.filter(
        f"NOT ({is_multi_leg}) AND (has_id OR {IS_SELL}) AND {IS_MATCHABLE}"
    )
    single_leg_trades = single_leg_trades.select(
        *_SIDE_KEY, "quantity", "price", "has_id"
    )
    unique_bars = bars.join(duplicate_bar_keys, BAR_KEY, "left_anti")
    aggregated_legs = _aggregate_duplicate_id_legs(
        flagged_trades.filter(is_multi_leg), bars
    )

    def compute_totals(
        multi_leg_sides: DataFrame, aggregated_legs: DataFrame
    ) -> DataFrame:
        return _aggregate_daily_totals(
            _partition_by_book(
                single_leg_trades, multi_leg_sides, unique_bars, hot_books, partitioner
            ),
            aggregated_legs,
            bars,
        )

    multi_book_legs = aggregated_legs.filter("in_several_books")
    if multi_book_legs.isEmpty():
        return compute_totals(_project_sides(aggregated_legs), aggregated_legs).filter(
            "legs > 0"
        )
    aggregated_legs = aggregated_legs.filter("in_several_books IS NOT TRUE")
    zeroed_legs = multi_book_legs.selectExpr(
        *_SIDE_KEY,
        *TRADE_MEASURES,
        *aliased_exprs(dict.fromkeys(LEG_MEASURES, "0L")),
        "false AS first_buy",
    )
    multi_leg_sides = _project_sides(zeroed_legs).unionByName(
        _project_sides(aggregated_legs)
    )
    multi_book_totals = compute_multi_book_totals(
        multi_book_legs,
        _build_single_leg_sides(
            _price_single_leg_trades(single_leg_trades, bars)
        ).unionByName(multi_leg_sides),
        bars,
    )
    totals = compute_totals(multi_leg_sides, aggregated_legs).unionByName(
        multi_book_totals
    )
    return totals.groupBy(*BAR_KEY).agg(*sum_columns(TOTAL_COLUMNS)).filter("legs > 0")


def _find_duplicate_ids(trades: DataFrame) -> DataFrame:
    """Return the ids that appear on multiple rows of a desk, with an `in_several_books` flag."""
    book_hash = f"xxhash64({', '.join(BOOK_KEY)})"
    aggregates = named_columns(
        id_rows="count(*)", in_several_books=f"min({book_hash}) < max({book_hash})"
    )
    duplicate_filter = BloomFilter(
        find_duplicate_keys(trades.filter("has_id"), ["trade_id"]), ["trade_id"]
    )
    candidates = duplicate_filter.listed(trades.filter("has_id"))
    return materialize(
        candidates.groupBy(*DESK_TRADE_KEY).agg(*aggregates).filter("id_rows > 1"),
        "reused-ids",
    )


def _price_single_leg_trades(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Left join single-leg trades to their bar's prices. `legs` is 0 for trades with no id or no bar."""
    bar_lookup = bars.selectExpr("*", "true AS has_id", "1L AS legs")
    priced = trades.join(bar_lookup, [*BAR_KEY, "has_id"], "left")
    return priced.selectExpr(
        *_SIDE_KEY, *_PRICING_COLUMNS, "coalesce(legs, 0L) AS legs"
    )


def _build_single_leg_sides(
    single_leg_trades: DataFrame, *passthrough_columns: str
) -> DataFrame:
    measures = with_measures(
        single_leg_trades, [*_SIDE_KEY, *passthrough_columns]
    ).selectExpr("*", "true AS first_buy")
    return measures.selectExpr(
        *_SIDE_KEY, *passthrough_columns, *aliased_exprs(_SIDE_MEASURES)
    )


def _combine_sides(rows: DataFrame) -> DataFrame:
    """Return side measures from the pre-aggregated `summed` struct if present, otherwise from the priced trade."""
    sides = _build_single_leg_sides(
        rows.selectExpr("*", "legs AS sorted_legs"), "lane", "summed", "sorted_legs"
    )
    measure_exprs = {
        name: f"if(summed IS NULL, {name}, summed.{name})" for name in _SIDE_MEASURES
    }
    return sides.selectExpr(
        *_SIDE_KEY, "lane", *aliased_exprs(measure_exprs | {"legs": "sorted_legs"})
    )


def _aggregate_duplicate_id_legs(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate multi-leg trades to one row per id, book, day and side.

    Each row has its TRADE_MEASURES, the id's LEG_MEASURES within the book, and running sums of its buys as `buy_*`.
    Duplicate trades and bars are collapsed to counts before the join. Each window has at most two rows per calendar day.
    """
    group_key = [*_SIDE_KEY, "trade_id", "in_several_books"]
    trades = materialize(
        trades.groupBy(*group_key, "quantity", "price").agg(
            *named_columns(copies="count(*)")
        ),
        "pooled-trades",
    )
    bars = (
        BloomFilter(trades, BAR_KEY)
        .listed(bars)
        .groupBy(*bars.columns)
        .agg(*named_columns(bar_copies="count(*)"))
    )
    priced = trades.join(bars, BAR_KEY, "left").selectExpr(
        "*",
        "copies * bar_copies AS legs",
        "quantity AS own_quantity",
        "price AS own_price",
    )
    distinct_trade_key = [*group_key, "own_quantity", "own_price", "copies"]
    daily_id_totals = (
        with_measures(priced, distinct_trade_key)
        .groupBy(*distinct_trade_key, *TRADE_MEASURES)
        .agg(*sum_columns(LEG_MEASURES))
        .groupBy(*group_key)
        .agg(
            *named_columns(
                **{name: f"sum({name} * copies)" for name in TRADE_MEASURES}
            ),
            *sum_columns(LEG_MEASURES),
        )
    )
    running_window = (
        f"PARTITION BY trade_id, {', '.join(BOOK_KEY)} ORDER BY trade_date, trade_type"
    )
    unbounded_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    aggregated_legs = daily_id_totals.selectExpr(
        *group_key,
        *TRADE_MEASURES,
        *[f"sum({name}) OVER ({unbounded_window}) AS {name}" for name in LEG_MEASURES],
        *[
            f"sum(if({IS_BUY}, {name}, 0)) OVER ({running_window}) AS buy_{name}"
            for name in TRADE_MEASURES
        ],
        f"row_number() OVER ({running_window}) = 1 AS first_in_book",
    )
    return materialize(
        aggregated_legs.selectExpr(
            "*", f"{IS_BUY} AND buy_trades = trades AS first_buy"
        ),
        "pooled-legs",
    )


def _project_sides(measures: DataFrame) -> DataFrame:
    return measures.filter(IS_MATCHABLE).selectExpr(
        *_SIDE_KEY, *aliased_exprs(_SIDE_MEASURES)
    )


def _partition_by_book(
    single_leg_trades: DataFrame,
    aggregated_sides: DataFrame,
    unique_bars: DataFrame,
    hot_books: DataFrame | None,
    partitioner: BookPartitioner,
) -> DataFrame:
    """Build the input to `_combine_sides`, with each book in a single partition.

    To keep the shuffle narrow, `single_leg_trades` are shuffled with only their own price. The bar lookup and the
    expansion to the full set of side measures happen afterwards, within the book's partition.
    """
    if hot_books is not None:
        hot_sides = _build_single_leg_sides(
            _price_single_leg_trades(
                null_safe_semi_join(single_leg_trades, hot_books, BOOK_KEY), unique_bars
            )
        )
        hot_sides = hot_sides.unionByName(
            null_safe_semi_join(aggregated_sides, hot_books, BOOK_KEY)
        )
        single_leg_trades = null_safe_anti_join(single_leg_trades, hot_books, BOOK_KEY)
        aggregated_sides = null_safe_anti_join(
            aggregated_sides, hot_books, BOOK_KEY
        ).unionByName(books.aggregate_daily_sides(hot_sides, list(_SIDE_MEASURES)))
    packed_sides = aggregated_sides.selectExpr(
        *_SIDE_KEY, f"struct({', '.join(_SIDE_MEASURES)}) AS summed"
    )
    partitioned = partitioner.place(
        single_leg_trades.unionByName(packed_sides, allowMissingColumns=True),
        unique_bars,
    )
    priced = partitioned.selectExpr("*", "if(has_id, get(bars_of_day, 0), NULL) AS bar")
    leg_count_expr = "coalesce(summed.legs, if(bar IS NULL, 0L, 1L)) AS legs"
    return priced.selectExpr(
        *_SIDE_KEY, "lane", "quantity", "price", "bar.*", leg_count_expr, "summed"
    )


def _aggregate_daily_totals(
    sides: DataFrame, aggregated_legs: DataFrame, bars: DataFrame
) -> DataFrame:
    """Match each sell to the running sums of its book's buys, aggregate by day, and apply the daily rates."""
    buy_leg_exprs = _leg_sum_exprs("buy", "sell")
    sell_leg_exprs = _leg_sum_exprs("sell", "buy")
    matched = books.match_sells_to_buy_totals(
        sides, list(_SIDE_MEASURES), "legs", _combine_sides, SALTED_BOOK_KEY
    ).selectExpr(
        *BAR_KEY,
        *aliased_exprs(
            {
                name: f"{buy_leg_exprs[name]} + {sell_leg_exprs[name]}"
                for name in buy_leg_exprs
            }
        ),
        f"if(first_of_day, {REPORTED_BUY_IDS_EXPR}, 0L) AS buy_ids",
    )
    # If both sides of a pair share an id, its legs were counted twice, so subtract the sell side's contribution.
    double_count_corrections = (
        aggregated_legs.filter(f"{IS_MATCHABLE} AND {IS_SELL} AND buy_trades > 0")
        .selectExpr(
            "*",
            *aliased_exprs(
                {f"sell_{name}": expr for name, expr in _SIDE_MEASURES.items()}
            ),
        )
        .selectExpr(
            *BAR_KEY,
            *aliased_exprs(
                {name: f"-({expr})" for name, expr in sell_leg_exprs.items()}
            ),
            "0L AS buy_ids",
        )
    )
    local_currency_totals = (
        matched.unionByName(double_count_corrections)
        .groupBy(*BAR_KEY)
        .agg(*sum_columns(TOTAL_COLUMNS))
    )
    return books.join_daily_rates(local_currency_totals, bars).selectExpr(
        *BAR_KEY,
        *[f"{name} * bars AS {name}" for name in LEG_MEASURES],
        "pnl_count * rates AS pnl_count",
        f"{books.usd_pnl_expr('pnl_sum')} AS pnl_sum",
        "buy_ids",
    )


def _leg_sum_exprs(side: str, other_side: str) -> dict[str, str]:
    """Build expressions that total the rows produced by joining the legs of `side` to its pairs with `other_side`."""
    own_value = f"{side}_leg_value * {other_side}_weight"
    other_value = f"{other_side}_value * {side}_leg_weight"
    return {
        **{name: f"{side}_{name} * {other_side}_trades" for name in LEG_MEASURES},
        "pnl_count": f"{side}_leg_valued * {other_side}_valued",
        "pnl_sum": (
            f"({own_value} - {other_value})"
            if side == "sell"
            else f"({other_value} - {own_value})"
        ),
    }
