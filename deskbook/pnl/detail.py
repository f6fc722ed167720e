"""Trade-level P&L: each leg joined to every buy/sell pair that contains its trade id.

A leg is a trade joined to a bar for its trade date. Legs join to pairs on desk and trade id only, so a duplicate id
attaches the legs of all its rows. A side is the buy or sell in a pair, and its partner is the opposite trade.
"""

from pyspark.sql import DataFrame

from deskbook.domain import IS_BUY, IS_SELL, IS_FX_DESK, IS_PRICED_DESK
from deskbook.execution.market import (
    BAR_KEY,
    compare_with_market,
    add_execution_metrics,
    join_daily_prices,
)
from deskbook.functions.columns import aliased_exprs, named_columns, sum_columns
from deskbook.functions.money import multiply_usd
from deskbook.operators.joins import (
    skew_aware_join,
    semi_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from deskbook.operators.parallel import run_in_parallel
from deskbook.operators.sieve import BloomFilter
from deskbook.operators.skew import hot_groups, find_duplicate_keys
from deskbook.operators.tiles import (
    build_join_tile_grid,
    join_skewed_groups,
    build_tile_grid,
    tiled_join,
)
from deskbook.pnl import books
from deskbook.pnl.books import BOOK_KEY, DESK_TRADE_KEY
from deskbook.pnl.layout import SALTED_BOOK_KEY, BookPartitioner
from deskbook.pnl.measures import TRADE_MEASURES, PAIR_AGGREGATES
from deskbook.pnl.pairs import pair_pnl_expr, with_close_rate
from deskbook.storage.scratch import materialize, materialize_all

# Duplicate ids fan out to legs x sides rows. Ids with more rows than this are treated as skewed and use a separate plan.
MAX_ROWS_PER_ID = 16

_DAILY_SIDE_KEY = [*BOOK_KEY, "trade_date", "trade_type"]

# Join key between a leg's own side of a pair and its partner, and the attributes selected from each.
_BOOK_KEY_ALIASES = {f"book_{name}": name for name in BOOK_KEY}
_PARTNER_JOIN_KEY = [*_BOOK_KEY_ALIASES, "own_is_buy"]
_TRADE_ATTRIBUTES = {
    "id": "trade_id",
    "date": "trade_date",
    "price": "price",
    "quantity": "quantity",
    "notes": f"if({IS_SELL}, notes, NULL)",
}
_OWN_SIDE_COLUMNS = {
    **_BOOK_KEY_ALIASES,
    "own_is_buy": IS_BUY,
    **{f"own_{name}": expr for name, expr in _TRADE_ATTRIBUTES.items()},
}
_PARTNER_COLUMNS = {
    **_BOOK_KEY_ALIASES,
    "own_is_buy": IS_SELL,
    **{f"partner_{name}": expr for name, expr in _TRADE_ATTRIBUTES.items()},
}
_PAIR_COLUMNS = {
    "buy_trade_id": "if(own_is_buy, own_id, partner_id)",
    "sell_trade_id": "if(own_is_buy, partner_id, own_id)",
    "buy_date": "if(own_is_buy, own_date, partner_date)",
    "sell_date": "if(own_is_buy, partner_date, own_date)",
    "buy_price": "if(own_is_buy, own_price, partner_price)",
    "sell_price": "if(own_is_buy, partner_price, own_price)",
    "sell_notes": "if(own_is_buy, partner_notes, own_notes)",
}


def compute_trade_pnl(
    trades: DataFrame, bars: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Return one row per leg and pair, with the pair's full P&L. `keep_unmatched` retains trades with no bar or pair.

    Legs are joined to their own side first and to their partners last, so the large result is never shuffled.
    In the common case a trade is shuffled once, which co-locates it with both its bar and its partners.
    """
    legs = compare_with_market(trades, bars, keep_without_bar=keep_unmatched)
    sides = books.select_matchable_trades(trades)
    sides_with_rates = with_close_rate(sides, bars, keep_unmatched)
    duplicate_ids, grid, partitioner = run_in_parallel(
        trades.sparkSession,
        lambda: find_duplicate_keys(
            trades.filter(f"{IS_PRICED_DESK} AND trade_id IS NOT NULL"), DESK_TRADE_KEY
        ),
        lambda: build_tile_grid(sides, BOOK_KEY, IS_BUY),
        lambda: BookPartitioner(sides, bars),
    )
    skewed_ids = duplicate_ids.filter(f"row_count > {MAX_ROWS_PER_ID}")
    own_sides, no_skewed_ids = run_in_parallel(
        trades.sparkSession,
        lambda: _attach_legs_to_sides(trades, bars, duplicate_ids, keep_unmatched),
        skewed_ids.isEmpty,
    )
    joined = _join_partners_small_books(
        partitioner.place(
            (
                own_sides
                if grid is None
                else null_safe_anti_join(own_sides, grid, BOOK_KEY)
            ),
            bars,
        ),
        keep_unmatched,
    )
    partners = sides_with_rates.selectExpr(
        *aliased_exprs(_PARTNER_COLUMNS), "close_rate"
    )
    if grid is not None:
        joined = joined.unionByName(
            _join_partners_tiled(own_sides, partners, bars, grid, keep_unmatched),
            allowMissingColumns=True,
        )
    if not no_skewed_ids:
        skewed_rows = _join_partners_skewed_ids(
            legs, _filter_matched_sides(sides, sides_with_rates), skewed_ids, partners
        )
        joined = joined.unionByName(skewed_rows, allowMissingColumns=True)
    matched = (
        joined.selectExpr(
            "*",
            *aliased_exprs(_PAIR_COLUMNS),
            f"{pair_pnl_expr('if(own_is_buy, own_quantity, partner_quantity)')} AS pnl",
        )
        # If both sides of a pair share an id, keep that id's legs only on the buy side to avoid double counting.
        .filter(
            "buy_date <= sell_date AND (own_is_buy OR NOT own_id <=> partner_id)"
        ).selectExpr(
            *legs.columns,
            "pnl",
            f"{books.usd_pnl_expr('pnl', 'close_rate')} AS pnl_usd",
            *_PAIR_COLUMNS,
        )
    )
    if not keep_unmatched:
        return matched
    unmatched = compare_with_market(
        _find_unmatched_trades(trades, sides), bars, keep_without_bar=True
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def aggregate_pnl_by_trade_id(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the leg count, pair count, row_count and total pnl_usd of each trade_id and desk in `compute_trade_pnl`.

    Pairs are never enumerated. Each trade is combined with the running sums of its partners instead.
    """
    trade_measures = books.select_matchable_trades(trades).selectExpr(
        *_DAILY_SIDE_KEY, "trade_id", *aliased_exprs(TRADE_MEASURES)
    )
    if (hot_books := hot_groups(trade_measures, BOOK_KEY)) is None:
        with_sums = _add_partner_sums(trade_measures)
    else:
        with_sums = _add_partner_sums(
            null_safe_anti_join(trade_measures, hot_books, BOOK_KEY)
        )
        with_sums = with_sums.unionByName(
            _add_partner_sums_by_day(
                null_safe_semi_join(trade_measures, hot_books, BOOK_KEY)
            )
        )
    partner_exprs = {
        f"other_{name}": f"any_{name} - if({IS_SELL}, same_{name}, 0)"
        for name in TRADE_MEASURES
    }
    grouped_by_id = books.join_daily_rates(
        with_sums.selectExpr("*", *aliased_exprs(partner_exprs)), bars
    ).groupBy(*DESK_TRADE_KEY)
    leg_counts = skew_aware_join(
        trades, bars.groupBy(*BAR_KEY).agg(*named_columns(legs="count(*)")), BAR_KEY
    )
    totals = (
        leg_counts.groupBy(*DESK_TRADE_KEY)
        .agg(*sum_columns(["legs"]))
        .join(grouped_by_id.agg(*named_columns(**PAIR_AGGREGATES)), DESK_TRADE_KEY)
    )
    return totals.filter("pairs > 0").selectExpr(
        *DESK_TRADE_KEY,
        "legs",
        "pairs",
        "legs * pairs AS row_count",
        f"if(valued_pairs > 0, {multiply_usd('pnl_usd', 'legs')}, NULL) AS pnl_usd",
    )


def _add_partner_sums(trade_measures: DataFrame) -> DataFrame:
    """Add sums over all partners (`any_*`) and partners with the same id (`same_*`). Each book runs in a single task."""
    book_sums = trade_measures.repartition(*BOOK_KEY).selectExpr(
        "*", *_partner_sum_exprs(BOOK_KEY, "any")
    )
    return book_sums.filter("trade_id IS NOT NULL").selectExpr(
        "*", *_partner_sum_exprs(["trade_id", *BOOK_KEY], "same")
    )


def _add_partner_sums_by_day(trade_measures: DataFrame) -> DataFrame:
    """Add the sums of `_add_partner_sums` for hot books, pre-aggregating so a window has at most two rows per day."""
    book_sums = books.aggregate_daily_sides(
        trade_measures, list(TRADE_MEASURES)
    ).selectExpr(*_DAILY_SIDE_KEY, *_partner_sum_exprs(BOOK_KEY, "any"))
    daily_id_totals = (
        trade_measures.filter("trade_id IS NOT NULL")
        .groupBy(*_DAILY_SIDE_KEY, "trade_id")
        .agg(*sum_columns(TRADE_MEASURES))
    )
    return skew_aware_join(
        daily_id_totals.selectExpr(
            "*", *_partner_sum_exprs(["trade_id", *BOOK_KEY], "same")
        ),
        book_sums,
        _DAILY_SIDE_KEY,
    )


def _attach_legs_to_sides(
    trades: DataFrame, bars: DataFrame, duplicate_ids: DataFrame, keep_without_bar: bool
) -> DataFrame:
    """Return each side once with a null `leg`, setting `has_leg` if its id is unique. These rows are priced later.

    A side whose id is duplicated but not skewed gets an additional row for each priced `leg` of that id.
    """
    duplicate_filter = BloomFilter(duplicate_ids, DESK_TRADE_KEY)
    duplicate_trades = materialize(
        duplicate_filter.sift(trades)[0].join(duplicate_ids, DESK_TRADE_KEY),
        "reused-trades",
    )
    non_skewed = duplicate_trades.filter(f"row_count <= {MAX_ROWS_PER_ID}").drop(
        "row_count"
    )
    priced = join_daily_prices(
        non_skewed, BloomFilter(non_skewed, BAR_KEY).listed(bars), keep_without_bar
    )
    legs = priced.selectExpr(
        *DESK_TRADE_KEY, "struct(* EXCEPT (trade_id, desk)) AS leg", "true AS has_leg"
    )
    unique_sides = books.select_matchable_trades(
        duplicate_filter.unlisted(trades)
    ).selectExpr("*", "trade_id IS NOT NULL AS has_leg")
    all_sides = unique_sides.unionByName(
        books.select_matchable_trades(duplicate_trades.drop("row_count")).selectExpr(
            "*", "false AS has_leg"
        )
    )
    sides_with_legs = materialize(
        books.select_matchable_trades(non_skewed).join(legs, DESK_TRADE_KEY),
        "reused-legs",
    )
    return all_sides.unionByName(sides_with_legs, allowMissingColumns=True)


def _project_priced_legs(priced: DataFrame) -> DataFrame:
    """Project priced `_attach_legs_to_sides` rows to the leg schema, keeping the side's attributes as `own_*` columns."""
    leg_exprs = {
        name: f"if(leg IS NULL, {name}, leg.{name})"
        for name in priced.schema["leg"].dataType.names
    }
    passthrough_columns = [
        name
        for name in priced.columns
        if name not in {*leg_exprs, *_OWN_SIDE_COLUMNS, "leg"}
    ]
    legs = priced.selectExpr(
        *passthrough_columns, *aliased_exprs(_OWN_SIDE_COLUMNS | leg_exprs)
    )
    return add_execution_metrics(legs).withColumnRenamed("price", "trade_price")


def _join_partners_small_books(
    partitioned_sides: DataFrame, keep_without_bar: bool
) -> DataFrame:
    """Join each leg to its partners, for books below the tiling threshold, which are small enough to collect into arrays.

    Sell notes go in a separate array, index-aligned with the sells, so they can be pruned when a query does not use them.
    """
    book_window = f"OVER (PARTITION BY {', '.join(SALTED_BOOK_KEY)})"
    partner_fields = ", ".join(
        f"{expr} AS partner_{name}"
        for name, expr in _TRADE_ATTRIBUTES.items()
        if name != "notes"
    )
    array_specs = {
        "buys": (IS_BUY, partner_fields),
        "sells": (IS_SELL, partner_fields),
        "notes_of_sells": (IS_SELL, "notes"),
    }
    collect_exprs = {
        name: f"collect_list(if(leg IS NULL AND {side_condition}, struct({fields}), NULL)) {book_window}"
        for name, (side_condition, fields) in array_specs.items()
    }
    outer_suffix = "_outer" if keep_without_bar else ""
    prices_expr = f"inline{outer_suffix}(if(leg IS NULL, bars_of_day, array(struct(leg.day_open, leg.day_close))))"
    # An FX buy/sell pair yields one row per bar on its trade date, which is the same for both sides.
    rates_expr = f"explode{outer_suffix}(if({IS_FX_DESK}, bars_of_day.day_close, array(NULL))) AS close_rate"
    with_partners = partitioned_sides.selectExpr(
        "*", *aliased_exprs(collect_exprs)
    ).filter("has_leg AND size(buys) > 0 AND size(sells) > 0")
    return (
        _project_priced_legs(with_partners.selectExpr("*", prices_expr))
        .selectExpr("*", rates_expr)
        .selectExpr("*", "posexplode(if(own_is_buy, sells, buys)) AS (place, partner)")
        .selectExpr(
            "*",
            "partner.*",
            "if(own_is_buy, notes_of_sells[place].notes, NULL) AS partner_notes",
        )
    )


def _join_partners_tiled(
    own_sides: DataFrame,
    partners: DataFrame,
    bars: DataFrame,
    grid: DataFrame,
    keep_without_bar: bool,
) -> DataFrame:
    """Join each leg to its partners, for the large books in the tile grid."""
    own_sides = null_safe_semi_join(own_sides.filter("has_leg"), grid, BOOK_KEY)
    priced = join_daily_prices(own_sides.filter("leg IS NULL"), bars, keep_without_bar)
    legs = priced.unionByName(
        own_sides.filter("leg IS NOT NULL"), allowMissingColumns=True
    )
    legs = legs.selectExpr(
        "*",
        *aliased_exprs({name: _OWN_SIDE_COLUMNS[name] for name in _PARTNER_JOIN_KEY}),
    )
    return join_skewed_groups(
        legs,
        partners,
        _PARTNER_JOIN_KEY,
        _make_grid_bidirectional(grid),
        widen=_project_priced_legs,
    )


def _join_partners_skewed_ids(
    legs: DataFrame,
    matched_sides: DataFrame,
    skewed_ids: DataFrame,
    partners: DataFrame,
) -> DataFrame:
    """Join the legs of skewed ids to their sides, then to those sides' partners.

    Only sides that have a partner are joined, which avoids wasted intermediate rows. Both joins are tiled, and the
    second grid is sized from the books after their sides have fanned out to one row per leg.
    """
    legs, sides = (
        df.join(skewed_ids, DESK_TRADE_KEY, "left_semi") for df in (legs, matched_sides)
    )
    legs, sides = materialize_all(
        [legs, sides.selectExpr(*DESK_TRADE_KEY, *aliased_exprs(_OWN_SIDE_COLUMNS))],
        "crowded-ids",
    )
    own_sides = materialize(
        tiled_join(
            legs,
            sides,
            DESK_TRADE_KEY,
            build_join_tile_grid(legs, sides, DESK_TRADE_KEY),
        ),
        "crowded-legs",
    )
    partners = materialize(
        semi_join(partners, own_sides, _PARTNER_JOIN_KEY), "crowded-partners"
    )
    return tiled_join(
        own_sides,
        partners,
        _PARTNER_JOIN_KEY,
        build_join_tile_grid(own_sides, partners, _PARTNER_JOIN_KEY),
    )


def _make_grid_bidirectional(grid: DataFrame) -> DataFrame:
    stack_expr = (
        "stack(2, true, left_tiles, right_tiles, false, right_tiles, left_tiles)"
    )
    return grid.selectExpr(
        *aliased_exprs(_BOOK_KEY_ALIASES),
        f"{stack_expr} AS (own_is_buy, left_tiles, right_tiles)",
    )


def _filter_matched_sides(sides: DataFrame, partners: DataFrame) -> DataFrame:
    """Keep the trades that have a partner, which are exactly those dated between their book's first buy and last sell."""
    first_buy_expr = f"min(if({IS_BUY}, trade_date, NULL))"
    last_sell_expr = f"max(if({IS_SELL}, trade_date, NULL))"
    date_ranges = partners.groupBy(*BOOK_KEY).agg(
        *named_columns(first_buy=first_buy_expr, last_sell=last_sell_expr)
    )
    candidates = skew_aware_join(
        sides, date_ranges.filter("first_buy <= last_sell"), BOOK_KEY
    )
    return candidates.filter("trade_date BETWEEN first_buy AND last_sell")


def _find_unmatched_trades(trades: DataFrame, sides: DataFrame) -> DataFrame:
    """Return trades whose id is not in any pair on their desk. Only ids are compared, to avoid shuffling the other trades."""
    trades_with_id = trades.filter(f"{IS_PRICED_DESK} AND trade_id IS NOT NULL")
    matched_ids = _filter_matched_sides(sides, sides).selectExpr(
        *DESK_TRADE_KEY, "true AS is_paired"
    )
    match_status = (
        matched_ids.union(trades_with_id.selectExpr(*DESK_TRADE_KEY, "false"))
        .groupBy(*DESK_TRADE_KEY)
        .agg(*named_columns(is_paired="max(is_paired)"))
    )
    unmatched_filter = BloomFilter(
        materialize(match_status.filter("NOT is_paired"), "unpaired-ids"),
        DESK_TRADE_KEY,
    )
    return unmatched_filter.listed(trades_with_id).union(
        trades.filter("trade_id IS NULL")
    )


def _partner_sum_exprs(keys: list[str], prefix: str) -> list[str]:
    """Build window sums of TRADE_MEASURES per group: over buys on or before a sell's date, or sells on or after a buy's."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    sells_window = f"{partition_clause} ORDER BY trade_date DESC"
    buys_window = f"{partition_clause} ORDER BY trade_date"
    return [
        f"""if({IS_BUY}, sum(if({IS_SELL}, {name}, 0)) OVER ({sells_window}),
                         sum(if({IS_BUY}, {name}, 0)) OVER ({buys_window})) AS {prefix}_{name}"""
        for name in TRADE_MEASURES
    ]
