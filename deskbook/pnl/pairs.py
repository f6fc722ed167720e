"""Row-level matched buy/sell pairs. The row count is quadratic in book size, so no report depends on them."""

from pyspark.sql import DataFrame

from deskbook.domain import IS_BUY, IS_SELL, IS_EQUITY_DESK, IS_FX_DESK
from deskbook.execution.market import BAR_KEY
from deskbook.functions.money import AMOUNT_TYPE, USD
from deskbook.operators.tiles import build_tile_grid, tiled_join
from deskbook.pnl.books import BOOK_KEY, select_matchable_trades, usd_pnl_expr

MATCH_COLUMNS = [
    "buy_trade_id",
    "buy_date",
    "trader_name",
    "desk",
    "ticker",
    "quantity",
    "buy_price",
    "sell_trade_id",
    "sell_date",
    "sell_price",
    "sell_notes",
]


def pair_pnl_expr(buy_quantity: str = "quantity") -> str:
    """Return the SQL expression for a pair's P&L in the quote currency, based on the buy quantity only."""
    return f"CAST((sell_price - buy_price) * {buy_quantity} AS {AMOUNT_TYPE})"


def match_trades(trades: DataFrame) -> DataFrame:
    """Return one row per matched buy/sell pair, with the buy's quantity."""
    sides = select_matchable_trades(trades)
    return _join_buys_to_sells(sides, sides.filter(IS_SELL)).select(*MATCH_COLUMNS)


def compute_equity_pair_pnl(trades: DataFrame) -> DataFrame:
    """Return the equity desk's matched pairs with their P&L, which is already in USD."""
    matches = match_trades(trades.filter(IS_EQUITY_DESK))
    return matches.selectExpr(
        "*", f"{pair_pnl_expr()} AS pnl", f"CAST(pnl AS {USD}) AS pnl_usd"
    )


def fx_pairs(trades: DataFrame, bars: DataFrame, overnight: bool = False) -> DataFrame:
    """Return the FX desk's matched pairs, valued at the sell date's close. `overnight` also matches across days."""
    sides = select_matchable_trades(trades.filter(IS_FX_DESK), overnight)
    matches = _join_buys_to_sells(
        sides, with_close_rate(sides.filter(IS_SELL), bars)
    ).select(*MATCH_COLUMNS, "close_rate")
    return matches.selectExpr(
        "*",
        f"{pair_pnl_expr()} AS pnl",
        f"{usd_pnl_expr('pnl', 'close_rate')} AS pnl_usd",
    )


def with_close_rate(
    sides: DataFrame, bars: DataFrame, keep_without_bar: bool = False
) -> DataFrame:
    """Join FX trades to the bars for their trade date, producing one row per bar with its close as `close_rate`.

    This runs before matching, so that pairs are generated last and are never shuffled.
    """
    closes = bars.filter(IS_FX_DESK).selectExpr(
        *BAR_KEY, "day_close AS close_rate", "true AS has_bar"
    )
    with_rates = sides.join(closes, BAR_KEY, "left")
    return (
        with_rates
        if keep_without_bar
        else with_rates.filter(f"{IS_EQUITY_DESK} OR has_bar")
    ).drop("has_bar")


def _join_buys_to_sells(sides: DataFrame, sells: DataFrame) -> DataFrame:
    buys = sides.filter(IS_BUY).selectExpr(
        *BOOK_KEY,
        "trade_id AS buy_trade_id",
        "trade_date AS buy_date",
        "quantity",
        "price AS buy_price",
    )
    sells = sells.drop("quantity", "trade_type").withColumnsRenamed(
        {
            "trade_id": "sell_trade_id",
            "trade_date": "sell_date",
            "price": "sell_price",
            "notes": "sell_notes",
        }
    )
    return tiled_join(
        buys, sells, BOOK_KEY, build_tile_grid(sides, BOOK_KEY, IS_BUY)
    ).filter("buy_date <= sell_date")
