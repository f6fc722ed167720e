"""Staging maps source columns to the names that the models use. Values are not modified or cleaned."""

from datetime import date

from pyspark.sql import DataFrame

from deskbook.domain import BAR_DATE_FLOOR, EQUITY_DESK, FX_DESK, TRADE_COLUMNS

BAR_PRICES = ["open", "high", "low", "close"]


def stage_trades(trading_books: DataFrame) -> DataFrame:
    return trading_books.select(*TRADE_COLUMNS)


def stage_stock_metrics(
    us_stock_metrics: DataFrame, min_date: date = BAR_DATE_FLOOR
) -> DataFrame:
    """Return stock bars on or after `min_date`, with the OHLC columns suffixed `_price`."""
    return _filter_from_date(min_date, us_stock_metrics).withColumnsRenamed(
        {price: f"{price}_price" for price in BAR_PRICES}
    )


def stage_forex_metrics(
    forex_metrics: DataFrame, min_date: date = BAR_DATE_FLOOR
) -> DataFrame:
    """Return FX bars on or after `min_date`, with the OHLC columns suffixed `_rate`."""
    return _filter_from_date(min_date, forex_metrics).withColumnsRenamed(
        {price: f"{price}_rate" for price in BAR_PRICES}
    )


def stage_weights(weights_table: DataFrame) -> DataFrame:
    return weights_table.select("region", "desk", "target_allocation")


def equity_bars(stock_metrics: DataFrame) -> DataFrame:
    """Return staged stock bars with the join key used to price trades: desk, ticker and trade_date."""
    price_exprs = [f"{price}_price AS day_{price}" for price in BAR_PRICES]
    return stock_metrics.selectExpr(
        f"'{EQUITY_DESK}' AS desk",
        "ticker",
        "run_date AS trade_date",
        *price_exprs,
        "volume",
    )


def fx_bars(forex_metrics: DataFrame) -> DataFrame:
    """Return staged FX bars with the same schema as `equity_bars`."""
    price_exprs = [f"{price}_rate AS day_{price}" for price in BAR_PRICES]
    key_exprs = [
        f"'{FX_DESK}' AS desk",
        "currency_pair_name AS ticker",
        "run_date AS trade_date",
    ]
    return forex_metrics.selectExpr(
        *key_exprs, *price_exprs, "CAST(NULL AS bigint) AS volume"
    )


def union_market_bars(stock_metrics: DataFrame, forex_metrics: DataFrame) -> DataFrame:
    """Union the equity and FX bars so that a single query plan covers both desks."""
    return equity_bars(stock_metrics).unionByName(fx_bars(forex_metrics))


def _filter_from_date(min_date: date, bars: DataFrame) -> DataFrame:
    return bars.filter(f"run_date >= DATE '{min_date.isoformat()}'")
