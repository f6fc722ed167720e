"""Reconcile the trade book with market data to surface mismatches that the P&L models silently ignore."""

from pyspark.sql import DataFrame

from deskbook.domain import (
    BAR_DATE_FLOOR,
    HAS_VALID_SIDE,
    IS_BUY,
    IS_SELL,
    IS_PRICED_DESK,
)
from deskbook.execution.market import BAR_KEY, INSTRUMENT_KEY
from deskbook.functions.columns import (
    aliased_exprs,
    all_not_null,
    named_columns,
    sum_columns,
)
from deskbook.functions.money import safe_divide
from deskbook.functions.times import month_start
from deskbook.operators.joins import skew_aware_join
from deskbook.pnl.books import BOOK_KEY, match_day_expr


def find_trades_without_bars(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each desk, ticker and date that has trades but no bar, with `trade_rows` and the likely `reason`."""
    daily_counts = (
        trades.filter(IS_PRICED_DESK)
        .groupBy(*BAR_KEY)
        .agg(*named_columns(trade_rows="count(*)"))
    )
    known_tickers = bars.selectExpr(*INSTRUMENT_KEY, "true AS known_ticker").distinct()
    market_days = bars.selectExpr(
        "desk", "trade_date", "true AS market_open"
    ).distinct()
    unmatched = daily_counts.join(
        bars.select(*BAR_KEY).distinct(), BAR_KEY, "left_anti"
    )
    unmatched = skew_aware_join(unmatched, known_tickers, INSTRUMENT_KEY, "left")
    return skew_aware_join(
        unmatched, market_days, ["desk", "trade_date"], "left"
    ).selectExpr(
        *INSTRUMENT_KEY,
        "trade_date",
        "trade_rows",
        f"""CASE WHEN ticker IS NULL OR trade_date IS NULL THEN 'missing_key'
                 WHEN trade_date < DATE '{BAR_DATE_FLOOR}' THEN 'before_floor'
                 WHEN known_ticker IS NULL THEN 'unknown_ticker'
                 WHEN market_open IS NULL THEN 'market_closed'
                 ELSE 'missing_bar' END AS reason""",
    )


def find_bar_gaps(stock_metrics: DataFrame) -> DataFrame:
    """Return ranges of market days that a ticker is missing after its first bar. A market day is a date with any bar."""
    ticker_dates = (
        stock_metrics.filter("ticker IS NOT NULL")
        .select("ticker", "run_date")
        .distinct()
    )
    # The calendar has only one row per day, so an unpartitioned window is safe.
    calendar = (
        ticker_dates.select("run_date")
        .distinct()
        .selectExpr(
            "run_date",
            "row_number() OVER (ORDER BY run_date) AS day_no",
            "count(*) OVER () AS market_days",
        )
    )
    next_day_no = "lead(day_no) OVER (PARTITION BY ticker ORDER BY day_no)"
    gaps = skew_aware_join(ticker_dates, calendar, ["run_date"]).selectExpr(
        "ticker",
        "day_no + 1 AS first_no",
        f"coalesce({next_day_no} - 1, market_days) AS last_no",
        "market_days",
    )
    gaps = gaps.filter("first_no <= last_no")
    for bound in ("first", "last"):
        gaps = skew_aware_join(
            gaps,
            calendar.selectExpr(
                f"day_no AS {bound}_no", f"run_date AS {bound}_missing"
            ),
            [f"{bound}_no"],
        )
    return gaps.selectExpr(
        "ticker",
        "first_missing",
        "last_missing",
        "last_no - first_no + 1 AS missing_days",
        "last_no = market_days AS still_open",
    )


def compute_pnl_coverage(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Count trade rows per desk, month and outcome: 'covered' if included in P&L, else the first exclusion reason.

    Trades are pre-aggregated by book, day and side, so the buy/sell matching window sees only a few rows per day.
    """
    group_columns = named_columns(
        trade_type=f"if({HAS_VALID_SIDE}, trade_type, NULL)",
        has_id="trade_id IS NOT NULL",
    )
    daily_counts = trades.groupBy(*BAR_KEY, "trader_name", *group_columns).agg(
        *named_columns(trade_rows="count(*)")
    )
    with_bar_flag = skew_aware_join(
        daily_counts,
        bars.selectExpr(*BAR_KEY, "true AS has_bar").distinct(),
        BAR_KEY,
        "left",
    )
    book_window = f"OVER (PARTITION BY {', '.join(BOOK_KEY)})"
    date_bounds = {
        "first_buy": f"min(if({IS_BUY}, trade_date, NULL)) {book_window}",
        "last_sell": f"max(if({IS_SELL}, trade_date, NULL)) {book_window}",
    }
    outcome = f"""
        CASE WHEN ({IS_PRICED_DESK}) IS NOT TRUE THEN 'other_desk'
             WHEN trade_type IS NULL THEN 'bad_trade_type'
             WHEN NOT (has_id AND {all_not_null("trade_date", "trader_name", "ticker")}) THEN 'missing_key'
             WHEN has_bar IS NULL THEN 'no_bar'
             WHEN trade_date BETWEEN first_buy AND last_sell THEN 'covered'
             ELSE 'unpaired' END"""
    return (
        with_bar_flag.selectExpr("*", f"{match_day_expr()} AS match_day")
        .selectExpr("*", *aliased_exprs(date_bounds))
        .groupBy(
            "desk",
            *named_columns(month_start=month_start("trade_date"), outcome=outcome),
        )
        .agg(*sum_columns(["trade_rows"]))
    )


def find_off_market_trades(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Return trades priced outside the widest low-high range of the day's valid bars, with the percent deviation."""
    valid_bars = bars.filter("day_low > 0 AND day_low <= day_high")
    price_ranges = valid_bars.groupBy(*BAR_KEY).agg(
        *named_columns(day_low="min(day_low)", day_high="max(day_high)")
    )
    off_market = skew_aware_join(
        trades.filter(IS_PRICED_DESK), price_ranges, BAR_KEY
    ).filter("price < day_low OR price > day_high")
    return off_market.selectExpr(
        "*", "if(price < day_low, day_low, day_high) AS bound"
    ).selectExpr(
        *[name for name in trades.columns if name not in ("trade_type", "notes")],
        "day_low",
        "day_high",
        f"{safe_divide('100 * (price - bound)', 'bound')} AS deviation_pct",
    )
