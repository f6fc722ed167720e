"""Volume metrics per desk, for quickly spotting a missing or duplicate load."""

from pyspark.sql import DataFrame

from deskbook.functions.columns import all_not_null, named_columns, sum_columns
from deskbook.functions.times import month_start

_DISTINCT_COUNT_COLUMNS = {
    "approx_trades": "trade_id",
    "approx_traders": "trader_name",
    "approx_tickers": "ticker",
}

# 2^13 registers give a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13


def estimate_desk_distinct_counts(trades: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trades, traders and tickers per desk, by day, by month and overall.

    Trades are scanned once to build daily HyperLogLog sketches, which are then merged for the coarser grains.
    """
    sketches = {
        name: f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    by_desk_day = trades.filter(all_not_null("desk", "trade_date")).groupBy(
        "desk", "trade_date"
    )
    periods = f"stack(3, 'day', trade_date, 'month', {month_start('trade_date')}, 'all', NULL) AS (grain, period_start)"
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    return (
        by_desk_day.agg(*named_columns(trade_rows="count(*)", **sketches))
        .selectExpr("*", periods)
        .groupBy("desk", "grain", "period_start")
        .agg(*sum_columns(["trade_rows"]), *named_columns(**estimates))
    )
