"""Historical value at risk (VaR), computed by applying each past day's price changes to current positions."""

from pyspark.sql import DataFrame

from deskbook.domain import HAS_VALID_SIDE, IS_EQUITY_DESK, SIDE_SIGN
from deskbook.execution.market import get_daily_closes
from deskbook.functions.columns import all_not_null, named_columns
from deskbook.functions.money import AMOUNT_TYPE
from deskbook.operators.joins import skew_aware_join
from deskbook.operators.parallel import run_in_parallel
from deskbook.operators.skew import get_shuffle_partitions
from deskbook.storage.scratch import materialize

# A trader's positions are split into chunks of roughly this size, each valued in a single task.
POSITIONS_PER_CHUNK = 1000


def compute_value_at_risk(
    trades: DataFrame, bars: DataFrame, tail_percent: int = 5
) -> DataFrame:
    """Compute VaR at the `tail_percent` percentile and the worst daily loss per trader with open equity positions.

    Each ticker's dates and price changes are packed into two flat arrays with at most one element per day. They are
    exploded only after repartitioning by trader, so the many position-day rows are aggregated locally, never shuffled.
    """
    spark = trades.sparkSession
    positions, (price_changes, num_scenarios) = run_in_parallel(
        spark, lambda: _get_open_positions(trades), lambda: _compute_daily_returns(bars)
    )
    position_counts = positions.groupBy("trader_name").agg(
        *named_columns(open_positions="count(*)")
    )
    with_counts = skew_aware_join(positions, position_counts, ["trader_name"])
    salt_expr = (
        f"pmod(xxhash64(ticker), open_positions div {POSITIONS_PER_CHUNK} + 1) AS part"
    )
    unsalted = with_counts.filter(f"open_positions < {POSITIONS_PER_CHUNK}")
    salted = with_counts.filter(f"open_positions >= {POSITIONS_PER_CHUNK}").selectExpr(
        "*", salt_expr
    )
    scenario_pnl = _compute_scenario_pnl(unsalted, price_changes, "trader_name").union(
        _compute_scenario_pnl(salted, price_changes, "trader_name", "part")
    )
    zero_padding = f"array_repeat(CAST(0 AS {AMOUNT_TYPE}), {num_scenarios} - coalesce(array_size(results), 0))"
    sorted_pnl = position_counts.join(scenario_pnl, "trader_name", "left").selectExpr(
        *position_counts.columns,
        f"sort_array(concat(coalesce(results, array()), {zero_padding})) AS ascending",
    )
    return sorted_pnl.selectExpr(
        *position_counts.columns,
        f"-get(ascending, {(num_scenarios * tail_percent - 1) // 100}) AS value_at_risk_usd",
        "-get(ascending, 0) AS worst_loss_usd",
    )


def _compute_scenario_pnl(
    positions: DataFrame, price_changes: DataFrame, *partition_cols: str
) -> DataFrame:
    """Collect each trader's P&L per day with a price change into `results`, partitioning by `partition_cols`."""
    repartition_args = get_shuffle_partitions(positions.sparkSession), *partition_cols
    # Spark optimises away the second repartition if the price changes are small enough to broadcast.
    return (
        positions.repartition(*repartition_args)
        .join(price_changes, "ticker")
        .repartition(*repartition_args)
        .selectExpr(
            "trader_name",
            "position",
            "inline(arrays_zip(days, moves)) AS (trade_date, move)",
        )
        .groupBy("trader_name", "trade_date")
        .agg(*named_columns(result="sum(position * move)"))
        .groupBy("trader_name")
        .agg(*named_columns(results="collect_list(result)"))
    )


def _get_open_positions(trades: DataFrame) -> DataFrame:
    group_key = ["trader_name", "ticker"]
    valid_trades = trades.filter(
        f"{IS_EQUITY_DESK} AND {HAS_VALID_SIDE} AND quantity > 0 AND {all_not_null(*group_key)}"
    )
    positions = valid_trades.groupBy(*group_key).agg(
        *named_columns(position=f"sum({SIDE_SIGN} * quantity)")
    )
    return materialize(positions.filter("position != 0"), "open-positions")


def _compute_daily_returns(bars: DataFrame) -> tuple[DataFrame, int]:
    """Return each ticker's close-to-close price changes (`moves`) and dates (`days`), and the distinct date count."""
    # Closes are positive, so their difference fits the same type, which takes a third of the space of a wider one.
    price_type = dict(bars.dtypes)["day_close"]
    change_expr = f"CAST(day_close - lag(day_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS {price_type}) AS move"
    daily_changes = (
        get_daily_closes(bars.filter(IS_EQUITY_DESK))
        .selectExpr("ticker", "trade_date", change_expr)
        .filter("move IS NOT NULL")
    )
    series = daily_changes.groupBy("ticker").agg(
        *named_columns(series="sort_array(collect_list(struct(trade_date, move)))")
    )
    price_changes = materialize(
        series.selectExpr(
            "ticker", "series.trade_date AS days", "series.move AS moves"
        ),
        "moves",
    )
    return price_changes, price_changes.selectExpr("explode(days)").distinct().count()
