"""Matched P&L reports: trader rankings, period rollups, attribution and trends over time."""

from pyspark.sql import DataFrame

from deskbook.domain import IS_EQUITY_DESK, IS_FX_DESK
from deskbook.execution.market import BAR_KEY, get_daily_closes
from deskbook.functions.columns import named_columns, sum_columns
from deskbook.functions.money import (
    AMOUNT_TYPE,
    safe_divide,
    subtract_usd,
    multiply_usd,
)
from deskbook.functions.times import month_start
from deskbook.operators.joins import skew_aware_join
from deskbook.pnl.books import (
    PAIRED_PNL_EXPR,
    usd_pnl_expr,
    aggregate_sell_days,
    select_valued_sides,
    join_daily_rates,
)
from deskbook.pnl.cross_rates import CURRENCY_PAIR_PATTERN
from deskbook.pnl.outcomes import compute_pair_outcomes


def build_leaderboard(trades: DataFrame, bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` traders by P&L for each desk and sell month. Each pair is counted once."""
    constant_id_trades = trades.drop("trade_id").selectExpr("*", "0L AS trade_id")
    totals = (
        compute_pair_outcomes(constant_id_trades, bars, sells_only=True)
        .groupBy(
            "desk", *named_columns(month_start=month_start("trade_date")), "trader_name"
        )
        .agg(*sum_columns(["pairs", "winning_pairs", "pnl_usd"]))
    )
    # Spark pushes the rank limit down into each task before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY desk, month_start ORDER BY pnl_usd DESC, trader_name) AS place"
    ranked = totals.selectExpr(
        "desk",
        "month_start",
        rank_expr,
        "trader_name",
        "pairs",
        "winning_pairs",
        "pnl_usd",
    )
    return ranked.filter(f"place <= {top_n}")


def compute_pnl_attribution(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Split equity P&L per trader and month into the close-to-close market move, buy execution and sell execution."""
    sides = skew_aware_join(
        select_valued_sides(trades.filter(IS_EQUITY_DESK)),
        get_daily_closes(bars),
        BAR_KEY,
    )
    sell_days = aggregate_sell_days(
        sides.selectExpr("*", "weight * day_close AS mark"),
        ["trades", "weight", "value", "mark"],
    )
    components = {
        "market_usd": "sell_mark * buy_weight - buy_mark * sell_weight",
        "buy_execution_usd": "(buy_mark - buy_value) * sell_weight",
        "sell_execution_usd": "(sell_value - sell_mark) * buy_weight",
        "pnl_usd": PAIRED_PNL_EXPR,
    }
    return sell_days.groupBy(
        "trader_name", *named_columns(month_start=month_start("trade_date"))
    ).agg(
        *named_columns(pairs="sum(buy_trades * sell_trades)"),
        *named_columns(
            **{
                name: f"CAST(sum({expr}) AS {AMOUNT_TYPE})"
                for name, expr in components.items()
            }
        ),
    )


def compute_pnl_by_currency(
    trades: DataFrame, bars: DataFrame, usd_rates: DataFrame
) -> DataFrame:
    """Compute daily FX P&L per quote currency, with its correct USD conversion and the amount the marts report."""
    sides = select_valued_sides(
        trades.filter(f"{IS_FX_DESK} AND ticker RLIKE r'{CURRENCY_PAIR_PATTERN}'")
    )
    pnl_by_ticker = (
        aggregate_sell_days(sides, ["trades", "weight", "value"])
        .groupBy(*BAR_KEY)
        .agg(
            *named_columns(
                pairs="sum(buy_trades * sell_trades)", pnl=f"sum({PAIRED_PNL_EXPR})"
            )
        )
    )
    totals = (
        join_daily_rates(pnl_by_ticker, bars)
        .groupBy(*named_columns(sell_date="trade_date", currency="right(ticker, 3)"))
        .agg(
            *named_columns(
                pairs="sum(pairs * bars)",
                pnl="sum(pnl * bars)",
                reported_usd=f"sum({usd_pnl_expr('pnl')})",
            )
        )
    )
    rates = usd_rates.selectExpr("run_date AS sell_date", "currency", "usd_per_unit")
    return (
        totals.join(rates, ["sell_date", "currency"], "left")
        .selectExpr(
            *totals.columns, "if(currency = 'USD', 1D, usd_per_unit) AS usd_per_unit"
        )
        .selectExpr("*", "CAST(pnl AS double) * usd_per_unit AS converted_usd")
    )


def compute_period_rollup(desk_pnl: DataFrame) -> DataFrame:
    """Roll up desk P&L by month, with region and desk subtotals and a firm-wide total."""
    monthly = desk_pnl.selectExpr("*", f"{month_start('trade_date')} AS month_start")
    rated_trades_expr = (
        "sum(best_price_trades + worst_price_trades + middle_price_trades)"
    )
    totals = monthly.rollup("desk", "region", "month_start").agg(
        *named_columns(
            grain="CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'region' WHEN 3 THEN 'desk' ELSE 'firm' END",
            tickers="count(DISTINCT ticker)",
            trading_days="count(DISTINCT trade_date)",
            pnl_usd="sum(total_pnl_usd)",
            best_price_share=safe_divide("sum(best_price_trades)", rated_trades_expr),
        )
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def compute_max_drawdowns(desk_pnl: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of cumulative P&L and its recovery date for each desk and ticker."""
    partition_clause = "PARTITION BY ticker, desk"
    peaks = desk_pnl.filter("cumulative_pnl_usd IS NOT NULL").selectExpr(
        *BAR_KEY,
        "cumulative_pnl_usd AS running",
        f"greatest(max(cumulative_pnl_usd) OVER ({partition_clause} ORDER BY trade_date), 0) AS peak",
    )
    drawdowns = peaks.selectExpr("*", f"{subtract_usd('peak', 'running')} AS fall")
    with_trough = drawdowns.selectExpr(
        "*",
        f"first(struct(fall, trade_date, peak)) OVER ({partition_clause} ORDER BY fall DESC, trade_date) AS trough",
    )
    is_recovered = (
        "trough.fall > 0 AND trade_date > trough.trade_date AND running >= trough.peak"
    )
    return with_trough.groupBy("desk", "ticker").agg(
        *named_columns(
            max_drawdown_usd="max(fall)",
            trough_date="max(if(trough.fall > 0, trough.trade_date, NULL))",
            peak_usd="max(if(trough.fall > 0, trough.peak, NULL))",
            recovery_date=f"min(if({is_recovered}, trade_date, NULL))",
            final_pnl_usd="max_by(running, trade_date)",
        )
    )


def compute_target_coverage(desk_pnl: DataFrame, weights: DataFrame) -> DataFrame:
    """Return P&L and target count per month, desk and region, and whether the allocation report omits or repeats it."""
    group_key = ["desk", "region"]
    monthly = desk_pnl.groupBy(
        *group_key, *named_columns(month_start=month_start("trade_date"))
    )
    target_counts = weights.groupBy(*group_key).agg(*named_columns(listed="count(*)"))
    return (
        monthly.agg(*named_columns(pnl_usd="sum(total_pnl_usd)"))
        .join(target_counts, group_key, "left")
        .selectExpr(
            "* EXCEPT (listed)",
            "coalesce(listed, 0L) AS targets",
            f"{multiply_usd('pnl_usd', 'coalesce(listed, 0L)')} AS reported_usd",
            "CASE WHEN listed IS NULL THEN 'left_out' WHEN listed > 1 THEN 'repeated' ELSE 'reported' END AS outcome",
        )
    )


def find_status_streaks(allocations: DataFrame) -> DataFrame:
    """Find runs of consecutive report days with the same allocation status, per desk, region and target."""
    partition_key = ["desk", "region", "target_allocation"]
    daily_statuses = allocations.filter("target_allocation IS NOT NULL").select(
        *partition_key, "trade_date", "allocation_status", "allocation_variance"
    )
    window_spec = f"OVER (PARTITION BY {', '.join(partition_key)} ORDER BY trade_date)"
    streaks = (
        daily_statuses.distinct()
        .selectExpr(
            "*",
            f"NOT allocation_status <=> lag(allocation_status) {window_spec} AS turned",
        )
        .selectExpr("*", f"count_if(turned) {window_spec} AS streak")
        .groupBy(*partition_key, "streak", "allocation_status")
        .agg(
            *named_columns(
                first_date="min(trade_date)",
                last_date="max(trade_date)",
                report_days="count(*)",
                max_abs_variance="max(abs(allocation_variance))",
            )
        )
    )
    return streaks.select(
        *partition_key,
        "first_date",
        "last_date",
        "allocation_status",
        "report_days",
        "max_abs_variance",
    )
