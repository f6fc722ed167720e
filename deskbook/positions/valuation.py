"""Net positions and their mark-to-market valuation."""

from pyspark.sql import DataFrame

from deskbook.domain import (
    IS_VALID_FILL,
    IS_VALID_TRADE,
    IS_FX_DESK,
    IS_PRICED_DESK,
    REGION,
    SIDE_SIGN,
)
from deskbook.execution.market import BAR_KEY
from deskbook.functions.columns import (
    aliased_exprs,
    all_not_null,
    named_columns,
    sum_columns,
)
from deskbook.functions.money import AMOUNT_TYPE
from deskbook.operators.joins import skew_aware_join
from deskbook.positions.lots import POSITION_KEY

# SQL expressions for a single trade's contribution to its position.
FLOW_MEASURES = {
    "trades": "1L",
    "net_quantity": f"{SIDE_SIGN} * quantity",
    "net_cash": f"CAST(-{SIDE_SIGN} * quantity * price AS {AMOUNT_TYPE})",
}


def compute_position_flows(trades: DataFrame) -> DataFrame:
    """Compute FLOW_MEASURES for each valid fill with a non-null position key."""
    return trades.filter(
        f"{IS_VALID_FILL} AND {all_not_null(*POSITION_KEY)}"
    ).selectExpr(*POSITION_KEY, *aliased_exprs(FLOW_MEASURES))


def aggregate_net_positions(flows: DataFrame) -> DataFrame:
    return flows.groupBy(*POSITION_KEY).agg(*sum_columns(FLOW_MEASURES))


def mark_to_market(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Value each desk's position in each ticker on every day with a close, starting from its first trade.

    Trades and closes are pre-aggregated by day, so each window partition has at most one row per date.
    """
    flows = trades.filter(f"{IS_VALID_TRADE} AND {IS_PRICED_DESK}").selectExpr(
        *BAR_KEY, *aliased_exprs(FLOW_MEASURES)
    )
    closes = bars.filter("day_close > 0").select(*BAR_KEY, "day_close")
    grouped_by_day = flows.unionByName(closes, allowMissingColumns=True).groupBy(
        *BAR_KEY
    )
    running_sums = {
        name: f"sum({name}) OVER (PARTITION BY ticker, desk ORDER BY trade_date)"
        for name in FLOW_MEASURES
    }
    return (
        grouped_by_day.agg(
            *sum_columns(FLOW_MEASURES), *named_columns(day_close="max(day_close)")
        )
        .selectExpr(
            "desk",
            "ticker",
            "trade_date AS run_date",
            "day_close",
            *aliased_exprs(running_sums),
        )
        .filter(all_not_null("day_close", "trades"))
        .selectExpr(
            "* EXCEPT (trades)",
            f"CAST(net_quantity * day_close AS {AMOUNT_TYPE}) AS market_value",
        )
        .selectExpr("*", "net_cash + market_value AS total_pnl")
    )


def compute_exposure_vs_target(
    marked_positions: DataFrame, usd_rates: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute gross USD exposure, actual allocation and the amount to rebalance to target per day, desk and region.

    FX positions without a USD rate are excluded. If there are several valid targets, the highest is used.
    """
    currency_expr = f"if({IS_FX_DESK} AND contains(ticker, '/'), substr(ticker, instr(ticker, '/') + 1), NULL) AS currency"
    with_rates = skew_aware_join(
        marked_positions.selectExpr("*", currency_expr),
        usd_rates,
        ["run_date", "currency"],
        "left",
    )
    exposures = (
        with_rates.selectExpr("*", f"if({IS_FX_DESK}, usd_per_unit, 1D) AS rate")
        .filter("rate IS NOT NULL")
        .groupBy("run_date", "desk", *named_columns(region=REGION))
        .agg(*named_columns(exposure_usd="sum(abs(market_value) * rate)"))
        .selectExpr("*", "sum(exposure_usd) OVER (PARTITION BY run_date) AS day_total")
    )
    valid_weights = weights.filter("target_allocation BETWEEN 0 AND 1")
    targets = valid_weights.groupBy("desk", "region").agg(
        *named_columns(target_allocation="max(target_allocation)")
    )
    return exposures.join(targets, ["desk", "region"], "left").selectExpr(
        "run_date",
        "desk",
        "region",
        "exposure_usd",
        "try_divide(exposure_usd, day_total) AS actual_allocation",
        "target_allocation",
        "target_allocation * day_total - exposure_usd AS rebalance_usd",
    )
