"""The FX desk's open position in each currency, netted across all currency pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit

from deskbook.domain import IS_VALID_FILL, IS_FX_DESK
from deskbook.functions.columns import sum_columns
from deskbook.functions.money import AMOUNT_TYPE
from deskbook.pnl.cross_rates import CURRENCY_PAIR_PATTERN
from deskbook.positions.valuation import FLOW_MEASURES
from deskbook.storage.scratch import materialize


def compute_net_currency_positions(
    trades: DataFrame, usd_rates: DataFrame
) -> DataFrame:
    """Compute each currency's balance and USD value for every date with rates, starting from its first trade.

    A trade affects both currencies of its pair. Flows are pre-aggregated by day, so each window partition has at most
    one row per date. Each balance is then forward-filled until the currency's next flow.
    """
    rates = materialize(
        usd_rates.select("run_date", "currency", "usd_per_unit"), "usd-rates"
    )
    date_range = rates.selectExpr("min(run_date)", "max(run_date)").first()
    first_day, last_day = (lit(day).cast("date") for day in date_range)
    is_currency_pair = f"ticker RLIKE r'{CURRENCY_PAIR_PATTERN}' AND left(ticker, 3) != right(ticker, 3)"
    leg_exprs = f"left(ticker, 3), CAST({FLOW_MEASURES['net_quantity']} AS {AMOUNT_TYPE}), right(ticker, 3), {FLOW_MEASURES['net_cash']}"
    window_spec = "OVER (PARTITION BY currency ORDER BY trade_date)"
    balances = (
        trades.filter(
            f"{IS_FX_DESK} AND {IS_VALID_FILL} AND trade_date IS NOT NULL AND {is_currency_pair}"
        )
        .selectExpr("trade_date", f"stack(2, {leg_exprs}) AS (currency, amount)")
        .groupBy("currency", "trade_date")
        .agg(*sum_columns(["amount"]))
        .selectExpr(
            "*",
            f"sum(amount) {window_spec} AS net_amount",
            f"lead(trade_date) {window_spec} - 1 AS until",
        )
        .withColumns(
            {
                "since": greatest("trade_date", first_day),
                "until": least("until", last_day),
            }
        )
    )
    daily_balances = balances.filter("since <= until").selectExpr(
        "*", "explode(sequence(since, until)) AS run_date"
    )
    with_rates = daily_balances.join(
        rates.select("run_date").distinct(), "run_date"
    ).join(rates, ["run_date", "currency"], "left")
    rate_expr = "if(currency = 'USD', 1D, usd_per_unit)"
    return with_rates.selectExpr(
        "run_date",
        "currency",
        "net_amount",
        f"{rate_expr} AS usd_per_unit",
        f"net_amount * {rate_expr} AS net_usd",
    )
