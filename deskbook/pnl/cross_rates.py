"""Daily USD rates for every quoted currency, using cross rates where there is no direct quote."""

import pandas as pd
from pyspark.sql import DataFrame

from deskbook.domain import IS_FX_DESK
from deskbook.execution.market import get_daily_closes

CURRENCY_PAIR_PATTERN = r"\A[A-Z]{3}/[A-Z]{3}\z"


def compute_usd_rates(bars: DataFrame) -> DataFrame:
    """Return the shortest path to USD (`hops`, `via_currency`) and `usd_per_unit` for each run_date and currency.

    Bars are first reduced to one close per pair and day, so each day's graph is bounded by the number of currency
    pairs rather than the number of bars. The breadth-first search runs in parallel across days.
    """
    quotes = get_daily_closes(
        bars.where(f"{IS_FX_DESK} AND ticker RLIKE r'{CURRENCY_PAIR_PATTERN}'")
    ).selectExpr(
        "trade_date AS run_date",
        "left(ticker, 3) AS base",
        "right(ticker, 3) AS quote",
        "CAST(day_close AS double) AS close",
    )

    def resolve_rates_bfs(daily_quotes: pd.DataFrame) -> pd.DataFrame:
        closes = dict(
            zip(zip(daily_quotes["base"], daily_quotes["quote"]), daily_quotes["close"])
        )
        neighbors: dict[str, set[str]] = {}
        for base, quote in closes:
            neighbors.setdefault(base, set()).add(quote)
            neighbors.setdefault(quote, set()).add(base)
        resolved = {"USD": (0, None, 1.0)}
        frontier = ["USD"]
        while frontier:
            next_frontier = []
            for via in sorted(frontier):
                hops, _, via_rate = resolved[via]
                for currency in neighbors.get(via, set()) - resolved.keys():
                    direct_rate = closes.get((currency, via))
                    resolved[currency] = (
                        hops + 1,
                        via,
                        (
                            via_rate * direct_rate
                            if direct_rate
                            else via_rate / closes[via, currency]
                        ),
                    )
                    next_frontier.append(currency)
            frontier = next_frontier
        run_date = daily_quotes["run_date"].iloc[0]
        return pd.DataFrame(
            [
                (run_date, currency, *resolved.get(currency, (None, None, None)))
                for currency in neighbors
            ]
        )

    schema = "run_date date, currency string, hops int, via_currency string, usd_per_unit double"
    return (
        quotes.where("base != quote")
        .groupBy("run_date")
        .applyInPandas(resolve_rates_bfs, schema)
    )
