"""Model dependencies and transformations. Staging models are materialized as tables; the rest are views over them."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from deskbook.domain import IS_EQUITY_DESK, IS_FX_DESK
from deskbook.notes.lexicon import WORD_LISTS, Lexicon
from deskbook.notes.profiles import trader_drivers
from deskbook.notes.scoring import extract_entities
from deskbook.pnl.detail import compute_trade_pnl
from deskbook.pnl.marts import pnl_by_desk, pnl_vs_target
from deskbook.sources.catalog import Sources
from deskbook.sources.staging import (
    equity_bars,
    fx_bars,
    union_market_bars,
    stage_trades,
    stage_weights,
)

STAGING, INTERMEDIATE, MARTS = LAYERS = "staging", "intermediate", "marts"


class Model(NamedTuple):
    """Definition of a warehouse model.

    For a view, `compute` takes the upstream models listed in `reads`. For a staging table, it takes a `Sources`
    instance, and `sources` lists the source tables used. `control` is the USD column summed for build control totals.
    """

    layer: str
    compute: Callable[..., DataFrame]
    reads: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()
    control: str | None = None

    @property
    def is_table(self) -> bool:
        return self.layer == STAGING

    @property
    def stored_as(self) -> str:
        return "table" if self.is_table else "view"


def staged_trades(sources: Sources) -> DataFrame:
    return stage_trades(sources.trades)


def staged_stock_bars(sources: Sources) -> DataFrame:
    return sources.stock_metrics


def staged_currency_bars(sources: Sources) -> DataFrame:
    return sources.forex_metrics


def staged_targets(sources: Sources) -> DataFrame:
    return stage_weights(sources.weights)


def staged_word_lists(sources: Sources) -> DataFrame:
    return Lexicon.of(sources).entries


def equity_detail(trades: DataFrame, stocks: DataFrame) -> DataFrame:
    return compute_trade_pnl(trades.filter(IS_EQUITY_DESK), equity_bars(stocks))


def currency_detail(trades: DataFrame, forex: DataFrame) -> DataFrame:
    return compute_trade_pnl(trades.filter(IS_FX_DESK), fx_bars(forex))


def both_desks(equity: DataFrame, currency: DataFrame) -> DataFrame:
    return equity.unionByName(currency)


def enriched_notes(trades: DataFrame, word_lists: DataFrame) -> DataFrame:
    return extract_entities(trades, Lexicon(word_lists))


def desk_mart(trades: DataFrame, stocks: DataFrame, forex: DataFrame) -> DataFrame:
    """Compute the equivalent of aggregating int_trade_pnl directly from staging, to avoid enumerating trade pairs."""
    return pnl_by_desk(trades, union_market_bars(stocks, forex))


_TRADES = "stg_trading_books"
_STOCKS = "stg_stock_metrics"
_FOREX = "stg_forex_metrics"

# Listed in topological order: each model follows its dependencies.
MODELS = {
    _TRADES: Model(STAGING, staged_trades, sources=("trading_books",)),
    _FOREX: Model(STAGING, staged_currency_bars, sources=("forex_metrics",)),
    _STOCKS: Model(STAGING, staged_stock_bars, sources=("us_stock_metrics",)),
    "stg_weights": Model(STAGING, staged_targets, sources=("weights_table",)),
    "int_equity_trade_pnl": Model(
        INTERMEDIATE, equity_detail, (_TRADES, _STOCKS), control="pnl_usd"
    ),
    "int_fx_trade_pnl": Model(
        INTERMEDIATE, currency_detail, (_TRADES, _FOREX), control="pnl_usd"
    ),
    "int_trade_pnl": Model(
        INTERMEDIATE,
        both_desks,
        ("int_equity_trade_pnl", "int_fx_trade_pnl"),
        control="pnl_usd",
    ),
    "int_extracted_entities": Model(
        INTERMEDIATE, enriched_notes, (_TRADES, "word_lists")
    ),
    "fct_pnl_by_desk": Model(
        MARTS, desk_mart, (_TRADES, _STOCKS, _FOREX), control="total_pnl_usd"
    ),
    "fct_pnl_vs_target": Model(
        MARTS,
        pnl_vs_target,
        ("fct_pnl_by_desk", "stg_weights"),
        control="portfolio_value_usd",
    ),
    "fct_trader_drivers": Model(MARTS, trader_drivers, ("int_extracted_entities",)),
}

# The word lists are not a model, but are stored in the warehouse so that views have no external dependencies.
RELATIONS = MODELS | {
    "word_lists": Model(STAGING, staged_word_lists, sources=WORD_LISTS)
}
