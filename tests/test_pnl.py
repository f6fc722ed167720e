"""Tests for the P&L rules, using examples small enough to verify by hand."""

from decimal import Decimal

import pytest

from deskbook.definitions import render_sql
from deskbook.pnl import detail, jobs, marts
from deskbook.sources.catalog import Sources
from tests.compare import assert_matches_definition, assert_same_rows, run_sql, values
from tests.tables import (
    EQUITY,
    FX,
    day,
    make_fx_bar,
    make_stock_bar,
    generate_edge_case_tables,
    make_trade,
)


def test_each_buy_matches_all_later_sells_and_both_legs_are_counted(spark, source):
    # Prices and quantities come from the worked example in FIXTURES.md, section 3.
    source_dir = source(
        trading_books=[
            make_trade(1, 1, "BUY", 100, "175.50"),
            make_trade(2, 1, "SELL", 100, "178.25"),
            make_trade(3, 2, "BUY", 150, "176.25"),
            make_trade(4, 2, "SELL", 150, "179.50"),
            make_trade(5, 3, "BUY", 200, "177.50"),
            make_trade(6, 3, "SELL", 200, "180.25"),
            make_trade(7, 1, "BUY", 100_000, "1.085", "EUR/USD", desk=FX),
            make_trade(8, 1, "SELL", 100_000, "1.092", "EUR/USD", desk=FX),
            make_trade(9, 2, "SELL", 100_000, "1.095", "EUR/USD", desk=FX),
        ],
        us_stock_metrics=[
            make_stock_bar(day_number, "176", "178") for day_number in (1, 2, 3)
        ],
        forex_metrics=[
            make_fx_bar(day_number, "1.08", "1.25") for day_number in (1, 2)
        ],
        weights_table=[("North America", EQUITY, 0.75), ("Europe", FX, 0.25)],
    )
    sources = Sources(spark, source_dir)
    desk_pnl_df = marts.pnl_by_desk(sources.trades, sources.bars)
    assert values(
        desk_pnl_df,
        "ticker",
        "total_trades",
        "total_quantity",
        "total_pnl_usd",
        "cumulative_pnl_usd",
    ) == [
        ("AAA", 1, 200, 550, 550),
        ("AAA", 2, 550, 1775, 2325),
        ("AAA", 3, 1050, 3250, 5575),
        ("EUR/USD", 1, 200_000, 1750, 1750),
    ]
    first_day_df = marts.pnl_vs_target(desk_pnl_df, sources.weights).filter(
        f"trade_date = '{day(1)}'"
    )
    assert values(first_day_df, "desk", "actual_allocation", "allocation_status") == [
        (EQUITY, 550 / 2300, "Underweight"),
        (FX, 1750 / 2300, "Overweight"),
    ]


def test_day_with_zero_net_pnl_is_on_target(spark, source):
    source_dir = source(
        trading_books=[
            make_trade(1, 1, "BUY", 5, "10"),
            make_trade(2, 1, "SELL", 5, "10"),
        ],
        us_stock_metrics=[make_stock_bar(1, "10", "11")],
        forex_metrics=[],
        weights_table=[("North America", EQUITY, 0.75)],
    )
    streaks_df = jobs.allocation_status_streaks(spark, source_dir)
    assert values(streaks_df, "allocation_status", "max_abs_variance") == [
        ("On Target", None)
    ]


def test_legs_join_to_pairs_on_trade_id_only(spark, source):
    source_dir = source(
        trading_books=[
            make_trade(1, 1, "BUY", 1, "10"),
            make_trade(2, 2, "SELL", 1, "13"),
            make_trade(1, 1, "HOLD", 7, "50", "BBB", "Émile"),
            make_trade(3, 1, "BUY", 1, "10", trader="Zoë"),
            make_trade(3, 1, "SELL", 2, "11", trader="Zoë"),
        ],
        us_stock_metrics=[
            make_stock_bar(1, "10", "11"),
            make_stock_bar(1, "50", "51", "BBB"),
        ],
    )
    sources = Sources(spark, source_dir)
    # The day 2 sell has no price bar. The pair with ID 3 on both sides joins to each leg with that ID exactly once.
    assert values(
        detail.compute_trade_pnl(sources.trades, sources.equity_bars),
        "trade_id",
        "ticker",
        "quantity",
        "pnl",
    ) == [
        (1, "AAA", 1, 3),
        (1, "BBB", 7, 3),
        (3, "AAA", 1, 1),
        (3, "AAA", 2, 1),
    ]


def test_trade_pnl_matches_naive_join_on_buy_or_sell_id(spark, tangled):
    reference_sql = f"""
        SELECT leg.trade_id, leg.ticker, buy_trade_id, sell_trade_id, pnl_usd
        FROM ({render_sql("trade_vs_market")}) leg JOIN ({render_sql("matched_pnl")}) pair
        ON leg.desk = pair.desk AND leg.trade_id IN (buy_trade_id, sell_trade_id)"""
    expected = run_sql(reference_sql, tangled)
    sources = Sources(spark, tangled)
    assert_same_rows(
        detail.compute_trade_pnl(sources.trades, sources.bars)
        .select(expected.column_names)
        .toArrow(),
        expected,
    )


@pytest.mark.parametrize("ids", [3, 80, 100_000])
def test_aggregates_match_definition_with_duplicate_trade_ids(spark, source, ids):
    source_dir = source(**generate_edge_case_tables(seed=ids, trades=300, ids=ids))
    assert_matches_definition(
        jobs.daily_desk_metrics(spark, source_dir), "daily_desk_metrics", source_dir
    )
    assert_matches_definition(
        jobs.pnl_by_trade(spark, source_dir), "pnl_by_trade", source_dir
    )


def test_large_amounts_preserve_eight_decimal_places(spark, source):
    source_dir = source(
        trading_books=[
            make_trade(1, 1, "BUY", 9_000_000_007, "0.0001", "EUR/USD", desk=FX),
            make_trade(2, 1, "SELL", 1, "98765432.1234", "EUR/USD", desk=FX),
        ],
        us_stock_metrics=[],
        forex_metrics=[make_fx_bar(1, "1", "15432.1237")],
    )
    expected_pnl = Decimal(f"{987654321233 * 9_000_000_007 * 154321237}e-8")
    assert values(jobs.fx_matched_pnl(spark, source_dir), "pnl_usd") == [expected_pnl]
    expected_total = Decimal(f"{2 * 987654321233 * 9_000_000_007 * 154321237}e-8")
    assert values(
        jobs.total_portfolio_value(spark, source_dir), "total_portfolio_value_usd"
    ) == [expected_total]


def test_cross_rates_use_shortest_path_and_break_ties_alphabetically(spark, source):
    quotes = {
        "BBB/USD": "4",
        "USD/AAA": "2",
        "CCC/BBB": "9",
        "CCC/AAA": "3",
        "AAA/CCC": "7",
        "CCC/DDD": "6",
    }
    source_dir = source(
        forex_metrics=[
            make_fx_bar(1, "1", close, pair)
            for pair, close in (quotes | {"XXX/YYY": "1"}).items()
        ]
    )
    assert values(
        jobs.fx_usd_cross_rates(spark, source_dir),
        "currency",
        "hops",
        "via_currency",
        "usd_per_unit",
    ) == [
        ("AAA", 1, "USD", 0.5),
        ("BBB", 1, "USD", 4.0),
        ("CCC", 2, "AAA", 1.5),
        ("DDD", 3, "CCC", 0.25),
        ("USD", 0, None, 1.0),
        ("XXX", None, None, None),
        ("YYY", None, None, None),
    ]
