import random
from collections import defaultdict
from fractions import Fraction

import pytest

from deskbook.definitions import render_sql
from deskbook.operators import skew
from deskbook.positions import jobs
from tests.compare import run_sql, values
from tests.tables import make_stock_bar, make_trade


def compute_reference_average_costs(source_dir) -> dict[tuple, tuple]:
    """Compute each position's moving average cost sequentially, using exact rational arithmetic."""
    ordered_trades_sql = f"FROM ({render_sql('valid_trades')}) ORDER BY trade_date, trade_id, trade_type, price, quantity"
    states = defaultdict(lambda: (0, 0, None, 0))
    for row in run_sql(ordered_trades_sql, source_dir).to_pylist():
        key = row["desk"], row["trader_name"], row["ticker"]
        trade_count, net_qty, avg_cost, realized_pnl = states[key]
        signed_qty = row["quantity"] * (1 if row["trade_type"] == "BUY" else -1)
        price = Fraction(row["price"])
        if net_qty * signed_qty >= 0:
            avg_cost = ((avg_cost or 0) * net_qty + price * signed_qty) / (
                net_qty + signed_qty
            )
        elif abs(signed_qty) <= abs(net_qty):
            realized_pnl += (avg_cost - price) * signed_qty
        else:
            realized_pnl = realized_pnl + (price - avg_cost) * net_qty
            avg_cost = price
        states[key] = (
            trade_count + 1,
            net_qty + signed_qty,
            avg_cost if net_qty + signed_qty else None,
            realized_pnl,
        )
    return states


def assert_matches_reference_costs(spark, source_dir, error=1e-5):
    expected = compute_reference_average_costs(source_dir)
    actual = {
        row[:3]: row[3:] for row in jobs.average_cost_pnl(spark, source_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (trade_count, net_qty, avg_cost, realized_pnl) in expected.items():
        assert actual[key][:2] == (trade_count, net_qty)
        assert actual[key][2] == (
            avg_cost and pytest.approx(float(avg_cost), rel=1e-12)
        )
        assert actual[key][3] == pytest.approx(float(realized_pnl), abs=error)


def test_average_cost_matches_sequential_reference(spark, data_dir):
    assert_matches_reference_costs(spark, data_dir / "sf0.01")


def test_average_cost_handles_skew_split_positions_with_edge_case_rows(
    spark, tangled, monkeypatch, setting
):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 4)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_reference_costs(spark, tangled)


def test_average_cost_is_numerically_stable_over_thousands_of_round_trips(
    spark, source
):
    alternating_trades = [
        make_trade(n, 1, "SELL" if n % 2 else "BUY", 1_000_000, f"{100 + n % 7}.0001")
        for n in range(4001)
    ]
    assert_matches_reference_costs(
        spark,
        source(trading_books=[make_trade(-1, 1, "BUY", 1, "90"), *alternating_trades]),
    )


def test_realized_pnl_of_large_positions_is_accurate_to_a_thousandth(spark, source):
    rng, trades = random.Random(0), []
    for trader, sell_probability in enumerate([0, 0, 0.002, 0.1, 0.3, 0.5, 0.9]):
        for n in range(1000):
            side = "SELL" if rng.random() < sell_probability else "BUY"
            quantity = rng.randrange(60_000_000, 120_000_000)
            trades.append(
                make_trade(
                    n,
                    1,
                    side,
                    quantity,
                    f"{rng.uniform(145, 155):.4f}",
                    trader=str(trader),
                )
            )
    source_dir = source(trading_books=trades)
    assert_matches_reference_costs(spark, source_dir, error=0.001)
    assert values(
        jobs.average_cost_pnl(spark, source_dir).filter("trader_name < '2'"),
        "realized_pnl",
    ) == [0, 0]


def test_fifo_covers_short_sale_with_later_buys(spark, source):
    trades = [
        make_trade(1, 1, "SELL", 5, "10"),
        make_trade(2, 3, "BUY", 3, "8"),
        make_trade(3, 4, "BUY", 9, "11"),
    ]
    lots_df = jobs.fifo_realized_pnl(spark, source(trading_books=trades))
    assert values(lots_df, "buy_trade_id", "quantity", "pnl", "holding_days") == [
        (2, 3, 6, -2),
        (3, 2, -2, -3),
    ]


def test_value_at_risk_is_95th_percentile_loss(spark, source):
    closes = [100, 90, 83, 80] + [80] * 18
    trades = [
        make_trade(1, 1, "BUY", 2, "1"),
        make_trade(2, 1, "SELL", 1, "1", "NOBARS", "Zoë"),
    ]
    source_dir = source(
        trading_books=trades,
        us_stock_metrics=[make_stock_bar(n + 1, "1", c) for n, c in enumerate(closes)],
    )
    columns = "trader_name", "value_at_risk_usd", "worst_loss_usd"
    assert values(jobs.trader_value_at_risk(spark, source_dir), *columns) == [
        ("Ada", 14, 20),
        ("Zoë", 0, 0),
    ]
    source(us_stock_metrics=[make_stock_bar(1, "1", "1")])
    assert values(jobs.trader_value_at_risk(spark, source_dir), *columns) == [
        ("Ada", None, None),
        ("Zoë", None, None),
    ]
