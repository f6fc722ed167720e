from decimal import Decimal

import numpy as np
import pytest

from deskbook.definitions import render_sql
from deskbook.execution import jobs
from deskbook.execution.styles import STYLE_FEATURES, assign_styles
from deskbook.functions.money import basis_points, rounded_percent, price_to_ticks
from deskbook.storage.table import Table
from tests.compare import assert_matches_definition, run_sql, values
from tests.tables import make_stock_bar, make_trade


def test_percentages_round_half_away_from_zero_only_on_exact_ties(spark, source):
    trades = [
        make_trade(1, 1, "BUY", 1, "8.0004"),
        make_trade(2, 1, "SELL", 1, "8.0004"),
        make_trade(3, 2, "BUY", 1, "8"),
    ]
    trades += [
        make_trade(4, 3, "BUY", 1, "8"),
        make_trade(5, 1, "SELL", 1, "99999999999999.9999"),
    ]
    bars = [
        make_stock_bar(1, "8", "9"),
        make_stock_bar(2, "8.0004", "9"),
        make_stock_bar(3, "0", "9"),
    ]
    performance_df = jobs.equity_trade_vs_market(
        spark, source(trading_books=trades, us_stock_metrics=bars)
    )
    expected = [Decimal("-0.01"), Decimal("0.01"), 0, None, 1249999999999900]
    assert values(performance_df, "trade_id", "vs_open_performance_pct") == list(
        enumerate(expected, 1)
    )


def test_double_basis_points_match_decimal_percentages(spark):
    prices_df = spark.range(400_000).selectExpr(
        "CAST((id % 2001 - 1000) * 0.0007 AS decimal(18,4)) AS part",
        "CAST((id div 2001 - 20) * 0.4 + id % 2 * 0.0001 AS decimal(18,4)) AS whole",
    )
    match_condition = f"double({rounded_percent('part', 'whole')} * 100) <=> {basis_points(price_to_ticks('part'), price_to_ticks('whole'))}"
    assert prices_df.where(f"NOT ({match_condition})").isEmpty()


@pytest.fixture(params=["odd rows", "sf0.01"])
def folder(request, tangled, data_dir):
    return tangled if request.param == "odd rows" else data_dir / request.param


def test_approx_quantiles_are_within_one_percent_rank_error(spark, folder):
    reference_sql = f"""
        SELECT desk, ticker, list(vs_close_performance_pct) AS edges FROM ({render_sql("trade_vs_market")})
        WHERE vs_close_performance_pct IS NOT NULL GROUP BY ALL"""
    groups = {
        (row["desk"], row["ticker"]): row["edges"]
        for row in run_sql(reference_sql, folder).to_pylist()
    }
    estimates = jobs.approx_execution_quantiles(spark, folder).collect()
    assert {row[:2]: row.trades for row in estimates} == {
        key: len(samples) for key, samples in groups.items()
    }
    for row in estimates:
        samples = groups[row[:2]]
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            assert estimate in samples
            assert (
                sum(x < estimate for x in samples)
                <= (quantile + 0.01) * len(samples) + 1
            )
            assert (
                sum(x <= estimate for x in samples)
                >= (quantile - 0.01) * len(samples) - 1
            )


def test_regression_matches_numpy_least_squares(spark, folder):
    reference_sql = f"""
        SELECT desk, ticker, list(vs_open_performance_pct::DOUBLE) AS y,
            list([1, ln(quantity), if(trade_type = 'BUY', -1, 1) * market_daily_performance_pct::DOUBLE]) AS x
        FROM ({render_sql("trade_vs_market")})
        WHERE quantity > 0 AND abs(vs_open_performance_pct) <= 50 AND abs(market_daily_performance_pct) <= 50
        GROUP BY ALL HAVING count(*) >= 30"""
    groups = run_sql(reference_sql, folder).to_pylist()
    fits = {
        row[:2]: list(row[2:])
        for row in jobs.execution_cost_regression(spark, folder).collect()
    }
    assert len(fits) == len(groups) > 0
    for group in groups:
        coefficients, residual_sum_squares, *_ = np.linalg.lstsq(group["x"], group["y"])
        expected = [
            len(group["y"]),
            *coefficients,
            np.sqrt(residual_sum_squares[0] / len(group["y"])),
        ]
        assert fits[group["desk"], group["ticker"]] == pytest.approx(expected, abs=1e-8)


def test_regression_is_null_for_collinear_features(spark, source):
    quantity_fns = {
        "ONE_SIZE": lambda n: 7,
        "IN_LINE": lambda n: 10 ** (n % 3),
        "FREE": lambda n: n + 1,
    }
    trades = [
        make_trade(n, 1 + n % 3, "SELL", quantity_fn(n), 100 + n % 3, ticker)
        for ticker, quantity_fn in quantity_fns.items()
        for n in range(30)
    ]
    bars = [
        make_stock_bar(1 + n, 100, 100 + n, ticker)
        for ticker in quantity_fns
        for n in range(3)
    ]
    fits_df = jobs.execution_cost_regression(
        spark, source(trading_books=trades, us_stock_metrics=bars, forex_metrics=[])
    )
    assert values(fits_df, "ticker", "market_slope", "rmse") == [
        ("FREE", pytest.approx(1), 0),
        ("IN_LINE", None, None),
        ("ONE_SIZE", None, None),
    ]


def test_traders_are_assigned_to_nearest_stored_centroid(spark, data_dir, out):
    clustered_df = jobs.trader_style_clusters(spark, data_dir / "sf0.01", out)
    assert_matches_definition(
        clustered_df.drop("style"), "trader_shares", data_dir / "sf0.01"
    )
    traders = clustered_df.toPandas()
    centroids = Table(spark, f"{out}/style_centres").read().orderBy("style").toPandas()
    assert list(centroids["style"]) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        centroids[list(STYLE_FEATURES)],
        traders.groupby("style")[list(STYLE_FEATURES)].mean(),
    )
    offsets = (
        traders[list(STYLE_FEATURES)].to_numpy()[:, None]
        - centroids[list(STYLE_FEATURES)].to_numpy()
    )
    assert ((offsets**2).sum(axis=2).argmin(axis=1) == traders["style"]).mean() >= 0.99


def test_style_features_match_definition_on_edge_case_rows(spark, tangled):
    assert_matches_definition(
        jobs.trader_style_clusters(spark, tangled).drop("style"),
        "trader_shares",
        tangled,
    )


@pytest.mark.parametrize("points", [1, 2])
def test_cluster_count_does_not_exceed_distinct_points(spark, points):
    features_df = spark.range(6).selectExpr(
        *[f"id % {points} / 2 AS {name}" for name in STYLE_FEATURES]
    )
    assert set(values(assign_styles(features_df), "style")) == set(range(points))
