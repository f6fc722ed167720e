import json
from datetime import datetime

import pytest

from deskbook.quality import jobs
from deskbook.sources.catalog import Sources
from deskbook.storage.table import Table
from tests.compare import assert_same_rows, run_sql, values
from tests.tables import (
    EQUITY,
    make_trade_change,
    make_fx_bar,
    make_stock_bar,
    make_trade,
)


def test_custom_checks_run_and_overwrite_stored_failures(spark, source, out, tmp_path):
    config_path = tmp_path / "checks.toml"
    config_path.write_text(
        '[sources.trading_books]\nseverity = "error"\nexpression = { quantity = "< 100" }'
    )
    source_dir = source(
        trading_books=[
            make_trade(1, 1, "BUY", 500, "1"),
            make_trade(2, 1, "BUY", 5, "1"),
        ]
    )
    assert values(
        jobs.check_sources(spark, source_dir, out, config_path), "failures", "status"
    ) == [(1, "error")]
    failures_table = Table(spark, f"{out}/dev/failures/sources")
    assert [
        json.loads(row)["trade_id"] for row in values(failures_table.read(), "failure")
    ] == [1]
    source(trading_books=[make_trade(2, 1, "BUY", 5, "1")])
    assert values(
        jobs.check_sources(spark, source_dir, out, config_path), "failures", "status"
    ) == [(0, "pass")]
    assert failures_table.read().isEmpty()


def test_failures_are_reported_by_check_type(spark, source, out):
    source_dir = source(
        trading_books=[
            make_trade(1, 1, "BUY", 0, "1", desk="FX"),
            make_trade(1, 1, "BUY", 5, None, desk="FX"),
        ],
        us_stock_metrics=[make_stock_bar(1, "1", "2")] * 3,
        forex_metrics=[make_fx_bar(1, "1", "2")],
        weights_table=[("EUROPE", EQUITY, 1.0)],
    )
    expected = {
        jobs.null_value_failures: ("stg_trading_books", "price", 1),
        jobs.unique_value_failures: ("stg_trading_books", "trade_id", 2),
        jobs.unique_combination_failures: ("stg_stock_metrics", "run_date,ticker", 3),
        jobs.code_list_failures: ("stg_weights", "desk", 1),
        jobs.bound_failures: ("stg_trading_books", "quantity", 1),
    }
    for job, failure in expected.items():
        assert values(
            job(spark, source_dir, out), "table_name", "column_name", "row_count"
        ) == [failure]


def test_union_of_passing_and_failing_trades_equals_input(spark, tangled, out):
    failing_df = jobs.failing_trade_rows(spark, tangled, out).drop("failed_checks")
    passing_df = Table(spark, f"{out}/passing_trades").read()
    assert_same_rows(
        passing_df.union(failing_df).toArrow(), Sources(spark, tangled).trades.toArrow()
    )


def test_freshness_thresholds_are_exclusive_and_time_zone_independent(
    spark, source, setting
):
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    trades = [make_trade(1, 5, "BUY", 1, "1")]
    bars = [make_stock_bar(6, "1", "1")]
    source_dir = source(trading_books=trades, us_stock_metrics=bars, forex_metrics=[])
    report_df = jobs.source_freshness(
        spark, source_dir, [datetime(2024, 1, 5, hour) for hour in (2, 6, 7)]
    )
    report_by_table = {
        name: report_df.filter(f"table_name LIKE '{name}%'")
        for name in ("trading", "us_stock", "forex")
    }
    assert values(report_by_table["trading"], "age_hours", "status") == [
        (2, "pass"),
        (6, "warn"),
        (7, "error"),
    ]
    assert values(report_by_table["us_stock"], "age_hours") == [-22, -18, -17]
    assert values(report_by_table["forex"], "status") == ["error"] * 3


def test_only_feed_gaps_above_thresholds_are_reported(spark, source):
    arrival_hours = [0, 2, 2, 4.5, 10.5, 11, 17.25]
    changes = [
        make_trade_change(n, "NEW", 0, hour, make_trade(n, 1, "BUY", 1, "1"))
        for n, hour in enumerate(arrival_hours)
    ]
    gaps_df = jobs.feed_staleness_gaps(spark, source(trade_changes=changes))
    assert values(gaps_df, "silent_seconds", "status") == [
        (9000, "warn"),
        (21600, "warn"),
        (22500, "error"),
    ]


def test_crossing_groups_exclude_ambiguous_matches_and_self_trades(spark, source):
    fills = [
        ("Ada", "BUY", 1),
        ("Bo", "SELL", 1),
        ("Bo", "BUY", 2),
        ("Cy", "SELL", 2),
        ("Cy", "SELL", 2),
    ]
    fills += [
        ("Di", "BUY", 3),
        ("Ed", "BUY", 3),
        ("Ada", "SELL", 3),
        ("Di", "BUY", 4),
        ("Di", "SELL", 4),
    ]
    source_dir = source(
        trading_books=[
            make_trade(None, 1, side, quantity, "1", trader=name)
            for name, side, quantity in fills
        ]
    )
    groups = values(
        jobs.crossing_trader_groups(spark, source_dir),
        "trader_name",
        "crosses",
        "group_name",
        "group_size",
    )
    assert groups == [("Ada", 1, "Ada", 3), ("Bo", 2, "Ada", 3), ("Cy", 1, "Ada", 3)]


@pytest.mark.parametrize("odd_rows", [True, False])
def test_approx_distinct_counts_are_close_to_exact_counts(
    spark, tangled, data_dir, odd_rows
):
    source_dir = tangled if odd_rows else data_dir / "sf0.01"
    periods_sql = """
        SELECT *, unnest(['day', 'month', 'all']) AS grain,
            unnest([trade_date, date_trunc('month', trade_date)::DATE, NULL]) AS period_start
        FROM trading_books WHERE desk IS NOT NULL AND trade_date IS NOT NULL"""
    counts_sql = "count(*), count(DISTINCT trade_id), count(DISTINCT trader_name), count(DISTINCT ticker)"
    exact_result = run_sql(
        f"SELECT desk, grain, period_start, [{counts_sql}] AS counts FROM ({periods_sql}) GROUP BY ALL",
        source_dir,
    )
    expected = {
        tuple(row.values())[:3]: row["counts"] for row in exact_result.to_pylist()
    }
    estimated = {
        row[:3]: list(row[3:])
        for row in jobs.approx_desk_distincts(spark, source_dir).collect()
    }
    assert estimated.keys() == expected.keys()
    for group_key, exact_counts in expected.items():
        assert estimated[group_key][0] == exact_counts[0]
        assert estimated[group_key] == pytest.approx(exact_counts, rel=0.05)
