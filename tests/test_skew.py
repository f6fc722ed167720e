"""Tests for data skew handling. Hot keys use different query plans, so thresholds are lowered to trigger them on small tables."""

import random
from functools import partial
from deskbook.operators import sieve, skew, tiles
from deskbook.operators.components import connected_components
from deskbook.operators.joins import skew_aware_join
from deskbook.operators.ordered import (
    LastNonNull,
    NextValue,
    RunningSum,
    GroupTotal,
    apply_skew_aware_windows,
)
from deskbook.operators.parallel import run_in_parallel
from deskbook.pnl import detail, marts
from deskbook.positions import risk
from deskbook.sources.catalog import Sources
from deskbook.storage import scratch
from tests.compare import (
    measure_stage_metrics,
    get_executed_plan,
    shuffled_rows,
    values,
)
from tests.tables import make_stock_bar, make_trade


def make_unskewed_sources(spark, write_source) -> Sources:
    """Create sources with 20,000 trades with unique IDs across 5,000 trader/ticker books, and 28 days of bars."""
    rng = random.Random(0)

    def random_price() -> str:
        return f"{rng.uniform(10, 99):.4f}"

    def make_random_trade(n: int) -> tuple:
        side = rng.choice(["BUY", "SELL"])
        return make_trade(
            n,
            rng.randint(1, 28),
            side,
            rng.randint(1, 9999),
            random_price(),
            f"T{n % 10}",
            str(n // 40),
        )

    bars = [
        make_stock_bar(day_offset, random_price(), random_price(), f"T{n}")
        for n in range(10)
        for day_offset in range(1, 29)
    ]
    return Sources(
        spark,
        write_source(
            trading_books=[make_random_trade(n) for n in range(20_000)],
            us_stock_metrics=bars,
        ),
    )


def test_unmatched_trades_with_same_id_do_not_cause_join_explosion(
    spark, source, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    trades = [
        make_trade(0, 1, "BUY", n, "5", trader=str(n % 50)) for n in range(20_000)
    ]
    trades += [make_trade(1, 1, "BUY", 1, "5"), make_trade(2, 1, "SELL", 1, "6")]
    sources = Sources(
        spark,
        source(trading_books=trades, us_stock_metrics=[make_stock_bar(1, "5", "6")]),
    )
    materialized_dfs = []
    original_writer = scratch.parquet_writer
    monkeypatch.setattr(
        scratch,
        "parquet_writer",
        lambda df: materialized_dfs.append(df) or original_writer(df),
    )
    pnl_df = detail.compute_trade_pnl(sources.trades, sources.equity_bars)
    row_counts = run_in_parallel(
        spark,
        *[partial(shuffled_rows, df) for df in (pnl_df, *materialized_dfs)],
        *[df.count for df in materialized_dfs],
    )
    assert len(trades) < sum(row_counts) < 20 * len(trades)
    assert sorted(row.trade_id for row in pnl_df.collect()) == [1, 2]


def test_matched_hot_trade_id_is_distributed_across_tasks(
    spark, source, monkeypatch, setting
):
    monkeypatch.setattr(tiles, "TILE_ROWS", 20)
    setting("spark.sql.shuffle.partitions", 16)
    trades = [
        *[make_trade(0, 1, "BUY", n, "5") for n in range(100)],
        make_trade(1, 1, "SELL", 1, "6"),
    ]
    sources = Sources(
        spark,
        source(trading_books=trades, us_stock_metrics=[make_stock_bar(1, "5", "6")]),
    )
    pnl_df = detail.compute_trade_pnl(sources.trades, sources.equity_bars)
    rows_per_task = values(
        pnl_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(rows_per_task) == 100 * 100 + 100 and max(rows_per_task) < 0.15 * sum(
        rows_per_task
    )


def test_tiled_join_distributes_duplicate_rows_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 10)
    df = spark.range(203).selectExpr("'hot' AS key", "id % 2 = 0 AS is_left")
    left_df = df.filter("is_left").select("key")
    right_df = df.filter("NOT is_left").select("key")
    joined_df = tiles.tiled_join(
        left_df, right_df, ["key"], tiles.build_tile_grid(df, ["key"], "is_left")
    )
    rows_per_task = values(
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(rows_per_task) == 102 * 101
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)


def test_aqe_splits_skewed_partition_in_lookup_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 1) AS key", "id"
    )
    assert "skew=true" in get_executed_plan(
        skew_aware_join(df, df.groupBy("key").count(), ["key"])
    )


def test_hot_groups_detects_key_with_one_third_of_rows(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    assert values(skew.hot_groups(df, ["key"]), "key") == [None]
    assert skew.hot_groups(df.filter("key IS NOT NULL"), ["key"]) is None


def test_window_results_are_unchanged_when_hot_groups_are_split(
    spark, monkeypatch, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = (
        "id",
        "if(id % 10 = 0, id % 3, NULL) AS key",
        "if(id % 77 = 5, id, NULL) AS rare",
    )
    df = spark.range(200).selectExpr(*columns)
    window_functions = {
        "so_far": RunningSum("id"),
        "whole": GroupTotal("rare"),
        "seen": LastNonNull("rare"),
        "next": NextValue("id"),
    }

    def collect_window_results():
        return (
            apply_skew_aware_windows(
                df,
                ["key"],
                lambda subset_df, over: over(subset_df, ["id"], **window_functions),
            )
            .orderBy("id")
            .collect()
        )

    expected = collect_window_results()
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 50)
    assert collect_window_results() == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, spoke) for spoke in range(100, 140)],
        (201, 200),
        (200, 201),
        (7, 7),
    ]
    component_by_node = dict(
        connected_components(
            spark.createDataFrame(edges, "one int, other int")
        ).collect()
    )
    assert component_by_node == {
        node: node // 100 * 100 for edge in edges for node in edge
    }


def test_daily_metrics_does_not_shuffle_derived_measure_columns(spark, source):
    sources = make_unskewed_sources(spark, source)
    metrics = measure_stage_metrics(
        spark,
        lambda: marts.compute_daily_metrics(
            sources.trades, sources.equity_bars
        ).toArrow(),
    )
    assert metrics.shuffled_bytes < 80 * 20_000


def test_trade_pnl_does_not_shuffle_rating_columns(spark, source):
    sources = make_unskewed_sources(spark, source)
    metrics = measure_stage_metrics(
        spark, detail.compute_trade_pnl(sources.trades, sources.equity_bars).toArrow
    )
    assert metrics.shuffled_bytes < 100 * 20_000


def test_keep_unmatched_does_not_reshuffle_notes_of_matched_trades(
    spark, source, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)
    rng = random.Random(0)
    trades = [
        make_trade(n, 1, "BUY", 1, "5", trader=str(n), notes=rng.randbytes(1000).hex())
        for n in range(1000)
    ]
    trades += [
        make_trade(-n, 1, "SELL", 1, "6", trader=str(n)) for n in [*range(10, 1000), 10]
    ]
    sources = Sources(
        spark,
        source(trading_books=trades, us_stock_metrics=[make_stock_bar(1, "5", "6")]),
    )
    pnl_df = detail.compute_trade_pnl(
        sources.trades, sources.equity_bars, keep_unmatched=True
    )
    # The notes column is shuffled twice: once for the join with bars and once to partition by book.
    assert (
        measure_stage_metrics(spark, pnl_df.toArrow).shuffled_bytes < 2.5 * 2000 * 1000
    )
    assert values(pnl_df.filter("pnl IS NULL"), "trade_id") == list(range(10))


def test_value_at_risk_does_not_shuffle_daily_rows_of_unskewed_traders(spark, source):
    trades = [make_trade(n, 1, "BUY", 1, "5", trader=str(n)) for n in range(1000)]
    bars = [
        make_stock_bar(day_offset, "5", str(day_offset)) for day_offset in range(1, 101)
    ]
    sources = Sources(spark, source(trading_books=trades, us_stock_metrics=bars))
    value_at_risk_df = risk.compute_value_at_risk(sources.trades, sources.equity_bars)
    assert measure_stage_metrics(
        spark, value_at_risk_df.toArrow
    ).shuffled_rows < 20 * len(trades)


def test_pnl_by_trade_id_shuffles_unskewed_trades_once(spark, source):
    sources = make_unskewed_sources(spark, source)
    metrics = measure_stage_metrics(
        spark,
        lambda: detail.aggregate_pnl_by_trade_id(
            sources.trades, sources.equity_bars
        ).toArrow(),
    )
    assert metrics.shuffled_rows < 4 * 20_000
