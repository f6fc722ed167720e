"""Tests for streaming jobs on directories that receive new files. Batch parity is covered by the SQL definition tests."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from deskbook.operators.parallel import run_in_parallel
from deskbook.sources.catalog import Sources
from deskbook.storage.table import Table
from deskbook.streaming import ingest, reports
from deskbook.streaming.runner import start_foreach_batch
from tests.compare import (
    assert_matches_definition,
    measure_stage_metrics,
    get_executed_plan,
    values,
)
from tests.tables import (
    EQUITY,
    FX,
    HEADER,
    WORD_LISTS,
    make_trade_change,
    make_fx_bar,
    make_stock_bar,
    make_trade,
    write_tables,
)


@pytest.fixture
def land(tmp_path):
    """Provide a function that adds one Parquet file per given table and returns the source directory."""

    def add_files(**tables) -> str:
        for name in tables:
            table_dir = tmp_path / "sources" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            temp_file = (
                Path(write_tables(tmp_path / "draft", **{name: tables[name]}))
                / f"{name}.parquet"
            )
            temp_file.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
        return str(tmp_path / "sources")

    return add_files


def test_restart_after_any_commit_does_not_lose_or_duplicate_rows(
    spark, source, land, out, monkeypatch
):
    buy = make_trade(1, 1, "BUY", 10, "1.1", "EUR/USD", desk=FX, notes="wage print")
    sell = make_trade(2, 1, "SELL", 4, "1.2", "EUR/USD", desk=FX, notes="hedge roll")
    streams = [
        (ingest.clean_trades, "clean_trades", "clean_trades"),
        (ingest.hourly_changes, "hourly_changes", "hourly_changes"),
        (reports.trade_vs_market, "trade_vs_market", "trade_vs_market"),
        (reports.fx_matches, "fx_matches", "fx_matched_pnl"),
        (reports.trader_profiles, "trader_drivers", "fct_trader_drivers"),
        (reports.desk_pnl, "pnl_by_desk", "fct_pnl_by_desk"),
        (reports.live_positions, "positions", "live_positions"),
    ]
    source_dir = source(
        us_stock_metrics=[], forex_metrics=[make_fx_bar(1, "1.1", "1.3")], **WORD_LISTS
    )

    def run_with_restarts(start_query, table_name, definition_name) -> int:
        for restart_count in range(8):
            try:
                start_query(
                    Sources(spark, source_dir), f"{out}/{table_name}", None
                ).awaitTermination()
            except StreamingQueryException as error:
                assert "InterruptedError" in str(error)
            else:
                assert_matches_definition(
                    Table(spark, f"{out}/{table_name}/{table_name}").read(),
                    definition_name,
                    source_dir,
                )
                return restart_count
        raise AssertionError(f"{table_name} never caught up")

    land(
        trading_books=[sell, buy],
        trade_changes=[
            make_trade_change(1, "AMEND", 1, 2, buy),
            make_trade_change(2, "AMEND", 1, 9, sell),
        ],
    )
    run_in_parallel(spark, *[partial(run_with_restarts, *stream) for stream in streams])

    original_save = Table._save

    def commit_then_fail(table, *args):
        original_save(table, *args)
        raise InterruptedError

    monkeypatch.setattr(Table, "_save", commit_then_fail)
    land(
        trading_books=[buy, sell],
        trade_changes=[
            make_trade_change(1, "AMEND", 1, 2, buy),
            make_trade_change(3, "CANCEL", 1.5, 9, sell),
        ],
    )
    assert all(
        run_in_parallel(
            spark, *[partial(run_with_restarts, *stream) for stream in streams]
        )
    )


def test_micro_batches_keep_aqe_enabled_for_skew_handling(spark, land, out):
    plans = []
    stream_df = Sources(
        spark, land(trading_books=[make_trade(1, 1, "BUY", 1, "1")])
    ).watch("trading_books")
    start_foreach_batch(
        stream_df,
        out,
        None,
        lambda batch_df, _: plans.append(get_executed_plan(batch_df.distinct())),
    ).awaitTermination()
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_trade_is_included_once_late_bar_arrives(spark, source, land, out):
    source(weights_table=[("North America", EQUITY, 0.5)])
    trades = [make_trade(1, 1, "BUY", 10, "5"), make_trade(2, 1, "SELL", 10, "6")]
    source_dir = land(trading_books=trades, us_stock_metrics=[], forex_metrics=[])
    report_table = Table(spark, f"{out}/pnl_vs_target")
    query = reports.allocation(Sources(spark, source_dir), out, interval="1 second")
    try:
        query.processAllAvailable()
        assert report_table.read().isEmpty()
        land(us_stock_metrics=[make_stock_bar(1, "5", "6")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(report_table.read(), "portfolio_value_usd", "allocation_status") == [
        (20, "Overweight")
    ]


def test_backlog_is_processed_in_batches_of_configured_size(spark, land, out):
    for trade_id in range(3):
        source_dir = land(
            trading_books=[make_trade(trade_id, trade_id + 1, "BUY", 1, "1")]
        )
    ingest.clean_trades(
        Sources(spark, source_dir, batch_bytes=1), out, None
    ).awaitTermination()
    clean_table = Table(spark, f"{out}/clean_trades")
    assert clean_table.progress == {"batch": 2} and values(
        clean_table.read(), "trade_id"
    ) == [0, 1, 2]
    assert (
        len(
            clean_table.read_near(
                clean_table.read().filter("trade_id != 1")
            ).inputFiles()
        )
        == 2
    )


def test_each_landed_file_is_loaded_once(spark, tmp_path, out):
    landing_dir = tmp_path / "trade_files"
    landing_dir.mkdir()
    for name, lines in {
        "monday.csv": ["1,2024-01-01,,,,5,,,", "too,short"],
        "tuesday.csv": [""],
    }.items():
        (landing_dir / name).write_text("\n".join([HEADER, *lines, ""]))
        ingest.ingest_trade_files(
            Sources(spark, tmp_path), out, None
        ).awaitTermination()
    load_log_df = Table(spark, f"{out}/load_log").read()
    assert values(
        load_log_df,
        "file_name",
        "skipped_lines",
        "loaded_lines",
        "rejected_lines",
        "total_quantity",
    ) == [
        ("monday.csv", 1, 1, 1, 5),
        ("tuesday.csv", 2, 0, 0, None),
    ]
    assert values(Table(spark, f"{out}/trades").read(), "trade_id") == [1]
    assert values(Table(spark, f"{out}/quarantine").read(), "raw_line") == ["too,short"]


def test_small_files_do_not_create_one_task_per_file(spark, tmp_path, out):
    landing_dir = tmp_path / "sources" / "trade_files"
    landing_dir.mkdir(parents=True)
    for n in range(400):
        (landing_dir / f"{n}.csv").write_text(
            f"{HEADER}\n{n},2024-01-02,Ada,Equity Desk,AAA,10,5,BUY,"
        )
    sources = Sources(spark, landing_dir.parent)
    assert (
        measure_stage_metrics(
            spark,
            lambda: ingest.ingest_trade_files(sources, out, None).awaitTermination(),
        ).tasks
        < 300
    )
    assert values(Table(spark, f"{out}/trades").read(), "trade_id") == list(range(400))


def test_deduplication_shuffles_unique_trades_only_on_write(spark, land, out):
    rng = random.Random(0)
    trades = [
        make_trade(n, 1, "BUY", 1, "5", notes=rng.randbytes(1000).hex())
        for n in range(1000)
    ]
    reused_id_trade = make_trade(0, 1, "SELL", 1, "5")

    def ingest_batch(batch_trades) -> None:
        ingest.clean_trades(
            Sources(spark, land(trading_books=batch_trades)), out, None
        ).awaitTermination()

    ingest_batch(trades[:3])
    assert (
        measure_stage_metrics(
            spark,
            lambda: ingest_batch(
                [*trades, trades[9], reused_id_trade, reused_id_trade]
            ),
        ).shuffled_bytes
        < 1.5 * 2000 * 1000
    )
    assert values(Table(spark, f"{out}/clean_trades").read(), "trade_id") == [
        0,
        *range(1000),
    ]
