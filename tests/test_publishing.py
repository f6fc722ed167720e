"""Tests for warehouse publishing across runs: source changes, configuration, and reads from other sessions."""

import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from deskbook.plans import jobs
from deskbook.plans.catalog import describe_models
from deskbook.plans.warehouse import PublishedModels, Warehouse
from deskbook.session import create_isolated_session
from deskbook.sources.catalog import Sources
from deskbook.sources.config import parse_config
from deskbook.storage import scratch
from deskbook.storage.table import Table
from tests.compare import values
from tests.tables import (
    EQUITY,
    HEADER,
    WORD_LISTS,
    make_stock_bar,
    make_trade,
    write_tables,
)

SAMPLE_TRADES = [
    make_trade(1, 1, "BUY", 10, "5", notes="wage print"),
    make_trade(2, 1, "SELL", 10, "6"),
]
OTHER_SOURCE_TABLES = {
    "us_stock_metrics": [make_stock_bar(1, "5", "6")],
    "forex_metrics": [],
    "weights_table": [("North America", EQUITY, 1.0)],
    **WORD_LISTS,
}


def get_staged_versions(spark, output_dir) -> dict[str, int]:
    return {
        path.name: Table(spark, str(path)).version
        for path in Path(output_dir, "dev/staging").iterdir()
    }


def test_pnl_vs_target_reflects_source_change(spark, source, out):
    source_dir = source(trading_books=SAMPLE_TRADES, **OTHER_SOURCE_TABLES)
    assert values(
        jobs.fct_pnl_vs_target(spark, source_dir, out), "portfolio_value_usd"
    ) == [20]
    source(trading_books=[SAMPLE_TRADES[0], make_trade(2, 1, "SELL", 10, "9")])
    assert values(
        jobs.fct_pnl_vs_target(spark, source_dir, out), "portfolio_value_usd"
    ) == [80]
    assert [
        name for name, version in get_staged_versions(spark, out).items() if version > 1
    ] == ["stg_trading_books"]


def test_configured_csv_source_quarantines_malformed_line_and_is_staged_once(
    spark, source, out, tmp_path
):
    source_dir = source(**OTHER_SOURCE_TABLES)
    vendor_dir = write_tables(
        tmp_path / "vendor", us_stock_metrics=[make_stock_bar(2, "5", "6")]
    )
    # Synthetic test data: the second line is intentionally malformed.
    lines = [
        "1,2024-01-02,Ada,Equity Desk,AAA,10,5,BUY,",
        "2,oops",
        "3,2024-01-02,Ada,Equity Desk,AAA,10,8,SELL,",
    ]
    Path(source_dir, "dev-book.csv").write_text("\n".join([HEADER, *lines]))
    Path(source_dir, "sources.toml").write_text(f"""
        trading_books.location = "{{environment}}-book.csv"
        trading_books.freshness = {{ column = "trade_date", warn_hours = 100, error_hours = 200 }}
        us_stock_metrics.location = "{vendor_dir}/us_stock_metrics.parquet"
    """)
    first_run_df = jobs.rebuild_models(
        spark, source_dir, out, as_of=[datetime(2024, 1, 5)]
    )
    assert ("fct_pnl_vs_target", True, 1, 60) in first_run_df.collect()
    quarantine_df = Table(spark, f"{out}/dev/seeds/trading_books/quarantine").read()
    assert quarantine_df.collect() == [("dev-book.csv", 3, "2,oops")]
    freshness_by_table = dict(
        values(Table(spark, f"{out}/dev/freshness").read(), "table_name", "status")
    )
    assert freshness_by_table == {
        "trading_books": "pass",
        "us_stock_metrics": "error",
        "forex_metrics": "error",
    }

    assert (
        values(
            jobs.rebuild_models(spark, f"{source_dir}/sources.toml", out), "affected"
        )
        == [False] * 11
    )
    assert set(get_staged_versions(spark, out).values()) == {1}


@pytest.mark.parametrize(
    "text", ['trades.location = "x"', 'trading_books.format = "xlsx"']
)
def test_parse_config_rejects_unknown_table_or_format(text):
    with pytest.raises(ValueError, match="unknown"):
        parse_config(text)


def test_published_models_are_cataloged_and_reflect_replaced_table(spark, source, out):
    source_dir = source(trading_books=SAMPLE_TRADES, **OTHER_SOURCE_TABLES)
    catalog = jobs.published_model_catalog(spark, source_dir, out).collect()
    assert len(catalog) == 156
    assert (
        "01_staging",
        "stg_forex_metrics",
        "table",
        3,
        "open_rate",
        "decimal(18,4)",
        0,
        0,
    ) in catalog
    assert (
        "02_intermediate",
        "int_trade_pnl",
        "view",
        9,
        "notes",
        "string",
        2,
        1,
    ) in catalog
    assert (
        "03_marts",
        "fct_trader_drivers",
        "view",
        4,
        "signals_used",
        "array<string>",
        1,
        0,
    ) in catalog

    reader = PublishedModels.open(create_isolated_session(spark), out)
    query = "SELECT trade_id FROM int_extracted_entities"
    assert reader.sql(query).collect() == [(1,)]
    jobs.stg_trading_books(
        spark,
        source(trading_books=[make_trade(7, 1, "BUY", 1, "1", notes="")]),
        out,
        "prod",
    )
    assert reader.sql(query).collect() == [(1,)]
    jobs.stg_trading_books(spark, source_dir, out, "dev")
    assert reader.sql(query).collect() == [(7,)]
    with pytest.raises(FileNotFoundError):
        PublishedModels.open(spark, out, "prod")


def test_describe_models_computes_desk_mart_once_and_unpersists_it(
    spark, source, out, monkeypatch
):
    Warehouse(
        Sources(spark, source(trading_books=SAMPLE_TRADES, **OTHER_SOURCE_TABLES)), out
    ).publish()
    published = PublishedModels.open(create_isolated_session(spark), out)
    plans = []
    original_writer = scratch.parquet_writer

    def record_plan_and_get_writer(df):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        return original_writer(df)

    monkeypatch.setattr(scratch, "parquet_writer", record_plan_and_get_writer)
    marts_df = describe_models(published).filter(
        "model_name LIKE 'fct_pnl%' AND column_no = 1"
    )
    assert values(marts_df, "row_count") == [1, 1]
    assert plans[-1].count("InMemoryRelation") == 2
    assert not published.read("fct_pnl_by_desk").storageLevel.useMemory
