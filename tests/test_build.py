from pathlib import Path

import pytest
from pyspark.sql.functions import col

from deskbook.plans import jobs
from deskbook.plans.models import MODELS, RELATIONS
from deskbook.plans.warehouse import Warehouse
from deskbook.quality.jobs import check_models
from deskbook.sources.catalog import Sources
from tests.compare import values
from tests.tables import WORD_LISTS, make_stock_bar, make_trade, write_tables

SAMPLE_TRADES = [
    make_trade(1, 1, "BUY", 10, "5", notes="wage print"),
    make_trade(2, 1, "SELL", 10, "6", notes="hedge roll"),
]


def test_models_are_in_topological_order():
    for index, model in enumerate(MODELS.values()):
        assert set(model.reads) <= {"word_lists", *list(MODELS)[:index]}


def test_broken_model_fails_relationship_checks_on_large_book(
    spark, source, monkeypatch
):
    def with_shifted_ids(equity_df, fx_df):
        return equity_df.union(fx_df).withColumn("trade_id", col("trade_id") + 100_000)

    monkeypatch.setitem(
        RELATIONS,
        "int_trade_pnl",
        RELATIONS["int_trade_pnl"]._replace(compute=with_shifted_ids),
    )
    trades = [make_trade(n, 1, "BUY" if n else "SELL", 1, "5") for n in range(12_001)]
    bars = [make_stock_bar(1, "5", "6")]
    source_dir = source(
        trading_books=trades,
        us_stock_metrics=bars,
        forex_metrics=[],
        weights_table=[],
        **WORD_LISTS,
    )
    report_df = check_models(spark, source_dir).filter(
        "check_kind = 'relationships' AND status = 'warn'"
    )
    assert values(report_df, "model_name", "failures") == [
        ("int_equity_trade_pnl", 24_000),
        ("int_trade_pnl", 24_000),
    ]


def test_unknown_environment_raises_before_writing_output(spark, source, out):
    with pytest.raises(ValueError, match="test"):
        jobs.build_all_models(
            spark, source(trading_books=SAMPLE_TRADES), out, environment="test"
        )
    assert not Path(out).exists()


def test_views_read_staging_tables_from_their_own_environment(spark, source, out):
    source_dir = source(trading_books=SAMPLE_TRADES, **WORD_LISTS)
    jobs.stg_trading_books(spark, source_dir, out)
    write_tables(Path(source_dir) / "prod", trading_books=SAMPLE_TRADES[:1])
    jobs.stg_trading_books(spark, source_dir, out, environment="prod")
    jobs.int_extracted_entities(spark, source_dir, out)
    assert spark.table("int_extracted_entities").count() == 2
    assert spark.table("prod_staging_stg_trading_books").count() == 1


def test_rebuilding_staging_model_refreshes_downstream_views(spark, source):
    warehouse = Warehouse(
        Sources(spark, source(trading_books=SAMPLE_TRADES, **WORD_LISTS))
    )
    assert warehouse.read("fct_trader_drivers").count() == 2
    source(trading_books=SAMPLE_TRADES[:1])
    warehouse.build("stg_trading_books")
    assert warehouse.read("fct_trader_drivers").count() == 1


def test_preview_accepts_model_and_limit(spark, tangled):
    preview_rows = jobs.preview_model(spark, tangled).collect()
    assert len(preview_rows) == 10 and set(preview_rows) <= set(
        Sources(spark, tangled).trades.collect()
    )
    assert (
        len(
            values(
                jobs.preview_model(
                    spark, tangled, model="int_extracted_entities", limit=3
                ),
                "sentiment",
            )
        )
        == 3
    )
    with pytest.raises(ValueError, match="no_such_model"):
        jobs.preview_model(spark, tangled, model="no_such_model")
