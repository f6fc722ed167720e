"""Tests that one shuffle co-locates trades with their price bars and books, however markets are partitioned."""

from deskbook.pnl import books, detail, layout
from deskbook.pnl.layout import BookPartitioner
from tests.compare import shuffled_rows, values
from tests.test_skew import make_unskewed_sources


def test_trade_pnl_shuffles_each_trade_once(spark, source, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", 1500)
    sources = make_unskewed_sources(spark, source)
    assert (
        shuffled_rows(detail.compute_trade_pnl(sources.trades, sources.equity_bars))
        < 1.1 * 20_000
    )


def test_high_volume_markets_span_partitions_without_splitting_books(
    spark, source, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(layout, "ROWS_PER_LANE", 50)
    sources = make_unskewed_sources(spark, source)
    trades_df = books.select_matchable_trades(sources.trades)
    bars_df = sources.equity_bars
    partitioned_df = (
        BookPartitioner(trades_df, bars_df)
        .place(trades_df, bars_df)
        .selectExpr("*", "spark_partition_id() AS task")
    )
    partition_sizes = values(
        partitioned_df.filter("size(bars_of_day) = 1").groupBy("task").count(), "count"
    )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 2000
    assert partitioned_df.select(*books.BOOK_KEY, "task").distinct().count() == 5000
