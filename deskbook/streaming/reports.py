"""Streaming report jobs. After each micro-batch, a report matches its batch job's output on all data received."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskbook.changes.desk_pnl import StoredDeskPnl, additions
from deskbook.changes.merge import TRADE_FEED, trade_versions
from deskbook.domain import IS_BUY, IS_SELL, IS_FX_DESK, IS_PRICED_DESK
from deskbook.execution.market import compare_with_market
from deskbook.notes.lexicon import Lexicon
from deskbook.notes.profiles import (
    build_driver_profiles,
    compute_driver_stats,
    merge_profiles,
    count_trades_by_signal,
)
from deskbook.notes.scoring import extract_entities
from deskbook.operators.joins import semi_join
from deskbook.operators.parallel import run_in_parallel
from deskbook.pnl.books import IS_MATCHABLE
from deskbook.pnl.marts import derive_metrics_from_totals, pnl_vs_target
from deskbook.pnl.pairs import fx_pairs
from deskbook.positions.lots import POSITION_KEY
from deskbook.positions.valuation import (
    FLOW_MEASURES,
    aggregate_net_positions,
    compute_position_flows,
)
from deskbook.sources import staging
from deskbook.sources.catalog import Sources
from deskbook.storage.partitions import date_partition_expr
from deskbook.storage.scratch import materialize
from deskbook.storage.table import Table
from deskbook.streaming.runner import REFRESH_INTERVAL, start_foreach_batch


def trade_vs_market(
    sources: Sources, output_dir: str, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Compare each trade with the market bars available when it arrives and append the result to `trade_vs_market`."""
    comparison_table = Table(sources.spark, f"{output_dir}/trade_vs_market")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        comparison_table.append(
            compare_with_market(batch_df, sources.bars), batch=batch_id
        )

    return start_foreach_batch(
        sources.watch("trading_books"),
        output_dir,
        interval,
        process_batch,
        reads_once=True,
    )


def fx_matches(
    sources: Sources, output_dir: str, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Append each same-day FX match to `fx_matches` as soon as both its buy and sell have arrived."""
    matches_table = Table(sources.spark, f"{output_dir}/fx_matches")
    trades_table = Table(
        sources.spark,
        f"{output_dir}/fx_trades",
        partition=date_partition_expr("trade_date"),
    )
    join_keys = ["trader_name", "ticker", "trade_date"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidate_dfs = [batch_df]
        if trades_table.exists():
            existing_df = materialize(
                semi_join(trades_table.read_near(batch_df), batch_df, join_keys),
                "earlier-sides",
            )
            candidate_dfs = [
                batch_df.unionByName(existing_df.filter(IS_SELL)),
                batch_df.filter(IS_SELL).unionByName(existing_df.filter(IS_BUY)),
            ]
        pair_dfs = run_in_parallel(
            sources.spark,
            *[partial(fx_pairs, df, sources.fx_bars) for df in candidate_dfs],
        )
        # Commit matches first, so a retried batch that has yet to write them never sees its own trades as existing.
        matches_table.append(reduce(DataFrame.union, pair_dfs), batch=batch_id)
        trades_table.append(batch_df, batch=batch_id)

    matchable_df = sources.watch("trading_books").filter(
        f"{IS_FX_DESK} AND {IS_MATCHABLE}"
    )
    return start_foreach_batch(matchable_df, output_dir, interval, process_batch)


def desk_pnl(
    sources: Sources, output_dir: str, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain `pnl_by_desk` as trades arrive. Equity buys never expire, so all trades are retained.

    Changes to market bars take effect with the next batch of trades. To apply them immediately, run `allocation`,
    which also maintains this table.
    """
    bars_table = Table(sources.spark, f"{output_dir}/bars")
    pnl_store = StoredDeskPnl(sources.spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must see the same snapshot of the bars as its first attempt.
        if not bars_table.has_reached(batch=batch_id):
            fingerprint = sources.fingerprint("us_stock_metrics", "forex_metrics")
            if bars_table.progress.get("sources") == fingerprint:
                bars_table.mark(batch=batch_id)
            else:
                bars_table.replace(sources.bars, sources=fingerprint, batch=batch_id)
        last_bar_version = pnl_store.report.progress.get("bar_version")
        bar_changes = (
            bars_table.changes_since(last_bar_version)
            if last_bar_version
            else additions(bars_table.read())
        )
        pnl_store.refresh(
            additions(batch_df),
            bar_changes,
            batch=batch_id,
            bar_version=bars_table.version,
        )

    return start_foreach_batch(
        _stream_priced_desk_trades(sources), output_dir, interval, process_batch
    )


def allocation(
    sources: Sources, output_dir: str, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain `pnl_vs_target` as trades, stock bars and FX bars arrive in any order.

    The three streams are unioned into one query, so they share a single writer and checkpoint. Only dates whose totals
    changed are recomputed. The report is fully refreshed if the targets changed or the totals table was overwritten.
    """
    streams = {
        "trades": _stream_priced_desk_trades(sources),
        "bars": staging.union_market_bars(
            staging.stage_stock_metrics(
                sources.watch("us_stock_metrics"), sources.floor
            ),
            staging.stage_forex_metrics(sources.watch("forex_metrics"), sources.floor),
        ),
    }
    pnl_store = StoredDeskPnl(sources.spark, output_dir)
    report_table = Table(
        sources.spark,
        f"{output_dir}/pnl_vs_target",
        ["trade_date"],
        date_partition_expr("trade_date", days=365),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_dfs = [
            batch_df.filter(f"feed = '{name}'").select(*stream.columns)
            for name, stream in streams.items()
        ]
        pnl_store.refresh(*map(additions, feed_dfs), batch=batch_id)
        progress = report_table.progress
        targets_fingerprint = sources.fingerprint("weights_table")
        if progress.get(
            "targets"
        ) != targets_fingerprint or not pnl_store.totals.only_upserted_since(
            progress["totals"]
        ):
            report_df = pnl_vs_target(
                derive_metrics_from_totals(pnl_store.totals.read()), sources.weights
            )
            report_table.replace(
                report_df, totals=pnl_store.totals.version, targets=targets_fingerprint
            )
        elif progress["totals"] < pnl_store.totals.version:
            changed_totals_df = DataFrame.union(
                *pnl_store.totals.changes_since(progress["totals"])
            )
            dates_df = materialize(
                changed_totals_df.select("trade_date").distinct(), "dates"
            )
            report_df = pnl_vs_target(
                derive_metrics_from_totals(
                    pnl_store.totals.read_near(dates_df).join(dates_df, "trade_date")
                ),
                sources.weights,
            )
            report_table.upsert(report_df, dates_df, totals=pnl_store.totals.version)

    tagged_dfs = [
        stream.selectExpr("*", f"'{name}' AS feed") for name, stream in streams.items()
    ]
    return start_foreach_batch(
        tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True),
        output_dir,
        interval,
        process_batch,
    )


def trader_profiles(
    sources: Sources, output_dir: str, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain `trader_drivers`. Profiles hold all the state needed for incremental updates, so no trades are stored."""
    profiles_table = Table(
        sources.spark, f"{output_dir}/trader_drivers", ["trader_name"]
    )
    lexicon = Lexicon.of(sources)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stats_df = materialize(
            compute_driver_stats(
                count_trades_by_signal(extract_entities(batch_df, lexicon))
            ),
            "driver-stats",
        )
        if profiles_table.exists():
            profiles_table.upsert(
                merge_profiles(profiles_table.read_near(stats_df), stats_df),
                batch=batch_id,
            )
        else:
            profiles_table.replace(build_driver_profiles(stats_df), batch=batch_id)

    return start_foreach_batch(
        sources.watch("trading_books"),
        output_dir,
        interval,
        process_batch,
        reads_once=True,
    )


def live_positions(
    sources: Sources, output_dir: str, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain `positions` incrementally from the trade change feed.

    Changes are merged into a stored trade book. The flows of the replaced rows are then subtracted from the positions
    and those of the new rows are added, so positions are never re-aggregated from the full trade history.
    """
    trades_table = TRADE_FEED.table(sources.spark, f"{output_dir}/trades")
    positions_table = Table(sources.spark, f"{output_dir}/positions", POSITION_KEY)
    TRADE_FEED.store_original(trades_table, sources.trades.drop("notes"))
    if not positions_table.exists():
        positions_table.replace(
            aggregate_net_positions(
                compute_position_flows(TRADE_FEED.live(trades_table.read()))
            ),
            book=trades_table.version,
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        TRADE_FEED.merge(trades_table, trade_versions(batch_df).drop("notes"))
        if positions_table.has_reached(book=trades_table.version):
            return
        trade_changes = trades_table.changes_since(positions_table.progress["book"])
        before_df, after_df = [
            compute_position_flows(TRADE_FEED.live(df)) for df in trade_changes
        ]
        deltas_df = materialize(
            after_df.union(
                before_df.selectExpr(
                    *POSITION_KEY, *[f"-{name}" for name in FLOW_MEASURES]
                )
            ),
            "moves",
        )
        updated_df = aggregate_net_positions(
            semi_join(
                positions_table.read_near(deltas_df), deltas_df, POSITION_KEY
            ).union(deltas_df)
        )
        positions_table.upsert(
            updated_df.filter("trades > 0"),
            deltas_df.filter("trades < 0"),
            book=trades_table.version,
        )

    return start_foreach_batch(
        sources.watch("trade_changes"), output_dir, interval, process_batch
    )


def _stream_priced_desk_trades(sources: Sources) -> DataFrame:
    return sources.watch("trading_books").filter(IS_PRICED_DESK).drop("notes")
