"""Data quality jobs. Those that run configured checks accept `config_path`, a file in the checks.toml format."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators.parallel import run_in_parallel
from deskbook.plans.audit import Audit
from deskbook.plans.warehouse import Warehouse
from deskbook.quality import crosses, freshness, reconcile, rules, volumes
from deskbook.quality.checks import read_config
from deskbook.quality.freshness import PERIOD_CLOSE
from deskbook.sources.catalog import Sources
from deskbook.storage.scratch import resolve_output_path
from deskbook.storage.table import Table


def check_sources(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Run the configured checks on the raw sources, store the failures, and return a per-check report."""
    return _create_audit(spark, source_dir, output_dir, config_path).run("sources")


def check_staging(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Run the configured checks on the staging tables, store the failures, and return a per-check report."""
    report = _create_audit(spark, source_dir, output_dir, config_path).run("staging")
    return report.withColumnRenamed("table_name", "model_name")


def check_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Run the configured checks on the P&L models and marts, store the failures, and return a per-check report."""
    report = _create_audit(spark, source_dir, output_dir, config_path).run("models")
    return report.withColumnRenamed("table_name", "model_name")


def null_value_failures(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return staged rows that fail a not-null check, once per failing column."""
    return _create_audit(spark, source_dir, output_dir).failures("staging", "not_null")


def unique_value_failures(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return duplicate values in staged columns that must be unique."""
    return _create_audit(spark, source_dir, output_dir).failures("staging", "unique")


def unique_combination_failures(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return duplicate composite keys in the staged bars and target allocations."""
    return _create_audit(spark, source_dir, output_dir).failures(
        "staging", "unique_combination"
    )


def code_list_failures(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return staged desks, sides and regions that fail an accepted-values check."""
    return _create_audit(spark, source_dir, output_dir).failures(
        "staging", "accepted_values"
    )


def bound_failures(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return staged rows that fail a numeric range check, once per out-of-range value."""
    return _create_audit(spark, source_dir, output_dir).failures(
        "staging", "expression"
    )


def relationship_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count orphaned rows for each configured foreign key relationship between models."""
    return _create_audit(spark, source_dir, output_dir).report(
        "models", "relationships"
    )


def source_freshness(
    spark: SparkSession, source_dir: str, as_of: Sequence[datetime] = PERIOD_CLOSE
) -> DataFrame:
    """Report each source's freshness status at the `as_of` timestamps. Never reads the system clock."""
    sources = Sources(spark, source_dir)
    return freshness.freshness(sources.read, sources.config, as_of)


def feed_staleness_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gaps in the trade feed that exceed its freshness thresholds."""
    return freshness.silences(Sources(spark, source_dir).read("trade_changes"))


def failing_trade_rows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split trades into `passing_trades` and `trade_quarantine`, and return the latter with their failed checks."""
    output_path = resolve_output_path(spark, output_dir)
    validated = rules.validate_trades(Sources(spark, source_dir).trades)
    tables = {
        "trade_quarantine": validated.filter("failed_checks != ''"),
        "passing_trades": validated.filter("failed_checks = ''").drop("failed_checks"),
    }
    writes = [
        partial(Table(spark, f"{output_path}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return run_in_parallel(spark, *writes)[0]


def failing_bar_rows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bars with missing, out-of-range or inconsistent values to `bar_quarantine`, and return them."""
    invalid_bars = rules.find_invalid_bars(Sources(spark, source_dir).bars)
    return Table(
        spark, f"{resolve_output_path(spark, output_dir)}/bar_quarantine"
    ).replace(invalid_bars)


def repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate trade ids and bar keys, which inflate P&L, distinguishing exact duplicates from conflicts."""
    sources = Sources(spark, source_dir)
    forex = sources.forex_metrics.withColumnRenamed("currency_pair_name", "ticker")
    keyed_tables = {
        "trading_books": (sources.trades.filter("trade_id IS NOT NULL"), ["trade_id"]),
        "us_stock_metrics": (sources.stock_metrics, ["run_date", "ticker"]),
        "forex_metrics": (forex, ["run_date", "ticker"]),
    }
    duplicate_dfs = run_in_parallel(
        spark, *[partial(rules.repeats, df, key) for df, key in keyed_tables.values()]
    )
    labelled_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in zip(keyed_tables, duplicate_dfs)
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    return combined.select(
        "table_name", "trade_id", "run_date", "ticker", "row_count", "distinct_rows"
    )


def unaccepted_values(
    spark: SparkSession, source_dir: str, config_path: str | None = None
) -> DataFrame:
    """Report desks, sides and regions missing from the declared code lists or from the values the models use."""
    sources = Sources(spark, source_dir)
    code_lists = read_config(config_path)["lists"]
    rule_sets = {
        "declared": {
            "desk": code_lists["desks"],
            "region": code_lists["regions"],
            "trade_type": code_lists["sides"],
        },
        "used": {
            "desk": code_lists["desks_in_use"],
            "region": code_lists["regions_in_use"],
            "trade_type": code_lists["sides"],
        },
    }
    violation_dfs = [
        rules.find_unaccepted_values(sources.read(name), rule_sets).selectExpr(
            "*", f"'{name}' AS table_name"
        )
        for name in ("trading_books", "weights_table")
    ]
    return reduce(DataFrame.union, violation_dfs).select(
        "rule_set", "table_name", "column_name", "found_value", "row_count"
    )


def double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return trades that appear to be booked more than once under different ids."""
    return rules.find_double_bookings(Sources(spark, source_dir).trades)


def trades_without_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report trades that are silently dropped from P&L because their market bar is missing, and why it is missing."""
    sources = Sources(spark, source_dir)
    return reconcile.find_trades_without_bars(sources.trades, sources.bars)


def stock_bar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ranges of consecutive market days on which the vendor sent no bar for a stock."""
    return reconcile.find_bar_gaps(Sources(spark, source_dir).stock_metrics)


def pnl_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the trade book with P&L: count matched and priced trades, and the rest by exclusion reason."""
    sources = Sources(spark, source_dir)
    return reconcile.compute_pnl_coverage(sources.trades, sources.bars)


def off_market_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return trades priced outside the day's low-high range, which usually indicates a data entry error."""
    sources = Sources(spark, source_dir)
    return reconcile.find_off_market_trades(sources.trades, sources.bars)


def crossing_trader_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return groups of traders connected by taking opposite sides of the same trades."""
    return crosses.find_crossing_groups(Sources(spark, source_dir).trades)


def approx_desk_distincts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct counts of trades, traders and tickers per desk, by day, by month and overall."""
    return volumes.estimate_desk_distinct_counts(Sources(spark, source_dir).trades)


def _create_audit(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    config_path: str | None = None,
) -> Audit:
    return Audit(Warehouse(Sources(spark, source_dir), output_dir), config_path)
