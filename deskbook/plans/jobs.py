"""Jobs that build warehouse models.

`output_dir` is the warehouse directory. Staging jobs overwrite their table there. Other jobs read the staging tables,
rebuild any that are missing or whose sources have changed, and publish a view.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from deskbook.domain import BAR_DATE_FLOOR
from deskbook.notes.enrichment import (
    Scorer,
    enrich_trades,
    make_language_model_scorer,
    make_learned_scorer,
)
from deskbook.notes.language_model import ModelLoader
from deskbook.notes.profiles import trader_drivers, add_review_agreement
from deskbook.plans.build import run_build, run_rebuild
from deskbook.plans.catalog import describe_models
from deskbook.plans.models import INTERMEDIATE
from deskbook.plans.warehouse import PublishedModels, Warehouse
from deskbook.quality.freshness import PERIOD_CLOSE
from deskbook.session import create_isolated_session
from deskbook.sources.catalog import Sources
from deskbook.sources.seeds import (
    with_archived_trades,
    with_loaded_seeds,
    with_targets_as_csv,
)
from deskbook.storage.scratch import resolve_output_path
from deskbook.storage.table import Table


def stg_trading_books(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Stage the trade book unchanged so that all models read the same snapshot."""
    return Warehouse(Sources(spark, source_dir, environment), output_dir).build(
        "stg_trading_books"
    )


def stg_stock_metrics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    floor: date = BAR_DATE_FLOOR,
) -> DataFrame:
    """Stage the vendor's daily stock bars from `floor` onwards, renaming columns to the model schema."""
    return Warehouse(Sources(spark, source_dir, floor=floor), output_dir).build(
        "stg_stock_metrics"
    )


def stg_forex_metrics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    floor: date = BAR_DATE_FLOOR,
) -> DataFrame:
    """Stage the vendor's daily FX bars from `floor` onwards, renaming columns to the model schema."""
    return Warehouse(Sources(spark, source_dir, floor=floor), output_dir).build(
        "stg_forex_metrics"
    )


def stg_weights(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Stage target allocations from the manually maintained CSV file. Parquet input is exported to CSV first."""
    return Warehouse(
        with_targets_as_csv(Sources(spark, source_dir, environment)), output_dir
    ).build("stg_weights")


def int_equity_trade_pnl(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build trade-level equity P&L, comparing both legs of each pair with market prices on their trade dates."""
    return Warehouse(Sources(spark, source_dir), output_dir).build(
        "int_equity_trade_pnl"
    )


def int_fx_trade_pnl(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build trade-level FX P&L with both legs of each same-day pair, USD P&L and daily rates."""
    return Warehouse(Sources(spark, source_dir), output_dir).build("int_fx_trade_pnl")


def int_trade_pnl(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the trade-level P&L of both desks so that reported figures can be traced back to trades."""
    return Warehouse(Sources(spark, source_dir), output_dir).build("int_trade_pnl")


def int_extracted_entities(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each trade that has a note with lexicon-based sentiment, signal and driver type."""
    return Warehouse(Sources(spark, source_dir), output_dir).build(
        "int_extracted_entities"
    )


def fct_pnl_by_desk(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build daily P&L, cumulative P&L and execution quality by desk and ticker."""
    return Warehouse(Sources(spark, source_dir), output_dir).build("fct_pnl_by_desk")


def fct_pnl_vs_target(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main report: share of daily P&L versus target allocation, by desk and region."""
    return Warehouse(Sources(spark, source_dir), output_dir).build("fct_pnl_vs_target")


def fct_trader_drivers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_model: ModelLoader | None = None,
) -> DataFrame:
    """Build trader profiles: counts of trades driven by market signals or execution strategy, and the signals used.

    Notes are scored with the lexicon by default, or with the language model returned by `load_model` if provided.
    """
    warehouse = Warehouse(Sources(spark, source_dir), output_dir)
    if load_model is None:
        return warehouse.build("fct_trader_drivers")
    scorer = make_language_model_scorer(load_model, f"{warehouse.folder}/note_models")
    profiles = trader_drivers(_materialize_enrichment(warehouse, scorer))
    profiles.createOrReplaceTempView("fct_trader_drivers")
    return profiles


def learned_trader_drivers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Build trader profiles using note models trained on reviews, and report agreement with the held-out reviews.

    If `scorer` is provided, it replaces the trained models and training is skipped.
    """
    warehouse = Warehouse(Sources(spark, source_dir), output_dir)
    reviews = warehouse.sources.read("note_labels")
    entities = _materialize_enrichment(
        warehouse,
        scorer or make_learned_scorer(reviews, f"{warehouse.folder}/note_models"),
    )
    profiles = add_review_agreement(trader_drivers(entities), entities, reviews)
    profiles.createOrReplaceTempView("learned_trader_drivers")
    return profiles


def build_all_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Build all models or resume an interrupted build, run all checks, and report each model's control totals."""
    return run_build(Warehouse(Sources(spark, source_dir, environment), output_dir))


def build_from_seeds(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Build and validate all models from the archived trade files and targets CSV, and return the main report."""
    sources = Sources(spark, source_dir, environment)
    warehouse_dir = resolve_output_path(spark, output_dir)
    file_sources = with_targets_as_csv(with_archived_trades(sources))
    seeded_sources = with_loaded_seeds(
        file_sources,
        ["trading_books", "weights_table"],
        f"{warehouse_dir}/{sources.environment}/seeds",
    )
    warehouse = Warehouse(seeded_sources, warehouse_dir)
    run_build(warehouse)
    return warehouse.read("fct_pnl_vs_target")


def rebuild_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    environment: str | None = None,
    as_of: Sequence[datetime] = PERIOD_CLOSE,
) -> DataFrame:
    """Run the recurring refresh: detect changed sources and rebuild only their downstream models."""
    return run_rebuild(
        Warehouse(Sources(spark, source_dir, environment), output_dir), as_of
    )


def published_model_catalog(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Publish all models, then write their schemas, row counts and null counts as seen from an isolated session."""
    warehouse = Warehouse(
        Sources(spark, source_dir, environment),
        warehouse_dir := resolve_output_path(spark, output_dir),
    )
    warehouse.publish()
    reader_session = create_isolated_session(spark)
    catalog_path = f"{warehouse.folder}/model_catalog"
    Table(reader_session, catalog_path).replace(
        describe_models(
            PublishedModels.open(reader_session, warehouse_dir, warehouse.environment)
        )
    )
    return Table(spark, catalog_path).read()


def preview_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model: str = "stg_trading_books",
    limit: int = 10,
) -> DataFrame:
    """Return up to `limit` rows of the named model, which defaults to the staged trades."""
    return Warehouse(Sources(spark, source_dir), output_dir).preview(model, limit)


def _materialize_enrichment(warehouse: Warehouse, scorer: Scorer) -> DataFrame:
    """Write scored trades to a table. Unlike lexicon scoring, model inference is too expensive to repeat per read."""
    scored_table = Table(
        warehouse.spark, f"{warehouse.folder}/{INTERMEDIATE}/scored_entities"
    )
    return scored_table.replace(
        enrich_trades(warehouse.read("stg_trading_books"), scorer)
    )
