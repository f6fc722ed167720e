"""Trader profiles that summarize the drivers and signals in each trader's notes."""

from pyspark.sql import DataFrame

from deskbook.domain import EXECUTION_STRATEGY, MARKET_SIGNAL
from deskbook.functions.columns import named_columns
from deskbook.functions.money import rounded_percent
from deskbook.notes.lexicon import Lexicon
from deskbook.notes.scoring import score_notes
from deskbook.operators.joins import skew_aware_join, semi_join

_PROFILE_KEY = ["trader_name", "trade_driver"]
_HAS_PROFILE_KEY = "trader_name IS NOT NULL AND trade_driver IS NOT NULL"


def count_trades_by_signal(entities: DataFrame) -> DataFrame:
    """Count `trades` per trader, driver and signal, excluding rows with a null trader or driver."""
    valid_entities = entities.filter(_HAS_PROFILE_KEY)
    return valid_entities.groupBy("trader_name", "trade_driver", "signal_answer").agg(
        *named_columns(trades="count(*)")
    )


def compute_driver_stats(signal_counts: DataFrame) -> DataFrame:
    """Aggregate `total_trades` and the sorted, distinct `signals_used` per trader and driver."""
    return signal_counts.groupBy(*_PROFILE_KEY).agg(
        *named_columns(
            total_trades="sum(trades)",
            signals_used="sort_array(collect_set(signal_answer))",
        )
    )


def count_classified_trades(trades: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each trader's trades that have a driver, which is the denominator of the profile percentages."""
    scored = score_notes(
        trades.filter("trader_name IS NOT NULL AND notes IS NOT NULL"),
        lexicon,
        ["has_driver"],
    )
    return (
        scored.filter("has_driver")
        .groupBy("trader_name")
        .agg(*named_columns(total_trades="count(*)"))
    )


def build_driver_profiles(stats: DataFrame) -> DataFrame:
    """Add each driver's percentage of the trader's trades to the output of `compute_driver_stats`."""
    with_total = stats.selectExpr(
        "*", "sum(total_trades) OVER (PARTITION BY trader_name) AS trader_trades"
    )
    percentage_expr = rounded_percent("total_trades", "trader_trades")
    return with_total.selectExpr(
        *stats.columns, f"{percentage_expr} AS driver_percentage"
    )


def trader_drivers(entities: DataFrame) -> DataFrame:
    """Build driver profiles sorted by trader, then by descending trade count.

    Trades are summed in a single aggregation, so signals are pruned before the shuffle when they are not selected.
    """
    profiles = build_driver_profiles(
        compute_driver_stats(
            entities.filter(_HAS_PROFILE_KEY).selectExpr("*", "1L AS trades")
        )
    )
    return profiles.orderBy(["trader_name", "total_trades"], ascending=[True, False])


def merge_profiles(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Merge new `compute_driver_stats` output into `profiles`, returning only the traders present in `stats`."""
    combined = (
        semi_join(profiles, stats, ["trader_name"]).select(*stats.columns).union(stats)
    )
    signals_expr = "sort_array(array_distinct(flatten(collect_list(signals_used))))"
    return build_driver_profiles(
        combined.groupBy(*_PROFILE_KEY).agg(
            *named_columns(total_trades="sum(total_trades)", signals_used=signals_expr)
        )
    )


def add_review_agreement(
    profiles: DataFrame, entities: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add `reviewed_trades` (trades with a unanimous held-out driver label) and `agreeing_trades` (those matching it)."""
    consensus_labels = (
        reviews.filter(
            f"held_out AND driver_label IN ('{MARKET_SIGNAL}', '{EXECUTION_STRATEGY}')"
        )
        .groupBy("notes")
        .agg(
            *named_columns(
                verdict="if(min(driver_label) = max(driver_label), min(driver_label), NULL)"
            )
        )
    )
    count_columns = named_columns(
        reviewed_trades="count(verdict)",
        agreeing_trades="count_if(verdict = trade_driver)",
    )
    agreement_counts = (
        skew_aware_join(entities, consensus_labels, ["notes"])
        .groupBy(*_PROFILE_KEY)
        .agg(*count_columns)
    )
    return profiles.join(agreement_counts, _PROFILE_KEY, "left").fillna(
        0, ["reviewed_trades", "agreeing_trades"]
    )
