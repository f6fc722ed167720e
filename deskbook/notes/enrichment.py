"""Enrich trades using a pluggable scoring model instead of keyword lists."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from deskbook.notes.language_model import ModelLoader, score_notes_with_llm
from deskbook.notes.learned import DriverModel, SentimentModel, SignalModel
from deskbook.notes.scoring import ENTITY_COLUMNS
from deskbook.operators.joins import skew_aware_join
from deskbook.operators.parallel import run_in_parallel
from deskbook.storage.table import Table

# Maps distinct `notes` to at most one row per note, with ENTITY_COLUMNS and `answered_by`. Notes may be omitted.
Scorer = Callable[[DataFrame], DataFrame]


def enrich_trades(trades_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Left-join the scorer's output onto the trades with non-null notes. Each distinct note is scored once."""
    with_notes_df = trades_df.filter("notes IS NOT NULL")
    scored_df = scorer(with_notes_df.select("notes").distinct())
    return skew_aware_join(with_notes_df, scored_df, ["notes"], "left").select(
        *with_notes_df.columns, *ENTITY_COLUMNS, "answered_by"
    )


def make_learned_scorer(reviews_df: DataFrame, folder: str) -> Scorer:
    """Return a scorer that, when called, trains the three note models, saves them to `folder` and scores with them."""

    def score(notes_df: DataFrame) -> DataFrame:
        models = [
            model_cls(notes_df.sparkSession, folder)
            for model_cls in (SignalModel, SentimentModel, DriverModel)
        ]
        for model in run_in_parallel(
            notes_df.sparkSession,
            *[partial(model.train, reviews_df) for model in models],
        ):
            notes_df = model.score(notes_df)
        return notes_df.selectExpr(
            "notes", *ENTITY_COLUMNS, "'learned models' AS answered_by"
        )

    return score


def make_language_model_scorer(load_model: ModelLoader | None, folder: str) -> Scorer:
    """Return a scorer that queries the LLM only for notes not already cached in the `<folder>/answers` table."""

    def score(notes_df: DataFrame) -> DataFrame:
        scored_df = score_notes_with_llm(
            notes_df, load_model, Table(notes_df.sparkSession, f"{folder}/answers")
        )
        return scored_df.selectExpr("*", "'language model' AS answered_by")

    return score


def with_fallback(scorer: Scorer, fallback_factory: Callable[[], Scorer]) -> Scorer:
    """Return a scorer that routes notes omitted by `scorer` to a fallback scorer, which is created only if needed."""

    def score(notes_df: DataFrame) -> DataFrame:
        scored_df = scorer(notes_df)
        unscored_df = notes_df.join(scored_df, "notes", "left_anti")
        return (
            scored_df
            if unscored_df.isEmpty()
            else scored_df.unionByName(fallback_factory()(unscored_df))
        )

    return score
