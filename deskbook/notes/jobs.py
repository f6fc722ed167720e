"""Job entry points for trade note analysis."""

from pyspark.sql import DataFrame, SparkSession

from deskbook.notes import profiles, reports
from deskbook.notes.enrichment import (
    enrich_trades,
    make_language_model_scorer,
    make_learned_scorer,
    with_fallback,
)
from deskbook.notes.language_model import ModelLoader, get_model_loader
from deskbook.notes.learned import (
    DriverModel,
    NoteModel,
    SentimentModel,
    SignalModel,
    get_notes_to_score,
)
from deskbook.notes.lexicon import Lexicon
from deskbook.notes.scoring import get_distinct_notes, extract_entities, score_notes
from deskbook.notes.themes import compute_theme_mix
from deskbook.sources.catalog import Sources
from deskbook.storage.scratch import resolve_output_path


def note_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sentiment of each distinct note, with its total positive and negative term weights."""
    sources = Sources(spark, source_dir)
    score_columns = ["positive_weight", "negative_weight", "sentiment"]
    return score_notes(
        get_distinct_notes(sources.trades),
        Lexicon.of(sources, "sentiment_terms"),
        score_columns,
    )


def note_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the signal from each distinct note, with the fraction of the note it covers."""
    sources = Sources(spark, source_dir)
    score_columns = ["phrases_found", "signal_answer", "score"]
    return score_notes(
        get_distinct_notes(sources.trades),
        Lexicon.of(sources, "signal_phrases"),
        score_columns,
    )


def note_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each distinct note as market signal or execution strategy, and include both scores."""
    sources = Sources(spark, source_dir)
    score_columns = ["market_score", "execution_score", "trade_driver"]
    return score_notes(
        get_distinct_notes(sources.trades),
        _load_signal_driver_lexicon(sources),
        score_columns,
    )


def trader_driver_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the trade count and distinct signals per trader and driver."""
    sources = Sources(spark, source_dir)
    return profiles.compute_driver_stats(
        profiles.count_trades_by_signal(
            extract_entities(sources.trades, _load_signal_driver_lexicon(sources))
        )
    )


def trader_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each trader's trades with a classified driver, which is the sample size of their profile."""
    sources = Sources(spark, source_dir)
    return profiles.count_classified_trades(
        sources.trades, Lexicon.of(sources, "driver_terms")
    )


def pnl_by_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate matched P&L by the signal and driver in the buy or sell note."""
    sources = Sources(spark, source_dir)
    return reports.compute_pnl_by_reason(
        sources.trades, sources.bars, _load_signal_driver_lexicon(sources)
    )


def sentiment_vs_execution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare note sentiment with execution quality per desk, month and side."""
    sources = Sources(spark, source_dir)
    lexicon = Lexicon.of(sources, "sentiment_terms")
    return reports.compare_sentiment_with_execution(
        sources.trades, sources.bars, lexicon
    )


def signal_forward_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each signal by its side-adjusted forward returns after 1, 5 and 20 daily closes."""
    sources = Sources(spark, source_dir)
    return reports.compute_forward_returns(
        sources.trades, sources.equity_bars, Lexicon.of(sources, "signal_phrases")
    )


def frequent_note_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 200 most frequent phrases missing from the signal list, as candidates to add to it."""
    sources = Sources(spark, source_dir)
    return reports.find_unlisted_phrases(sources.trades, sources.read("signal_phrases"))


def word_list_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure agreement between the word lists and human reviews, to gauge the reliability of lexicon-based reports."""
    sources = Sources(spark, source_dir)
    return reports.compute_review_agreement(
        sources.read("note_labels"), Lexicon.of(sources)
    )


def approx_frequent_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find frequently repeated boilerplate notes that traders paste instead of giving a real reason."""
    return reports.find_frequent_notes(Sources(spark, source_dir).trades)


def note_themes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each trader's distribution over recurring note themes, discovered without labels or word lists."""
    return compute_theme_mix(Sources(spark, source_dir).trades)


def learned_note_driver(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the driver model on reviewed notes, save it with its metrics, and classify every distinct note."""
    return _train_and_score(
        DriverModel(spark, resolve_output_path(spark, output_dir)),
        Sources(spark, source_dir),
    )


def learned_note_sentiment(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the sentiment model on reviewed notes, save it with its metrics, and score every distinct note."""
    return _train_and_score(
        SentimentModel(spark, resolve_output_path(spark, output_dir)),
        Sources(spark, source_dir),
    )


def learned_note_signal(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the signal model, save it with its metrics, and extract the signal span from every distinct note."""
    return _train_and_score(
        SignalModel(spark, resolve_output_path(spark, output_dir)),
        Sources(spark, source_dir),
    )


def language_model_entities(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_model: ModelLoader | None = None,
    fall_back: bool = False,
) -> DataFrame:
    """Every noted trade with the sentiment, signal and driver that a language model finds in its note.

    The model is the one that `load_model` gives, or else the one that the setting `spark.deskbook.languageModel` names
    as module:function. Without either, only answers stored by earlier runs are known. A text without a usable answer
    has nulls, unless `fall_back` hands it to the models learned from reviews. `answered_by` says who answered.
    """
    sources = Sources(spark, source_dir)
    output_path = resolve_output_path(spark, output_dir)
    scorer = make_language_model_scorer(
        load_model or get_model_loader(spark), output_path
    )
    if fall_back:
        scorer = with_fallback(
            scorer,
            lambda: make_learned_scorer(sources.read("note_labels"), output_path),
        )
    return enrich_trades(sources.trades, scorer)


def _load_signal_driver_lexicon(sources: Sources) -> Lexicon:
    return Lexicon.of(sources, "signal_phrases", "driver_terms")


def _train_and_score(model: NoteModel, sources: Sources) -> DataFrame:
    reviews = sources.read("note_labels")
    return model.train(reviews).score(get_notes_to_score(sources.trades, reviews))
