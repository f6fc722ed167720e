"""Lexicon-based note scoring. Out-of-vocabulary words are ignored and negation is not handled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskbook.domain import EXECUTION_STRATEGY, MARKET_SIGNAL
from deskbook.functions.columns import aliased_exprs, named_columns
from deskbook.functions.money import safe_divide
from deskbook.notes.lexicon import Lexicon

ENTITY_COLUMNS = ["sentiment", "signal_answer", "trade_driver"]

_DRIVER_SCORE_TEMPLATE = (
    "coalesce(note_{0}, 0L) + coalesce(if(phrase IS NULL, note_{0}, phrase_{0}), 0L)"
)
_SCORE_EXPRS = {
    "positive_weight": "coalesce(note_positive, 0L)",
    "negative_weight": "coalesce(note_negative, 0L)",
    "phrases_found": "coalesce(distinct_phrases, 0L)",
    "signal_answer": "coalesce(phrase, notes)",
    "market_score": _DRIVER_SCORE_TEMPLATE.format("market"),
    "execution_score": _DRIVER_SCORE_TEMPLATE.format("execution"),
}
_ENTITY_EXPRS = {
    "sentiment": f"coalesce({safe_divide('positive_weight - negative_weight', 'positive_weight + negative_weight')}, 0D)",
    "score": safe_divide("length(signal_answer)", "length(notes)"),
    "trade_driver": f"""
        CASE WHEN has_driver THEN if(market_score >= execution_score, '{MARKET_SIGNAL}', '{EXECUTION_STRATEGY}') END""",
}


def get_distinct_notes(trades: DataFrame) -> DataFrame:
    """Return each distinct non-null note with its row count as `trade_rows`."""
    return (
        trades.filter("notes IS NOT NULL")
        .groupBy("notes")
        .agg(*named_columns(trade_rows="count(*)"))
    )


def score_notes(
    df: DataFrame, lexicon: Lexicon, score_columns: Sequence[str]
) -> DataFrame:
    """Add the requested score columns for each row's `notes`. Only those are computed. Available columns:

    positive_weight, negative_weight: the total weight of the note's positive and negative terms.
    sentiment: their normalized difference, from -1 to 1, or 0 if no sentiment terms match.
    phrases_found: the number of distinct signal phrases in the note.
    phrase: the longest signal phrase, with ties broken by ascending code-point order; null if none match.
    signal_answer: that phrase, falling back to the whole note.
    score: the fraction of the note covered by `signal_answer`.
    market_score, execution_score: the total driver term weight of the note plus that of `signal_answer`.
    trade_driver: the driver with the higher score (market signal on a tie), or null if no driver terms match.
    """
    scored = (
        lexicon.add_evidence(df)
        .selectExpr("*", *aliased_exprs(_SCORE_EXPRS))
        .selectExpr("*", *aliased_exprs(_ENTITY_EXPRS))
    )
    # The generator blocks predicate pushdown, which would otherwise re-evaluate these projections inside the filter.
    return scored.selectExpr(
        *df.columns, f"inline(array(struct({', '.join(score_columns)})))"
    )


def extract_entities(trades: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the trades that have a note, with `sentiment`, `signal_answer` and `trade_driver` added."""
    return score_notes(trades.filter("notes IS NOT NULL"), lexicon, ENTITY_COLUMNS)
