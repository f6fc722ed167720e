"""Reports that compare trade notes with trading outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from deskbook.domain import HAS_VALID_SIDE, IS_EQUITY_DESK, IS_PRICED_DESK, SIDE_SIGN
from deskbook.execution.market import BAR_KEY, compare_with_market, get_daily_closes
from deskbook.functions.columns import named_columns, sum_columns
from deskbook.functions.money import safe_divide, multiply_usd
from deskbook.functions.text import word_ngrams, tokenize_words
from deskbook.functions.times import month_start
from deskbook.notes.lexicon import Lexicon
from deskbook.notes.scoring import score_notes
from deskbook.operators.joins import skew_aware_join, semi_join
from deskbook.pnl.books import DESK_TRADE_KEY
from deskbook.pnl.outcomes import compute_pair_outcomes
from deskbook.storage.scratch import materialize

# At this size, the frequent-items sketch has a count error of at most 3.5 / 32768 of the rows.
_MAX_TRACKED_NOTES = 24_000
_NUM_SKETCHES = 256


def compute_pnl_by_reason(
    trades: DataFrame, bars: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Aggregate trade-level P&L by the signal phrase and driver in each leg's note.

    Legs and pairs are pre-aggregated per trade ID before they are joined.
    """
    group_columns = ["desk", "trade_type", "phrase", "trade_driver"]
    bars_per_day = bars.groupBy(*BAR_KEY).agg(*named_columns(bars="count(*)"))
    legs = skew_aware_join(
        trades.filter(f"{IS_PRICED_DESK} AND {HAS_VALID_SIDE}"), bars_per_day, BAR_KEY
    )
    legs = score_notes(legs, lexicon, ["phrase", "trade_driver"])
    legs = legs.groupBy(*group_columns, "trade_id").agg(
        *named_columns(own_legs="sum(bars)")
    )
    outcomes = (
        compute_pair_outcomes(trades, bars)
        .groupBy(*DESK_TRADE_KEY)
        .agg(*sum_columns(["pairs", "winning_pairs", "pnl_usd"]))
    )
    return (
        legs.join(outcomes, DESK_TRADE_KEY)
        .groupBy(*group_columns)
        .agg(
            *named_columns(
                legs="sum(own_legs * pairs)",
                trades="count(*)",
                winning_legs="sum(own_legs * winning_pairs)",
                pnl_usd=f"sum(if(own_legs = 1, pnl_usd, {multiply_usd('pnl_usd', 'own_legs')}))",
            )
        )
    )


def compare_sentiment_with_execution(
    trades: DataFrame, bars: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute mean execution quality by note sentiment, and their correlation, per desk, month and side."""
    performance = compare_with_market(
        trades.filter("notes IS NOT NULL"), bars
    ).selectExpr(
        "desk",
        f"{month_start('trade_date')} AS month_start",
        "trade_type",
        "notes",
        "relative_performance_pct AS pct",
    )
    scored = score_notes(performance.filter("pct IS NOT NULL"), lexicon, ["sentiment"])
    polarity_conditions = {
        "positive": "sentiment > 0",
        "neutral": "sentiment = 0",
        "negative": "sentiment < 0",
    }
    mean_exprs = {
        f"avg_pct_when_{polarity}": safe_divide(
            f"sum(if({condition}, pct, NULL))", f"count_if({condition})"
        )
        for polarity, condition in polarity_conditions.items()
    }
    correlation_expr = f"""
        CASE WHEN min(sentiment) < max(sentiment) AND min(pct) < max(pct)
        THEN {safe_divide("covar_pop(sentiment, pct)", "stddev_pop(sentiment) * stddev_pop(pct)")} END"""
    return scored.groupBy("desk", "month_start", "trade_type").agg(
        *named_columns(trades="count(*)", **mean_exprs, correlation=correlation_expr)
    )


def compute_forward_returns(
    trades: DataFrame,
    bars: DataFrame,
    lexicon: Lexicon,
    horizons: tuple[int, ...] = (1, 5, 20),
) -> DataFrame:
    """Compute the hit count and mean side-adjusted forward return per signal phrase and horizon (in daily closes)."""
    lead_template = "lead(day_close, {0}) OVER (PARTITION BY ticker, desk ORDER BY trade_date) AS close_{0}"
    closes = get_daily_closes(bars).selectExpr(
        "*", *map(lead_template.format, horizons)
    )
    trades_with_notes = trades.filter(
        f"{IS_EQUITY_DESK} AND {HAS_VALID_SIDE} AND notes IS NOT NULL"
    )
    signals = score_notes(trades_with_notes, lexicon, ["phrase"]).filter(
        "phrase IS NOT NULL"
    )
    stack_args = ", ".join(f"{horizon}, close_{horizon}" for horizon in horizons)
    return (
        skew_aware_join(
            signals.selectExpr(*BAR_KEY, "phrase", f"{SIDE_SIGN} AS side"),
            closes,
            BAR_KEY,
        )
        .selectExpr(
            "*", f"stack({len(horizons)}, {stack_args}) AS (horizon, later_close)"
        )
        .filter("later_close IS NOT NULL")
        .selectExpr(
            "phrase",
            "horizon",
            f"100 * side * {safe_divide('later_close - day_close', 'day_close')} AS pct",
        )
        .groupBy("phrase", "horizon")
        .agg(
            *named_columns(
                trades="count(*)", hits="count_if(pct > 0)", avg_return_pct="avg(pct)"
            )
        )
    )


def find_unlisted_phrases(
    trades: DataFrame, signal_phrases: DataFrame, top_n: int = 200
) -> DataFrame:
    """Return the most frequent bigrams and trigrams missing from the signal list, with distinct trader counts.

    Traders are counted in a second pass, for the top phrases only.
    """
    non_numeric_words_expr = f"transform({tokenize_words('notes')}, word -> if(btrim(word, '0123456789') = '', NULL, word))"
    ngrams_expr = f"array_distinct(concat({word_ngrams('note_words', 2)}, {word_ngrams('note_words', 3)}))"
    occurrences = (
        trades.filter("notes IS NOT NULL")
        .selectExpr("trader_name", f"{non_numeric_words_expr} AS note_words")
        .selectExpr("trader_name", f"explode({ngrams_expr}) AS phrase")
    )
    phrase_counts = (
        occurrences.groupBy("phrase")
        .agg(*named_columns(trade_rows="count(*)"))
        .join(signal_phrases, "phrase", "left_anti")
    )
    top_phrases = phrase_counts.orderBy(desc("trade_rows"), "phrase").limit(top_n)
    rank_expr = "row_number() OVER (ORDER BY trade_rows DESC, phrase) AS place"
    ranked_phrases = materialize(
        top_phrases.selectExpr(rank_expr, "phrase", "trade_rows"), "leading-phrases"
    )
    trader_counts = (
        occurrences.join(ranked_phrases, "phrase")
        .groupBy("place")
        .agg(*named_columns(traders="count(DISTINCT trader_name)"))
    )
    return ranked_phrases.join(trader_counts, "place")


def compute_review_agreement(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute review counts, sentiment error and signal matches per labelled and lexicon-predicted driver."""
    scored = score_notes(reviews, lexicon, ["trade_driver", "sentiment", "phrase"])
    normalized_label_expr = f"array_join({tokenize_words('signal_label')}, ' ')"
    return scored.groupBy("driver_label", "trade_driver").agg(
        *named_columns(
            reviews="count(*)",
            sentiment_error="avg(abs(sentiment - sentiment_label))",
            marked_signals="count(signal_label)",
            signals_found=f"count_if(phrase = {normalized_label_expr})",
        )
    )


def find_frequent_notes(trades: DataFrame) -> DataFrame:
    """Find notes that appear on at least 0.1% of the rows with a note, without shuffling every distinct note.

    Such a note must also reach the threshold in at least one group of partitions, so a frequent-items sketch per group
    yields the candidates. The sketch error is far below the threshold, so there are no false negatives. A second scan
    counts the candidates by their full text.
    """
    hashed_notes = trades.filter("notes IS NOT NULL").selectExpr(
        "notes", "xxhash64(notes) AS note_hash"
    )
    sketches = hashed_notes.groupBy(
        *named_columns(part=f"spark_partition_id() % {_NUM_SKETCHES}")
    ).agg(
        *named_columns(
            frequent=f"approx_top_k(note_hash, 2000, {_MAX_TRACKED_NOTES})",
            part_rows="count(*)",
        )
    )
    sketches = materialize(sketches, "frequent-notes")
    total_rows = sketches.selectExpr("coalesce(sum(part_rows), 0)").first()[0]
    estimates = sketches.selectExpr(
        "part_rows", "inline(frequent) AS (note_hash, estimate)"
    )
    return (
        semi_join(
            hashed_notes,
            estimates.filter("estimate * 2000 >= part_rows"),
            ["note_hash"],
        )
        .groupBy("notes")
        .agg(*named_columns(approx_rows="count(*)", noted_rows=f"{total_rows}L"))
        .filter("approx_rows * 1000 >= noted_rows")
    )
