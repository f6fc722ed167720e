"""Tests for trade note analysis. All notes, chats and reviews are synthetic."""

import json
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from deskbook.notes import jobs
from deskbook.notes.language_model import MODEL_SETTING, score_notes_with_llm
from deskbook.notes.learned import DriverModel, SentimentModel, SignalModel
from deskbook.notes.themes import compute_theme_mix
from deskbook.operators.parallel import run_in_parallel
from deskbook.plans import jobs as plans
from deskbook.sources.catalog import Sources
from deskbook.storage.table import Table
from tests.compare import values
from tests.tables import WORD_LISTS, make_trade

MARKET = "Market Signal"
EXECUTION = "Execution Strategy"
EDGE_CASE_NOTES = ["", " ", "📈", "確認", "never seen words", "İ_\N{KELVIN SIGN}"]


def make_trades_with_notes(*notes, trader="Ada"):
    return [
        make_trade(n, 1, "BUY", 1, "1", trader=trader, notes=text)
        for n, text in enumerate(notes)
    ]


def make_synthetic_reviews(corrupt_held_out=False):
    rng, reviews = random.Random(0), []
    for review_id in range(400):
        signal, driver = rng.choice(
            [
                ("wage print", MARKET),
                ("crop yield report", MARKET),
                ("hedge roll", EXECUTION),
            ]
        )
        sentiment_phrase, sentiment = rng.choice(
            [("pleased", 0.6), ("not pleased", -0.6), ("unsure", 0.0)]
        )
        text = f"{rng.choice(['Bought', 'Sold a few'])} because of {signal}, {sentiment_phrase}"
        held_out = review_id % 5 == 0
        labels = (
            (EXECUTION, 1.0, "because")
            if held_out and corrupt_held_out
            else (driver, sentiment, signal)
        )
        reviews.append((review_id, text, held_out, *labels))
    return reviews + [
        (400, "", False, "other", 7.0, "absent"),
        (401, "blank", False, None, None, None),
    ]


def test_lexicon_matches_whole_words_across_full_note(spark, source):
    long_note = "chatter\n" * 4000 + "so: LATE_wage-print, awful"
    trades = make_trades_with_notes(
        "calm, calm but uneasy",
        "roll hedge roll",
        "wages",
        "review",
        "o\N{KELVIN SIGN}",
        "",
        None,
        long_note,
    )
    entities_df = plans.int_extracted_entities(
        spark, source(trading_books=trades, **WORD_LISTS)
    )
    assert values(
        entities_df, "trade_id", "sentiment", "signal_answer", "trade_driver"
    ) == [
        (0, 1 / 3, "calm, calm but uneasy", None),
        (1, 0, "hedge roll", EXECUTION),
        (2, 0, "wages", None),
        (3, 0, "review", MARKET),
        (4, 0, "o\N{KELVIN SIGN}", None),
        (5, 0, "", None),
        (7, -1, "late wage print", MARKET),
    ]


def test_profiles_are_sorted_by_trader_then_descending_driver_frequency(spark, source):
    trades = make_trades_with_notes("wage", trader="Zoë") + make_trades_with_notes(
        "hedge roll", "wage", "wage print"
    )
    profiles = plans.fct_trader_drivers(
        spark, source(trading_books=trades, **WORD_LISTS)
    ).collect()
    assert [
        (row.trader_name, row.signals_used, str(row.driver_percentage))
        for row in profiles
    ] == [
        ("Ada", ["wage", "wage print"], "66.67"),
        ("Ada", ["hedge roll"], "33.33"),
        ("Zoë", ["wage"], "100.00"),
    ]


def test_finds_frequent_notes_when_cardinality_exceeds_sketch_capacity(spark, source):
    note_counts = {"": 30_000, "see chat": 101, "See chat": 100, "rare": 49}
    notes = [*Counter(note_counts).elements(), *map(str, range(69_750)), None]
    source_dir = source(
        trading_books=make_trades_with_notes(
            *random.Random(0).sample(notes, len(notes))
        )
    )
    actual = values(
        jobs.approx_frequent_notes(spark, source_dir),
        "notes",
        "approx_rows",
        "noted_rows",
    )
    assert actual == [
        ("", 30_000, 100_000),
        ("See chat", 100, 100_000),
        ("see chat", 101, 100_000),
    ]


def test_themes_contain_words_that_distinguish_traders(spark, source):
    rng = random.Random(0)
    crop_words = "barley corn drought harvest wheat".split()
    bond_words = "auction coupon curve gilt yield".split()
    trades = make_trades_with_notes("📈", "", None, trader="Mute")
    for num_crop_notes in range(0, 41, 10):
        topics = [crop_words] * num_crop_notes + [bond_words] * (40 - num_crop_notes)
        trades += make_trades_with_notes(
            *[" ".join(["went", "long", *rng.sample(topic, 3)]) for topic in topics],
            trader=str(num_crop_notes),
        )
    theme_mix = compute_theme_mix(
        Sources(spark, source(trading_books=trades)).trades, axes=1
    ).collect()
    shares = {
        (row.trader_name, *sorted((row.theme_words or "").split())): row.share
        for row in theme_mix
    }
    assert (shares["10", *crop_words], shares["10", *bond_words], shares["10",]) == (
        0.15,
        0.45,
        0.4,
    )
    assert (shares["40", *crop_words], shares["Mute",]) == (0.6, 1)


def test_finds_rare_word_themes_in_large_vocabulary(spark, source):
    rng, trades = random.Random(0), []
    common_words = [
        "".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)
    ]
    themes = [
        "ox barley corn drought wheat".split(),
        "fx auction coupon gilt yield".split(),
    ]
    for trader in range(40):
        noise_text = " ".join(rng.sample(common_words, 5500))
        trades += make_trades_with_notes(
            noise_text, " ".join(themes[trader % 2]), trader=str(trader)
        )
    theme_mix = (
        compute_theme_mix(Sources(spark, source(trading_books=trades)).trades)
        .where("theme < 2")
        .collect()
    )
    assert {frozenset(row.theme_words.split()) for row in theme_mix} == set(
        map(frozenset, themes)
    )


@pytest.mark.parametrize("notes", [("once", ""), ("same old words", "old words") * 5])
def test_single_trader_has_no_themes(spark, source, notes):
    assert values(
        jobs.note_themes(spark, source(trading_books=make_trades_with_notes(*notes))),
        "theme",
        "share",
    ) == [(None, 1)]


def test_exactly_two_themes_separate_market_and_execution_terms(spark, data_dir):
    words_by_theme = dict(
        values(
            jobs.note_themes(spark, data_dir / "sf0.01").dropna(),
            "theme",
            "theme_words",
        )
    )
    driver_by_term = dict(
        values(
            Sources(spark, data_dir / "sf0.01").read("driver_terms"), "term", "driver"
        )
    )
    theme_drivers = [
        {driver_by_term[word] for word in words.split() if word in driver_by_term}
        for words in words_by_theme.values()
    ]
    assert theme_drivers in ([{MARKET}, {EXECUTION}], [{EXECUTION}, {MARKET}])


def test_learned_models_meet_quality_thresholds_on_held_out_reviews(
    spark, data_dir, out
):
    source_dir = data_dir / "sf0.01"
    drivers, sentiments, signals = run_in_parallel(
        spark,
        lambda: jobs.learned_note_driver(spark, source_dir, out).toPandas(),
        lambda: jobs.learned_note_sentiment(spark, source_dir, out).toPandas(),
        lambda: jobs.learned_note_signal(spark, source_dir, out).toPandas(),
    )
    sources = Sources(spark, source_dir)
    reviews = sources.read("note_labels").toPandas()
    trade_counts_by_note = Counter(
        values(sources.trades.dropna(subset="notes"), "notes")
    )
    for predictions in (drivers, sentiments, signals):
        assert predictions.notes.is_unique
        assert (
            dict(zip(predictions.notes, predictions.trade_rows))
            == dict.fromkeys(reviews.notes, 0) | trade_counts_by_note
        )

    test_set = reviews[reviews.held_out].merge(drivers).merge(sentiments).merge(signals)
    accuracy = (test_set.trade_driver == test_set.driver_label)[
        test_set.driver_label.notna()
    ].mean()
    mae = (test_set.sentiment - test_set.sentiment_label).abs().mean()
    exact_match_rate = (test_set.signal_answer == test_set.signal_label)[
        test_set.signal_label.notna()
    ].mean()
    baseline_mae = (
        (reviews.sentiment_label[~reviews.held_out].mean() - test_set.sentiment_label)
        .abs()
        .mean()
    )
    assert accuracy >= 0.85 and mae <= 0.8 * baseline_mae and exact_match_rate >= 0.8
    reported_metrics = [
        model_cls(spark, out).quality.read().first()[1]
        for model_cls in (DriverModel, SentimentModel, SignalModel)
    ]
    assert reported_metrics == pytest.approx([accuracy, mae, exact_match_rate])


@pytest.mark.parametrize(
    "kind, column, expected",
    [
        (DriverModel, "trade_driver", MARKET),
        (SentimentModel, "sentiment", pytest.approx(-0.6, abs=0.1)),
        (SignalModel, "signal_answer", "CROP  yield Report"),
    ],
)
def test_saved_model_scores_edge_case_notes_and_ignores_held_out_labels(
    spark, source, out, kind, column, expected
):
    text = "Bought because of CROP  yield Report, not pleased"
    predictions = []
    for corrupt_held_out in (False, True):
        sources = Sources(
            spark,
            source(
                note_labels=make_synthetic_reviews(corrupt_held_out),
                trading_books=make_trades_with_notes(text, *EDGE_CASE_NOTES),
            ),
        )
        kind(spark, out).train(sources.read("note_labels"))
        predictions.append(
            dict(values(kind(spark, out).score(sources.trades), "notes", column))
        )
    assert predictions[0] == predictions[1]
    assert predictions[0][text] == expected
    for note, prediction in predictions[0].items():
        assert (
            prediction is None or (prediction and prediction in note)
            if kind is SignalModel
            else prediction is not None
        )


def make_stub_model():
    """A made-up language model that knows one note and rambles about all others. It is sent to the executors whole."""

    def load_model():
        def generate_response(prompt):
            if json.loads(prompt.splitlines()[-1]) != {"notes": 'wage\n"print"'}:
                return 'Perhaps {"sentiment": 5, "trade_driver": "Luck"}'
            return 'Sure:\n{"sentiment": 0.5, "signal_answer": "wage", "trade_driver": "Market Signal"}'

        return lambda prompts: [generate_response(prompt) for prompt in prompts]

    return load_model


def test_invalid_llm_responses_fall_back_to_learned_models_even_without_labels(
    spark, source
):
    source_dir = source(
        trading_books=make_trades_with_notes(
            'wage\n"print"', "hedge roll", None, 'wage\n"print"'
        ),
        note_labels=[],
    )
    entities_df = jobs.language_model_entities(
        spark, source_dir, load_model=make_stub_model(), fall_back=True
    )
    assert values(
        entities_df, "trade_id", "sentiment", "signal_answer", "answered_by"
    ) == [
        (0, 0.5, "wage", "language model"),
        (1, 0, None, "learned models"),
        (3, 0.5, "wage", "language model"),
    ]


def test_llm_scoring_requires_only_trades_and_populates_profiles(
    spark, source, out, setting
):
    source_dir = source(
        trading_books=make_trades_with_notes('wage\n"print"', "hedge roll")
    )
    assert jobs.language_model_entities(spark, source_dir).select(
        "trade_driver"
    ).collect() == [(None,), (None,)]
    setting(MODEL_SETTING, "builtins:no_such_loader")
    with pytest.raises(AttributeError):
        jobs.language_model_entities(spark, source_dir)
    entities_df = jobs.language_model_entities(
        spark, source_dir, out, make_stub_model()
    )
    predictions = values(entities_df, "trade_id", "trade_driver", "answered_by")
    assert predictions == [(0, MARKET, "language model"), (1, None, None)]

    plans.fct_trader_drivers(spark, source_dir, load_model=make_stub_model())
    assert spark.table("fct_trader_drivers").collect() == [
        ("Ada", MARKET, 1, ["wage"], 100)
    ]

    source(trading_books=make_trades_with_notes('wage\n"print"'))
    assert (
        jobs.language_model_entities(
            spark, source_dir, out, make_stub_model(), fall_back=True
        ).count()
        == 1
    )
    assert [path.name for path in Path(out).iterdir()] == ["answers"]


def test_learned_models_or_custom_scorer_populate_profiles(spark, source, out):
    market_note = "Bought because of wage print, unsure"
    hedge_note = "Bought because of hedge roll, unsure"
    driver_labels = [
        (market_note, True, MARKET),
        (market_note, False, EXECUTION),
        (hedge_note, True, MARKET),
        (hedge_note, True, EXECUTION),
    ]
    reviews = make_synthetic_reviews() + [
        (n, *label, None, None) for n, label in enumerate(driver_labels, 500)
    ]
    source_dir = source(
        trading_books=make_trades_with_notes(market_note, market_note, hedge_note, None)
        + make_trades_with_notes(market_note, trader=None),
        note_labels=reviews,
    )
    plans.learned_trader_drivers(spark, source_dir)
    assert sorted(
        spark.table("learned_trader_drivers").drop("driver_percentage").collect()
    ) == [
        ("Ada", EXECUTION, 1, ["hedge roll"], 0, 0),
        ("Ada", MARKET, 2, ["wage print"], 2, 2),
    ]

    def score_all_as_execution(notes_df):
        score_exprs = (
            "0D AS sentiment",
            "string(NULL) AS signal_answer",
            f"'{EXECUTION}' AS trade_driver",
        )
        return notes_df.selectExpr("notes", *score_exprs, "'a rule' AS answered_by")

    custom_profiles_df = plans.learned_trader_drivers(
        spark, source_dir, out, score_all_as_execution
    )
    assert custom_profiles_df.collect() == [("Ada", EXECUTION, 3, [], 100, 2, 0)]
    assert not Path(out, "dev/note_models").exists()


def test_cached_notes_are_not_resent_to_llm(spark, source, out):
    notes_df = Sources(
        spark, source(trading_books=make_trades_with_notes('wage\n"print"'))
    ).trades.select("notes")
    score_notes_with_llm(notes_df, make_stub_model(), Table(spark, out))
    assert values(
        score_notes_with_llm(notes_df, lambda: None, Table(spark, out)), "sentiment"
    ) == [0.5]
