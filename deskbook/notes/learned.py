"""Supervised models trained on reviewed notes to predict what the word lists only approximate.

All three are linear models over hashed text features, so model size is independent of the number of reviews. Training
uses MLlib. Scoring sums the weights in a single SQL expression, which needs no shuffle and no feature vectors.
"""

import json
import logging
from abc import ABC, abstractmethod

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from deskbook.domain import EXECUTION_STRATEGY, MARKET_SIGNAL
from deskbook.functions.columns import create_literal_df, named_columns
from deskbook.functions.text import tokenize_words
from deskbook.storage.scratch import materialize
from deskbook.storage.table import Table

log = logging.getLogger(__name__)

NUM_FEATURES = 1 << 16

# Matches a Unicode word or any other single non-whitespace character.
_TOKEN_PATTERN = r"(?U)(?:\w+|\S)"
_TOKENS_EXPR = f"regexp_extract_all(lower(notes), r'{_TOKEN_PATTERN}', 0) AS tokens"
_WORDS_EXPR = f"{tokenize_words('notes')} AS note_words"

# Note features are unigrams and bigrams. Token features are the token's position and its context window.
_BIGRAM_HASH_EXPR = "hash('pair', word, get(note_words, place + 1))"
_NOTE_TERMS_EXPR = f"flatten(transform(note_words, (word, place) -> array(hash(word), {_BIGRAM_HASH_EXPR})))"
_CONTEXT_HASHES_EXPR = ", ".join(
    f"hash({offset}, get(tokens, place + {offset}))" for offset in range(-4, 2)
)
_TOKEN_TERMS_EXPR = f"array(hash('place', least(place, 12)), {_CONTEXT_HASHES_EXPR})"

_FIT_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "regParam": 1e-4,
    "maxIter": 15,
    "tol": 1e-4,
}


class NoteModel(ABC):
    """Base class for models persisted under `<base_path>/<name>` as the `weights` and `quality` tables."""

    name: str
    usable_label: str
    quality_measures: dict[str, str]
    label_range = (0.0, 1.0)
    estimator: type[Estimator] = LogisticRegression

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.weights = Table(spark, f"{base_path}/{self.name}/weights")
        self.quality = Table(spark, f"{base_path}/{self.name}/quality")

    def train(self, reviews: DataFrame) -> "NoteModel":
        """Fit and save the model on the training reviews, then save and log its metrics on the held-out reviews."""
        # A featureless example at each end of the label range keeps the fit well defined with few or identical labels.
        prior_rows = [
            {"terms": [], "label": label, "weight": 1.0} for label in self.label_range
        ]
        prior = create_literal_df(
            self.spark, prior_rows, "terms array<int>, label double, weight double"
        )
        examples = self._examples(reviews.filter("NOT held_out")).unionByName(prior)
        examples = examples.groupBy("terms", "label").agg(
            *named_columns(weight="sum(weight)")
        )
        vectors = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES
        ).transform(examples)
        model = self.estimator(**_FIT_PARAMS).fit(
            materialize(vectors.sortWithinPartitions("terms", "label"), "examples")
        )
        model_params = {
            "intercept": model.intercept,
            "weights": model.coefficients.toArray().tolist(),
        }
        self.weights.replace(
            create_literal_df(
                self.spark, [model_params], "intercept double, weights array<double>"
            )
        )

        predictions = self.score(reviews.filter(f"held_out AND {self.usable_label}"))
        metrics = self.quality.replace(
            predictions.agg(
                *named_columns(held_out_reviews="count(*)", **self.quality_measures)
            )
        )
        log.info("%s model: %s", self.name, metrics.first().asDict())
        return self

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add the saved model's prediction for each row's `notes`, which must not be null."""

    @abstractmethod
    def _examples(self, reviews: DataFrame) -> DataFrame:
        """Build training examples with `terms`, `label` and `weight` columns."""

    def _margin(self, terms_expr: str) -> str:
        """Return SQL for the saved model's linear score of an array of terms, using HashingTF's feature indices."""
        model_params = self.weights.read().first()
        weight_expr = f"from_json('{json.dumps(model_params.weights)}', 'array<double>')[pmod(hash(term), {len(model_params.weights)})]"
        return f"aggregate({terms_expr}, double({model_params.intercept}), (total, term) -> total + {weight_expr})"


class DriverModel(NoteModel):
    """Classifies a note's driver as market signal or execution strategy."""

    name = "driver"
    usable_label = f"driver_label IN ('{MARKET_SIGNAL}', '{EXECUTION_STRATEGY}')"
    quality_measures = {"accuracy": "avg(int(trade_driver = driver_label))"}

    def score(self, df: DataFrame) -> DataFrame:
        scored = df.selectExpr("*", _WORDS_EXPR).selectExpr(
            "*", f"1 / (1 + exp(-{self._margin(_NOTE_TERMS_EXPR)})) AS chance"
        )
        driver_expr = f"if(chance >= 0.5, '{MARKET_SIGNAL}', '{EXECUTION_STRATEGY}')"
        return scored.selectExpr(
            *df.columns,
            f"{driver_expr} AS trade_driver",
            "chance AS market_probability",
        )

    def _examples(self, reviews: DataFrame) -> DataFrame:
        return _build_training_examples(
            reviews.filter(self.usable_label),
            f"double(driver_label = '{MARKET_SIGNAL}')",
        )


class SentimentModel(NoteModel):
    """Predicts sentiment. Bigram features let it distinguish "not pleased" from "very pleased"."""

    name = "sentiment"
    usable_label = "sentiment_label BETWEEN -1 AND 1"
    quality_measures = {"mean_absolute_error": "avg(abs(sentiment - sentiment_label))"}
    label_range = (-1.0, 1.0)
    estimator = LinearRegression

    def score(self, df: DataFrame) -> DataFrame:
        clipped_expr = f"greatest(-1D, least(1D, {self._margin(_NOTE_TERMS_EXPR)}))"
        return df.selectExpr("*", _WORDS_EXPR).selectExpr(
            *df.columns, f"{clipped_expr} AS sentiment"
        )

    def _examples(self, reviews: DataFrame) -> DataFrame:
        return _build_training_examples(
            reviews.filter(self.usable_label), "sentiment_label"
        )


class SignalModel(NoteModel):
    """Tags each token as inside or outside the signal span.

    The predicted span is the contiguous run of inside tokens around the highest-scoring token.
    """

    name = "signal"
    usable_label = "signal_label IS NOT NULL"
    quality_measures = {"exact_share": "avg(int(signal_answer <=> signal_label))"}

    # Down-weight reviews with no labelled span, since the reviewer may simply have skipped the question.
    _UNMARKED_WEIGHT = 0.25

    def score(self, df: DataFrame) -> DataFrame:
        span_tokens_expr = rf"slice(regexp_extract_all(notes, r'{_TOKEN_PATTERN}\s*', 0), best - before, before + onwards)"
        return (
            df.selectExpr("*", _TOKENS_EXPR)
            .selectExpr(
                "*",
                f"transform(tokens, (token, place) -> {self._margin(_TOKEN_TERMS_EXPR)}) AS margins",
            )
            .selectExpr(
                "*",
                "int(array_position(margins, array_max(margins))) AS best",
                "array_join(transform(margins, margin -> if(margin > 0, 'i', 'o')), '') AS tags",
            )
            .selectExpr(
                "*",
                "length(substring_index(left(tags, best - 1), 'o', -1)) AS before",
                "length(substring_index(substr(tags, best), 'o', 1)) AS onwards",
            )
            .selectExpr(
                *df.columns,
                rf"if(onwards > 0, regexp_extract(array_join({span_tokens_expr}, ''), r'(?Us).*\S', 0), NULL) AS signal_answer",
            )
        )

    def _examples(self, reviews: DataFrame) -> DataFrame:
        with_offsets = reviews.selectExpr(
            "*", "instr(notes, signal_label) AS found_at"
        ).filter("NOT found_at <=> 0")
        with_spans = with_offsets.selectExpr(
            _TOKENS_EXPR,
            f"regexp_count(left(notes, found_at - 1), r'{_TOKEN_PATTERN}') AS start",
            f"regexp_count(signal_label, r'{_TOKEN_PATTERN}') AS span",
        )
        return with_spans.selectExpr(
            "*", "posexplode(tokens) AS (place, token)"
        ).selectExpr(
            f"{_TOKEN_TERMS_EXPR} AS terms",
            "if(place >= start AND place < start + span, 1D, 0D) AS label",
            f"if(span IS NULL, {self._UNMARKED_WEIGHT}D, 1D) AS weight",
        )


def get_notes_to_score(trades: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct notes across trades and reviews, with each note's row count in `trades` as `trade_rows`."""
    all_notes = trades.selectExpr("notes", "1L AS in_book").union(
        reviews.selectExpr("notes", "0L")
    )
    return (
        all_notes.filter("notes IS NOT NULL")
        .groupBy("notes")
        .agg(*named_columns(trade_rows="sum(in_book)"))
    )


def _build_training_examples(reviews: DataFrame, label_expr: str) -> DataFrame:
    return reviews.selectExpr("*", _WORDS_EXPR).selectExpr(
        f"{_NOTE_TERMS_EXPR} AS terms", f"{label_expr} AS label", "1D AS weight"
    )
