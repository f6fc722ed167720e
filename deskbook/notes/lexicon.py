"""Match notes against curated word lists."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from deskbook.domain import EXECUTION_STRATEGY, MARKET_SIGNAL
from deskbook.functions.columns import aliased_exprs, is_in, named_columns, sum_columns
from deskbook.functions.text import digest, ngram_at, word_ngrams, tokenize_words
from deskbook.operators.joins import skew_aware_join
from deskbook.sources.catalog import Sources

# Lexicons up to this size are inlined in the query plan as literals. Larger ones are joined.
MAX_INLINE_ENTRIES = 5000

_DRIVER_KIND_EXPR = (
    f"decode(driver, '{MARKET_SIGNAL}', 'market', '{EXECUTION_STRATEGY}', 'execution')"
)
_ENTRY_EXPRS = {
    "sentiment_terms": [
        "if(weight > 0, 'positive', 'negative')",
        "term",
        "abs(weight)",
    ],
    "signal_phrases": ["'signal'", "phrase", "0"],
    "driver_terms": [_DRIVER_KIND_EXPR, "term", "weight"],
}
WORD_LISTS = tuple(_ENTRY_EXPRS)

_DRIVER_KINDS = ["market", "execution"]
_WEIGHTED_KINDS = ["positive", "negative", *_DRIVER_KINDS]
_LONGEST_FIRST_SORT_KEY = "struct(-length({0}) AS rank, {0} AS text)"


class Lexicon:
    """One or more of the three word lists, combined into an `entries` DataFrame of kind, entry and weight."""

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @classmethod
    def of(cls, sources: Sources, *word_lists: str) -> "Lexicon":
        """Load the named word lists from `sources`, defaulting to all three."""
        entry_dfs = [
            sources.read(name).selectExpr(*_ENTRY_EXPRS[name])
            for name in word_lists or WORD_LISTS
        ]
        entries = reduce(DataFrame.union, entry_dfs).toDF("kind", "entry", "weight")
        return cls(
            entries.filter(
                "kind = 'signal' OR (kind IS NOT NULL AND NOT contains(entry, ' '))"
            )
        )

    def add_evidence(self, df: DataFrame) -> DataFrame:
        """Add lexicon match columns for each row's `notes`. A null in any of these columns means no match.

        note_positive, note_negative, note_market, note_execution: the total weight of the note's words for each kind.
        has_driver: whether any word is a driver term.
        distinct_phrases: the number of distinct signal phrases.
        phrase: the longest signal phrase, with ties broken by ascending code-point order.
        phrase_market, phrase_execution: the total weight of that phrase's words for each driver kind.
        """
        return (
            self._evidence_by_join(df)
            if self._inline_weights is None
            else self._evidence_inline(df)
        )

    @cached_property
    def _inline_weights(self) -> dict[str, Counter] | None:
        entries = self.entries.limit(MAX_INLINE_ENTRIES + 1).collect()
        if len(entries) > MAX_INLINE_ENTRIES:
            return None
        weights = {kind: Counter() for kind in [*_WEIGHTED_KINDS, "signal"]}
        for kind, entry, weight in entries:
            weights[kind][entry] += weight
        return weights

    def _evidence_inline(self, df: DataFrame) -> DataFrame:
        """Match words with inline lookups. There is no shuffle, so even a very frequent note cannot cause skew."""
        lexicon = self._inline_weights

        def note_weight_expr(kind: str) -> str:
            matches_column = "driver_words" if kind in _DRIVER_KINDS else "tone_words"
            return f"aggregate({matches_column}, 0L, (total, word) -> total + {_weight_lookup_expr('word', lexicon[kind])})"

        def phrase_weight_expr(kind: str) -> str:
            weights = {
                phrase: sum(lexicon[kind][word] for word in phrase.split(" "))
                for phrase in lexicon["signal"]
            }
            return _weight_lookup_expr("phrase", weights)

        ngram_sizes = sorted(
            {phrase.count(" ") + 1 for phrase in lexicon["signal"]} | {1}
        )
        starts_phrase = is_in(
            "word", (phrase.split(" ")[0] for phrase in lexicon["signal"])
        )
        candidates = f"if({starts_phrase}, array({', '.join(ngram_at('note_words', n) for n in ngram_sizes)}), array())"
        match_exprs = {
            "tone_words": f"filter(note_words, word -> {is_in('word', [*lexicon['positive'], *lexicon['negative']])})",
            "driver_words": f"filter(note_words, word -> {is_in('word', [*lexicon['market'], *lexicon['execution']])})",
            "signals": f"""filter(flatten(transform(note_words, (word, place) -> {candidates})),
                                  candidate -> {is_in("candidate", lexicon["signal"])})""",
        }
        evidence_exprs = {
            **{f"note_{kind}": note_weight_expr(kind) for kind in _WEIGHTED_KINDS},
            "has_driver": "size(driver_words) > 0",
            "distinct_phrases": "array_size(array_distinct(signals))",
            "phrase": f"array_min(transform(signals, signal -> {_LONGEST_FIRST_SORT_KEY.format('signal')})).text",
        }
        return (
            df.selectExpr("*", f"{tokenize_words('notes')} AS note_words")
            .selectExpr(*df.columns, *aliased_exprs(match_exprs))
            .selectExpr(*df.columns, *aliased_exprs(evidence_exprs))
            .selectExpr(
                "*",
                *aliased_exprs(
                    {
                        f"phrase_{kind}": phrase_weight_expr(kind)
                        for kind in _DRIVER_KINDS
                    }
                ),
            )
        )

    def _evidence_by_join(self, df: DataFrame) -> DataFrame:
        """Join each distinct note's n-grams with the lexicon, then join back using the note's digest as the key."""
        entry_weights = self.entries.groupBy("entry").agg(
            *named_columns(
                **{
                    kind: f"sum(if(kind = '{kind}', weight, NULL))"
                    for kind in _WEIGHTED_KINDS
                }
            ),
            *named_columns(signal="max(if(kind = 'signal', entry, NULL))"),
        )
        phrase_weights = (
            entry_weights.selectExpr("signal", "explode(split(signal, ' ')) AS entry")
            .join(entry_weights.drop("signal"), "entry")
            .groupBy("signal")
            .agg(*sum_columns(_DRIVER_KINDS))
            .toDF("entry", *[f"phrase_{kind}" for kind in _DRIVER_KINDS])
        )
        max_ngram_size = self.entries.selectExpr(
            "max(size(split(entry, ' ')))"
        ).first()[0]
        candidates = ", ".join(
            word_ngrams("note_words", n) for n in range(1, max_ngram_size + 1)
        )
        longest_phrase_template = f"min_by({{}}, {_LONGEST_FIRST_SORT_KEY.format('signal')}) FILTER (WHERE signal IS NOT NULL)"
        evidence = (
            df.select("notes")
            .distinct()
            .selectExpr(
                f"{digest('notes')} AS note_key",
                f"{tokenize_words('notes')} AS note_words",
            )
            .selectExpr("note_key", f"explode(concat({candidates})) AS entry")
            .join(entry_weights.join(phrase_weights, "entry", "left"), "entry")
            .groupBy("note_key")
            .agg(
                *named_columns(
                    **{f"note_{kind}": f"sum({kind})" for kind in _WEIGHTED_KINDS},
                    has_driver="count(coalesce(market, execution)) > 0",
                    distinct_phrases="size(collect_set(signal))",
                    phrase=longest_phrase_template.format("signal"),
                    **{
                        f"phrase_{kind}": longest_phrase_template.format(
                            f"phrase_{kind}"
                        )
                        for kind in _DRIVER_KINDS
                    },
                )
            )
        )
        keyed_df = df.selectExpr("*", f"{digest('notes')} AS note_key")
        return skew_aware_join(keyed_df, evidence, ["note_key"], "left").drop(
            "note_key"
        )


def _weight_lookup_expr(key_expr: str, weights: Mapping[str, int]) -> str:
    """Return SQL for a key's weight, or 0. Spark map lookups are linear scans, so this uses one hash set per weight."""
    entries_by_weight = defaultdict(list)
    for entry, weight in weights.items():
        entries_by_weight[weight].append(entry)
    cases = " ".join(
        f"WHEN {is_in(key_expr, entries)} THEN {weight}L"
        for weight, entries in entries_by_weight.items()
        if weight
    )
    return f"CASE {cases} ELSE 0L END" if cases else "0L"
