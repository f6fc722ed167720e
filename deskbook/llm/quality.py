"""Document quality filtering by character and word distributions, implemented with DataFrame functions.

Each language has two reference histograms, computed over all its documents: character classes and most common words.
A document's histograms are compared with them by Jensen-Shannon distance, which ranges from 0 to 1. The character
distance detects symbol noise, all-caps text and tables; the word distance detects keyword lists and repeated words.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from deskbook.llm.rows import (
    WORD_PATTERN,
    with_columns_once,
    restore_input_columns,
    prefix_input_columns,
    let,
)
from deskbook.storage.scratch import materialize

SYMBOLS = r"#*$%&|<>"
WHITE_SPACE = r"\x20\x09-\x0D"
# Lowercase and uncased letters, uppercase letters, digits, prose punctuation and symbols. The rest form one more class.
CHARACTER_CLASSES = (
    r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"()\-’“”、。，""",
    SYMBOLS,
)
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document always fails if it has fewer than `min_words` words, or if more than `max_repeat_percent` of its words
    are in repeated n-grams.

    The character and word distances are computed only for documents with at least `min_judged_chars` characters and
    `min_judged_words` words respectively, and only if the language reference has at least `min_reference_words` words.
    Each distance limit has a tolerance for sampling noise that depends on the document's length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.3
    max_word_distance: float = 0.38
    min_judged_chars: int = 80
    min_judged_words: int = 50
    min_reference_words: int = 1000


def build_language_references(docs: DataFrame, n_common: int = 24) -> DataFrame:
    """Materialize one row per `lang`, with `class_counts`, `common_words` and `word_counts` over all documents.

    Words are counted without normalisation, and frequency ties are broken by code point order. The last element of
    `word_counts` is the total count of all other words. Documents with a null language form their own group.
    """
    text = coalesce("text", lit(""))
    word_counts = (
        docs.select("lang", explode(_words(text)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    word_features = _extract_non_letters(col("word")).alias("non_letters"), length(
        "word"
    ).alias("length")
    feature_counts = word_counts.groupBy("lang", *word_features).agg(
        F.sum("count").alias("count")
    )
    with_classes = with_columns_once(
        feature_counts,
        classes=_count_character_classes(col("non_letters"), col("length")),
    )
    class_sums = [
        F.sum(col("classes")[i] * col("count"))
        for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    totals = with_classes.groupBy("lang").agg(
        array(*class_sums).alias("class_counts"), F.sum("count").alias("total")
    )

    # Filtering on the rank lets Spark keep only each partition's top rows before the shuffle (window group limit).
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = word_counts.withColumn("rank", rank).filter(col("rank") <= n_common)
    ranked_list = sort_array(collect_list(struct("rank", "word", "count"))).alias(
        "listed"
    )
    top_words_by_lang = top_words.groupBy(col("lang").alias("listed_lang")).agg(
        ranked_list
    )
    references = totals.join(top_words_by_lang, expr("lang <=> listed_lang")).select(
        "lang",
        "class_counts",
        col("listed.word").alias("common_words"),
        _append_remainder_bin(col("listed.count"), col("total")).alias("word_counts"),
    )
    return materialize(references.hint("rebalance"), "language-references")


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Add count columns computed over the full `text`, plus `base_failed`, `kept`, `char_distance` and `word_distance`.

    The counts are `n_words` (split on ASCII whitespace), `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines
    that duplicate an earlier line) and `n_repeat_words` (words in 8-grams that occur more than once, compared by
    64-bit hash). `references` are built from `docs` by default; pass them in to use a trusted corpus instead.

    A null or empty text has counts of 0 and fails. A distance is null if the minimum sizes in `rules` are not met, and
    the word distance is also null for a null `lang`. A null distance never rejects a document. Ids are ignored, and
    duplicate rows get identical results.
    """
    scored = _add_quality_columns(docs, rules, references)
    return restore_input_columns(
        scored, *COUNT_COLUMNS, "base_failed", "kept", "char_distance", "word_distance"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, with only the input columns."""
    return restore_input_columns(
        _add_quality_columns(docs, rules, references).filter("kept")
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two histograms. Neither may be all zeros."""

    def normalize(histogram: Column) -> Column:
        return let(
            histogram,
            lambda bins: let(
                _array_sum(bins), lambda total: transform(bins, lambda n: n / total)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(
        greatest(aggregate(terms, lit(0.0), lambda acc, term: acc + term) / 2, lit(0.0))
    )


def _add_quality_columns(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    references = build_language_references(docs) if references is None else references
    valid_references = references.filter(
        _array_sum(col("word_counts")) >= rules.min_reference_words
    )
    valid_references = valid_references.withColumn(
        "pattern", _build_word_pattern(col("common_words"))
    )
    df = prefix_input_columns(docs).join(
        valid_references, col("row_lang").eqNullSafe(col("lang")), "left"
    )

    text = coalesce("row_text", lit(""))
    words = col("words")
    n_words = col("n_words")
    word_chars = col("word_chars")
    df = with_columns_once(
        df, words=_words(text), non_letters=_extract_non_letters(text)
    )
    df = with_columns_once(
        df,
        n_words=size(words).cast("long"),
        word_chars=length(concat_ws("", words)).cast("long"),
        n_symbols=regexp_count("non_letters", lit(f"[{SYMBOLS}]")).cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        n_repeat_words=_count_repeated_words(words),
    )
    char_distance = jensen_shannon_distance(
        _count_character_classes(col("non_letters"), word_chars), col("class_counts")
    )
    doc_word_counts = _count_common_words(words, col("common_words"), col("pattern"))
    word_distance = jensen_shannon_distance(doc_word_counts, col("word_counts"))
    has_reference = col("class_counts").isNotNull()
    df = with_columns_once(
        df,
        char_distance=when(
            has_reference & (word_chars >= max(rules.min_judged_chars, 1)),
            char_distance,
        ),
        word_distance=when(
            col("lang").isNotNull() & (n_words >= max(rules.min_judged_words, 1)),
            word_distance,
        ),
    )
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_char_outlier = _exceeds_distance_limit(
        col("char_distance"), rules.max_char_distance, size("class_counts"), n_words
    )
    is_word_outlier = _exceeds_distance_limit(
        col("word_distance"), rules.max_word_distance, size("word_counts"), n_words
    )
    return df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        }
    )


def _exceeds_distance_limit(
    distance: Column, limit: float, n_bins: Column, n_words: Column
) -> Column:
    """Check whether the distance exceeds the limit after allowing for sampling noise.

    A random sample of size n has a divergence of about (n_bins - 1) / (8 n ln 2) bits; the tolerance is twice that.
    Characters within a word are not independent, so the word count is the sample size for both histograms.
    """
    tolerance = try_divide(2 * (n_bins - 1), 8 * math.log(2) * n_words)
    return coalesce(distance * distance > limit**2 + tolerance, lit(False))


def _words(text: Column) -> Column:
    """Split text into words. Splitting on one literal character avoids regex matching, so it is much faster."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<long>"),
        lambda bins: array_append(bins, total - _array_sum(bins)),
    )


def _extract_non_letters(text: Column) -> Column:
    """Remove whitespace and the first character class (most of any text), leaving less to scan for the other classes."""
    return regexp_replace(text, f"[{WHITE_SPACE}{CHARACTER_CLASSES[0]}]+", "")


def _count_character_classes(non_letters: Column, word_chars: Column) -> Column:
    """Count non-whitespace characters by character class."""

    def count_by_class(chars: Column) -> Column:
        other_counts = [
            regexp_count(chars, lit(f"[{char_class}]"))
            for char_class in CHARACTER_CLASSES[1:]
        ]
        return array(word_chars - length(chars), *other_counts)

    return _append_remainder_bin(let(non_letters, count_by_class), word_chars)


def _build_word_pattern(common_words: Column) -> Column:
    """Build a regex that matches any of the words when delimited by spaces. The match includes the leading space."""
    escaped = transform(
        common_words, lambda word: regexp_replace(word, r"\p{Punct}", r"\\$0")
    )
    return concat(lit(" (?:"), array_join(escaped, "|"), lit(")(?= )"))


def _count_common_words(words: Column, common_words: Column, pattern: Column) -> Column:
    """Count the occurrences of each common word, with a final bin for all other words.

    Matches are joined into one string, each with its own surrounding spaces, because searching bytes is faster than
    searching array elements.
    """

    def count_occurrences(matches: Column, word: Column) -> Column:
        without_word = replace(matches, concat(lit(" "), word, lit(" ")))
        return (octet_length(matches) - octet_length(without_word)) / (
            octet_length(word) + 2
        )

    padded_text = concat_ws(" ", lit(""), words, lit(""))
    joined_matches = concat_ws(
        " ", regexp_extract_all(padded_text, pattern, 0), lit("")
    )
    return _append_remainder_bin(
        let(
            joined_matches,
            lambda matches: transform(
                common_words, lambda word: count_occurrences(matches, word)
            ),
        ),
        size(words),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_repeated_words(words: Column) -> Column:
    def count_words_in_duplicates(window_hashes: Column) -> Column:
        by_hash = sort_array(
            transform(
                window_hashes, lambda x, i: struct(x.alias("hash"), i.alias("start"))
            )
        )
        starts = sort_array(let(by_hash, _duplicate_window_starts))
        return when(
            size(array_distinct(window_hashes)) < size(window_hashes),
            let(starts, _count_covered_words),
        )

    # Build the window hashes by doubling: hash 2-grams, combine those into 4-grams, then into 8-grams.
    window_hashes = words
    for offset in (1, 2, REPEAT_WINDOW - 4):
        window_hashes = _combine_at_offset(window_hashes, offset)
    return coalesce(
        when(
            size(words) > REPEAT_WINDOW, let(window_hashes, count_words_in_duplicates)
        ),
        lit(0),
    )


def _combine_at_offset(values: Column, offset: int) -> Column:
    def hash_pairs(arr: Column) -> Column:
        n_pairs = size(arr) - offset
        return zip_with(
            F.slice(arr, 1, n_pairs),
            F.slice(arr, offset + 1, n_pairs),
            lambda a, b: xxhash64(a, b),
        )

    return let(values, hash_pairs)


def _duplicate_window_starts(by_hash: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (get(by_hash, i - 1)["hash"] == window["hash"]) | (
            get(by_hash, i + 1)["hash"] == window["hash"]
        )

    return F.filter(by_hash, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows. Each window is cut off at the next start so that overlaps count once."""
    return _array_sum(
        transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
    )
