import math
import random
import re
from collections import Counter

import pytest
import regex

from deskbook.llm import jobs
from deskbook.llm.quality import (
    CHARACTER_CLASSES,
    drop_low_quality,
    evaluate_quality,
    build_language_references,
)
from deskbook.llm.rows import WORD_PATTERN
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    write_corpus,
    random_prose,
    with_edge_case_rows,
    random_words,
)


def brute_force_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def distance(counts: list[int], other_counts: list[int]) -> float:
    def entropy(probs) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p_dist, q_dist = (
        [n / sum(histogram) for n in histogram] for histogram in (counts, other_counts)
    )
    return math.sqrt(
        entropy((p + q) / 2 for p, q in zip(p_dist, q_dist))
        - (entropy(p_dist) + entropy(q_dist)) / 2
    )


def compute_histograms(
    text: str, common_words: list[str]
) -> tuple[list[int], list[int]]:
    words = re.findall(WORD_PATTERN, text)
    class_counts = [
        len(regex.findall(f"[{char_class}]", text)) for char_class in CHARACTER_CLASSES
    ]
    word_counts = [words.count(word) for word in common_words]
    return [*class_counts, len("".join(words)) - sum(class_counts)], [
        *word_counts,
        len(words) - sum(word_counts),
    ]


def make_clean_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (n, random_prose(rng, rng.randrange(2, 40), lang), lang)
        for n, lang in enumerate(["north", "east"] * 50)
    ]


def test_counts_match_brute_force_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a b c d ",
        "a b c d e f g h\n",
        "\n",
        " \n",
        "é#|\n",
        "é#|\r\n",
        "x ",
        "📈<",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    texts += [
        "w " * 8,
        "w " * 9,
        "w " * 100_000,
        random_prose(rng, 2),
        random_prose(rng, 2).rpartition(" ")[0],
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    report = jobs.quality_rules(spark, write_corpus(tmp_path, rows))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(report))
    actual = report.collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (n, *brute_force_counts(text or "")) for n, text in rows
    )
    assert all(row.kept is False for row in actual if row.base_failed)


def test_distances_match_brute_force_and_reject_only_corrupted_texts(spark):
    rng = random.Random(1)
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_texts = [
        random_prose(rng, 20).replace(" ", "### "),
        random_prose(rng, 20).upper(),
        " ".join(str(rng.randrange(10**6)) for _ in range(200)),
        " ".join(word for word in random_words(rng, 900) if len(word) > 3),
    ]
    unscored_rows = [
        (200, random_prose(rng, 6).upper(), "rare language"),
        (201, random_prose(rng, 9), None),
    ]
    rows = [
        *make_clean_rows(),
        *[(n, text, "north") for n, text in enumerate(corrupted_texts, 100)],
        *unscored_rows,
    ]
    actual = sorted(
        evaluate_quality(
            make_documents_df(spark, rows, "words", "row", "class_counts", "Kept")
        ).collect()
    )
    assert_extra_columns_preserved(actual, "words", "row", "class_counts")
    assert [row.doc_id for row in actual if not row.kept] == [100, 101, 102, 103]
    assert not any(row.base_failed for row in actual)
    assert [row[-2:] for row in actual[-2:]] == [(None, None)] * 2

    north_rows = [row for row in actual if row.lang == "north"]
    north_text = " ".join(row.text for row in north_rows)
    common_words = [
        word
        for _, word in sorted(
            (-n, word) for word, n in Counter(north_text.split()).items()
        )[:24]
    ]
    reference = compute_histograms(north_text, common_words)
    for row in north_rows:
        char_distance, word_distance = map(
            distance, compute_histograms(row.text, common_words), reference
        )
        assert row[-2:] == (
            pytest.approx(char_distance),
            pytest.approx(word_distance) if row.n_words >= 50 else None,
        )


def test_accepts_references_from_trusted_corpus(spark):
    rng = random.Random(2)
    docs = make_documents_df(
        spark,
        [
            (0, random_prose(rng, 300).upper(), "north"),
            (1, random_prose(rng, 9), "north"),
        ],
        "kept",
    )
    filtered_df = drop_low_quality(
        docs,
        references=build_language_references(
            make_documents_df(spark, make_clean_rows())
        ),
    )
    assert filtered_df.collect() == docs.where("doc_id = 1").collect()


def test_common_words_with_regex_metacharacters_match_literally(spark):
    rng = random.Random(3)
    vocabulary = [
        "a",
        "a.",
        "ab",
        "a|b",
        "(",
        "\\E",
        "\\",
        "$1",
        "[a]",
        "a+",
        "é",
        "a\x85",
    ]
    texts = [
        "".join(
            word + rng.choice(" \t\n\v\f\r") for word in rng.choices(vocabulary, k=400)
        )
        for _ in range(3)
    ]
    reference = compute_histograms(" ".join(texts), vocabulary)[1]
    for row in evaluate_quality(
        make_documents_df(spark, [(n, text, "north") for n, text in enumerate(texts)])
    ).collect():
        assert row.word_distance == pytest.approx(
            distance(compute_histograms(row.text, vocabulary)[1], reference)
        )
