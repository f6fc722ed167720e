import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from deskbook.llm import repeated_spans
from deskbook.llm.repeated_spans import remove_repeated_spans
from deskbook.llm.sentences import SpanConfig, TextSpans, split_sentences
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_prose,
    with_edge_case_rows,
    random_words,
)


def test_splits_sentences_losslessly_on_punctuation_and_newlines():
    sentences = [
        "It rose 3.5%.  ",
        'She said "why?" ',
        "a line\n\n",
        "確認。",
        "Wait... ",
        "the rest",
    ]
    assert split_sentences("".join(sentences)) == sentences


def test_three_sentence_span_deduplication_matches_sequential_scan(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    corpus = [
        rng.choices([f"Sentence {n}. " for n in range(6)], k=rng.randrange(12))
        for _ in range(80)
    ]
    seen, expected = set(), []
    for sentences in corpus:
        removed_indices = set()
        for start in range(len(sentences) - 2):
            if (span := tuple(sentences[start : start + 3])) in seen:
                removed_indices |= {start, start + 1, start + 2}
            seen.add(span)
        expected.append(
            (
                "".join(
                    sentence
                    for i, sentence in enumerate(sentences)
                    if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    docs = make_documents_df(
        spark, rng.sample(list(enumerate(map("".join, corpus))), len(corpus))
    )
    actual = sorted(
        remove_repeated_spans(
            docs, SpanConfig(3, min_words=1, enough_words=99)
        ).collect()
    )
    assert [(row.text, row.n_removed_sentences) for row in actual] == expected


def test_removes_duplicate_passages_at_any_position_and_preserves_other_text(spark):
    rng = random.Random(1)
    passage = random_prose(rng, 6)
    long_sentence = " ".join(random_words(rng, 60))
    repeated_block = random_prose(rng, 3) + " "
    prefix = random_prose(rng, 5000) + "\n"
    suffix = random_prose(rng, 2)
    texts = [
        f"{passage}\n{long_sentence}\nYes. No. So.",
        random_prose(rng, 4),
        f"{prefix}{passage.replace(' ', '  ')} {suffix}",
        f"Quoted in mid-sentence {passage[:-1]} and on it goes.",
        f"Yes. No. So.\n{long_sentence}",
        repeated_block * 3,
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    extra_columns = ("place", "cuts", "row", "variant")
    actual = remove_repeated_spans(
        make_documents_df(spark, rows, *extra_columns, "removed")
    ).collect()
    assert_extra_columns_preserved(actual, *extra_columns)
    first, *_, last = split_sentences(texts[3])
    deduplicated_texts = {
        2: prefix + suffix,
        3: first + last,
        4: "Yes. No. So.\n",
        5: repeated_block,
        None: "",
    }
    assert len(actual) == len(rows) and {
        (row.doc_id, row.text) for row in actual
    } == set((dict(rows) | deduplicated_texts).items())
    end = len(texts[2]) - len(suffix)
    assert [row[-3:] for row in actual if row.doc_id == 2] == [
        (6, end - len(prefix), [(len(prefix), end)])
    ]


def random_punctuated_words(
    rng: random.Random, count: int, period_prob: float
) -> list[str]:
    return [
        word + "." * (rng.random() < period_prob) for word in random_words(rng, count)
    ]


def test_detects_every_51_word_duplicate_and_preserves_surrounding_text(spark):
    rng = random.Random(2)
    rows = []
    duplicate_ranges = {}
    for pair_id in range(300):
        period_prob = rng.choice([0, 0.02, 0.1, 0.5])
        passage = " ".join(random_punctuated_words(rng, 51, period_prob))
        for doc_id in (pair_id, 1000 + pair_id):
            prefix, suffix = (
                " ".join(
                    random_punctuated_words(rng, rng.randrange(1, 40), period_prob)
                )
                for _ in range(2)
            )
            rows.append((doc_id, f"{prefix} a{doc_id} {passage} z{doc_id} {suffix}"))
        duplicate_ranges[doc_id] = rows[-1][1].index(passage), rows[-1][1].index(
            f"z{doc_id}"
        )
    texts = dict(rows)
    for row in remove_repeated_spans(
        make_documents_df(spark, rows).repartition(5)
    ).collect():
        if row.doc_id in duplicate_ranges:
            start, end = duplicate_ranges[row.doc_id]
            assert row.removed and all(
                start <= span.start < span.end <= end for span in row.removed
            )
        else:
            assert row.text == texts[row.doc_id]


@given(st.text("ab.。\n \xa0\x1c", max_size=80), st.data())
def test_remaining_text_is_complement_of_removed_ranges(text, data):
    spans = TextSpans(
        text, SpanConfig(2, min_words=2, enough_words=3, max_sentence_words=2)
    )
    if n_spans := len(spans.fingerprints()[0]):
        remaining_text, _, removed_ranges = spans.without(
            data.draw(st.lists(st.integers(0, n_spans - 1), min_size=1))
        )
        assert remaining_text == "".join(
            char
            for i, char in enumerate(text)
            if not any(start <= i < end for start, end in removed_ranges)
        )


def test_exact_duplicate_text_is_fully_removed_regardless_of_ending(spark):
    rng = random.Random(3)
    texts = [
        "\n " + " ".join(random_punctuated_words(rng, rng.randrange(25, 90), 0.15))
        for _ in range(200)
    ]
    actual = sorted(
        remove_repeated_spans(
            make_documents_df(spark, enumerate(texts * 2)).repartition(3)
        ).collect()
    )
    assert [row.text for row in actual] == texts + [""] * len(texts)


def test_deduplicates_null_id_documents_and_treats_identical_rows_consistently(spark):
    passage = random_prose(random.Random(4), 6)
    rows = [(None, f"Opening {n}. {passage}") for n in range(30)] * 2
    actual = remove_repeated_spans(
        make_documents_df(spark, rows).repartition(7)
    ).collect()
    intact_texts = [row.text for row in actual if passage in row.text]
    assert (
        len(actual) == 60
        and len(intact_texts) == 2
        and intact_texts[0] == intact_texts[1]
    )


def test_hot_span_is_deduplicated_within_each_batch(monkeypatch):
    monkeypatch.setattr(repeated_spans, "SPANS_AT_ONCE", 100)
    text = random_prose(random.Random(5), 3)
    input_batch = pa.record_batch(
        {"place": range(250, 0, -1), "variant": [0] * 250, "row_text": [text] * 250}
    )
    span_batches = repeated_spans._extract_spans(SpanConfig(), iter([input_batch]))
    assert [
        positions[~is_repeat].tolist()
        for _, _, positions, _, _, is_repeat in span_batches
    ] == [[151], [51], [1]]
