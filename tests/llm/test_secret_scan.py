"""All credentials in this module are fake test data and grant no access."""

import hashlib
import operator
import random
import re

import pytest
from hypothesis import given, settings, strategies
from deskbook.llm.trigrams import build_index, search_index, trigram_query

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 12
FRAGMENTS = [
    *" \n📈é=",
    *[
        "PassWord = ",
        "api_KEY':'",
        "apikey=",
        "toKen=",
        "secret:",
        "token=short ",
        "passwd",
        "madeup/value",
    ],
    *[
        HEX,
        HEX[:-1],
        ACCESS,
        ACCESS[:-1],
        ACCESS.lower(),
        "ghp_" + "x" * 36,
        "xoxb-0000000000",
        "AIza" + "x" * 35,
    ],
    *[
        "sk_live_" + "x" * 16,
        "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "db://user:madeup@host",
    ],
    "-----BEGIN PRIVATE KEY-----\nxxxx\n-----END PRIVATE KEY-----",
]


def matches_trigram_query(pattern: str, text: str) -> bool:
    query = trigram_query(pattern)
    return not query or query.evaluate(
        {t: t in text.lower() for t in query.trigrams()}, operator.and_, operator.or_
    )


@pytest.mark.parametrize(
    "pattern",
    [
        r"ab(cd|e)?f+gh",
        r"x(yz){2,}w|[kl]m\dnop",
        r"(?i)a[bc]{3}(de)*f",
        r"(ab|)c.d{5}e",
    ],
)
@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(data=strategies.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    matching_texts = strategies.from_regex(
        re.compile(pattern, re.ASCII), alphabet=set(map(chr, range(128)))
    )
    assert matches_trigram_query(pattern, data.draw(matching_texts))


def test_trigram_query_filters_texts_only_when_trigrams_are_required():
    assert trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert [
        matches_trigram_query("api_?key|token", text)
        for text in ("APIkey", "api key", "toke")
    ] == [True, False, False]
    assert not any(
        map(
            trigram_query,
            ["[0-9a-f]{32,}", "abc|d", "(abc)?", "[^a]bc", r"\p{L}abc", "[a[b]]cd"],
        )
    )


def test_index_search_returns_only_documents_matching_query(spark):
    rows = [(0, "AKIA"), (1, "aki"), (2, "kia aki"), (70, "Akia"), (200, "kia")]
    query = trigram_query("AKIA")
    index = build_index(
        spark.createDataFrame(rows, "number long, text string"), query.trigrams()
    )
    assert dict(search_index(index, {"access": query}).collect()) == {
        0: 0b101,
        1: 1 << 6,
    }
