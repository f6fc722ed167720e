"""Extract the trigrams required by a regular expression, and find candidate texts with an inverted index.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Only lowercased ASCII trigrams are indexed, so
one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import groupby
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftright,
    when,
)

# A subpattern is expanded if it matches at most this many strings. Exceeding this only makes the query less selective.
_MAX_EXACT_STRINGS = 16
_MAX_CLASS_SIZE = 6
# A posting is a bitmap of 2 ** 6 consecutive document numbers.
_BLOCK_BITS = 6


class TrigramQuery(NamedTuple):
    """A boolean query: the AND of `terms` if `needs_all`, otherwise the OR. A term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def evaluate(self, postings: Mapping, intersect: Callable, union: Callable):
        """Evaluate the query by intersecting and unioning the postings of its trigrams."""
        operands = [
            (
                postings[t]
                if isinstance(t, str)
                else t.evaluate(postings, intersect, union)
            )
            for t in self.terms
        ]
        return reduce(intersect if self.needs_all else union, operands)


def trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query satisfied by every text that matches the pattern. Return None if no trigram is required.

    Also return None if the pattern uses syntax that Java and Python interpret differently, since not filtering is
    always safe.
    """
    if re.search(r"\\[v0]|&&|\[(?:\\.|[^\]\\])*\[|\(\?\w*x", pattern):
        return None
    try:
        return _analyze_sequence(syntax.parse(pattern))[1]
    except re.error:
        return None


def build_index(texts_df: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build an inverted index (`trigram`, `block`, `bitmap`) of the given trigrams from `number` and `text` columns.

    Posting lists are split into blocks of documents, so even a trigram found in every document is not a hot key.
    """
    matches = array_distinct(
        regexp_extract_all(
            "text", lit(f"(?=({_build_trie_pattern(sorted(trigrams))}))"), 1
        )
    )
    postings_df = texts_df.select("number", explode(matches).alias("trigram"))
    grouped = postings_df.groupBy(
        lower("trigram").alias("trigram"), block_id(col("number")).alias("block")
    )
    return grouped.agg(bit_or(_bit_mask(col("number"))).alias("bitmap"))


def search_index(index_df: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each `block` that matches any query, with one bitmap column of matching documents per query name."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    bitmaps = [
        bit_or(when(col("trigram") == trigram, col("bitmap")).otherwise(0))
        for trigram in trigrams
    ]
    postings = dict(zip(trigrams, bitmaps))
    hits = [
        query.evaluate(postings, _bitmap_and, _bitmap_or).alias(name)
        for name, query in queries.items()
    ]
    return (
        index_df.groupBy("block")
        .agg(*hits)
        .filter(reduce(_bitmap_or, map(col, queries)) != 0)
    )


def block_id(doc_number: Column) -> Column:
    return shiftright(doc_number, _BLOCK_BITS)


def is_in_bitmap(doc_number: Column, bitmap: Column) -> Column:
    """Return whether the document's bit is set in its block's bitmap, or null if the bitmap is null."""
    return bitmap.bitwiseAND(_bit_mask(doc_number)) != 0


def _bitmap_and(bitmap: Column, other: Column) -> Column:
    return bitmap.bitwiseAND(other)


def _bitmap_or(bitmap: Column, other: Column) -> Column:
    return bitmap.bitwiseOR(other)


def _bit_mask(doc_number: Column) -> Column:
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        pmod(doc_number, lit(1 << _BLOCK_BITS)).cast("int"),
    )


def _build_trie_pattern(strings: list[str]) -> str:
    """Build a case-insensitive trie regex from sorted, equal-length strings, so each character is tested only once."""
    if not strings[0]:
        return ""
    branches = []
    for first_char, group in groupby(strings, key=lambda string: string[0]):
        char_class = "".join(
            f"\\x{ord(char):02x}" for char in sorted({first_char, first_char.upper()})
        )
        branches.append(
            f"[{char_class}]{_build_trie_pattern([string[1:] for string in group])}"
        )
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _and_query(terms: Iterable) -> TrigramQuery | None:
    required = frozenset(term for term in terms if term is not None)
    return TrigramQuery(True, required) if required else None


def _or_query(terms: Iterable) -> TrigramQuery | None:
    alternatives = frozenset(terms)
    return None if None in alternatives else TrigramQuery(False, alternatives)


def _query_for_strings(strings: set[str]) -> TrigramQuery | None:
    return _or_query(
        _and_query(string[start : start + 3] for start in range(len(string) - 2))
        for string in strings
    )


def _analyze_sequence(
    nodes: Iterable[tuple],
) -> tuple[set[str] | None, TrigramQuery | None]:
    """Return the exact set of strings a node sequence can match (None if too many) and the query it implies."""
    exact_strings, required, is_exact = {""}, [], True
    for node in nodes:
        strings, query = _analyze_node(*node)
        if (
            strings is not None
            and len(exact_strings) * len(strings) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in strings
            }
        else:
            required += [_query_for_strings(exact_strings), query]
            exact_strings, is_exact = strings or {""}, False
    return exact_strings if is_exact else None, _and_query(
        [*required, _query_for_strings(exact_strings)]
    )


def _analyze_node(opcode, argument) -> tuple[set[str] | None, TrigramQuery | None]:
    match opcode:
        case syntax.LITERAL if argument < 128:
            return {chr(argument).lower()}, None
        case syntax.IN if len(argument) <= _MAX_CLASS_SIZE:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([_analyze_sequence(body), ({""}, None)])
            strings, query = _analyze_sequence(list(body) * min(min_count, 3))
            return strings if min_count == max_count <= 3 else None, query
    return None, None


def _analyze_alternation(
    alternatives: list[tuple],
) -> tuple[set[str] | None, TrigramQuery | None]:
    string_sets, queries = zip(*alternatives)
    return None if None in string_sets else set().union(*string_sets), _or_query(
        queries
    )
