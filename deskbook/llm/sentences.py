"""Sentence splitting and sentence spans, used to detect duplicate passages.

A passage that starts or ends inside long sentences may not contain a complete span, so long sentences are split into
segments: in every window of `max_sentence_words` words, the word with the minimum hash ends a segment. This is the
winnowing algorithm of Schleimer, Wilkerson and Aiken (2003). Boundaries depend only on nearby words, so a passage is
split the same way wherever it appears.
"""

import re
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from deskbook.llm.batches import lengths_to_offsets

# Matches a newline, a full-width terminator, or an ASCII terminator followed by optional closing quotes or brackets
# and then whitespace. The match includes any trailing whitespace.
_SENTENCE_END_PATTERN = re.compile(r"""([.!?\n。！？](?:(?<![.!?])|["'”’)\]]*\s)\s*)""")
_WORD_WITH_SPACE_PATTERN = re.compile(r"\S+\s*")


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings. A span starts at every sentence and covers `sentences` sentences.

    A span is extended until it has `min_words` words, because sequences of very short sentences repeat by chance. It
    ends early once it has `enough_words` words. Sentences longer than `max_sentence_words` are split into segments that
    each count as a sentence. This guarantees that all copies of a passage of `enough_words + 2 * max_sentence_words`
    words (51 by default) share a span, regardless of the surrounding text.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    max_sentence_words: int = 13

    def __post_init__(self):
        if min(self.sentences, self.enough_words, self.max_sentence_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def runs(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return span start and end word offsets, given sentence boundaries. An extra span covers any short tail."""
        starts = bounds[:-1]
        default_end_idx = np.maximum(
            np.arange(len(starts)) + self.sentences,
            bounds.searchsorted(starts + self.min_words),
        )
        end_idx = np.minimum(
            default_end_idx, bounds.searchsorted(starts + self.enough_words)
        )
        starts = starts[end_idx < len(bounds)]
        ends = bounds[end_idx[end_idx < len(bounds)]]
        if len(ends) and ends[-1] < bounds[-1]:
            return np.append(starts, starts[-1]), np.append(ends, bounds[-1])
        return starts, ends


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that concatenating them restores the text."""
    parts = _SENTENCE_END_PATTERN.split(text)
    sentences = list(map(str.__add__, parts[::2], parts[1::2]))
    return [*sentences, parts[-1]] if parts[-1] else sentences


class TextSpans:
    """The spans of a single text, indexed from 0 in order of start position."""

    def __init__(self, text: str, config: SpanConfig):
        self._text = text
        self._sentences = split_sentences(text)
        sentence_words = list(map(str.split, self._sentences))
        self._sentence_edges = lengths_to_offsets(
            list(filter(None, map(len, sentence_words)))
        )
        self._evened = " ".join(chain.from_iterable(sentence_words)).encode()
        self._words = self._evened.split()

        self._first_words, self._end_words = config.runs(
            self._edges_of_parts(config.max_sentence_words)
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash and byte length of each span, after whitespace normalization."""
        offsets = lengths_to_offsets(
            np.fromiter(map(len, self._words), np.int64, len(self._words)) + 1
        )
        starts = offsets[self._first_words]
        ends = offsets[self._end_words] - 1
        hashes = [
            xxh3_64_intdigest(self._evened[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.array(hashes, np.uint64).view(np.int64), ends - starts

    def without(
        self, span_indices: list[int]
    ) -> tuple[str, int, list[tuple[int, int]]]:
        """Return the text with these spans removed, the affected sentence count, and the removed code point ranges."""
        coverage_deltas = np.zeros(len(self._words) + 1, np.int64)
        np.add.at(coverage_deltas, self._first_words[span_indices], 1)
        np.add.at(coverage_deltas, self._end_words[span_indices], -1)
        is_covered = coverage_deltas.cumsum()[:-1] > 0
        bounds = self._word_offsets()[
            np.diff(is_covered, prepend=False, append=False)
        ].tolist()
        remaining_text = "".join(
            self._text[start:end]
            for start, end in zip([0, *bounds[1::2]], [*bounds[::2], None])
        )
        n_sentences = np.logical_or.reduceat(
            is_covered, self._sentence_edges[:-1]
        ).sum()
        return remaining_text, int(n_sentences), list(zip(bounds[::2], bounds[1::2]))

    def _edges_of_parts(self, max_words: int) -> np.ndarray:
        """Return the word offset of each sentence or segment, followed by the total word count."""
        hashes = np.fromiter(
            chain([0], map(crc32, self._words)), np.int64, len(self._words) + 1
        )
        hashes[self._sentence_edges] = -1
        if len(hashes) > max_words:
            min_positions = sliding_window_view(hashes, max_words).argmin(axis=1)
            hashes[min_positions + np.arange(len(min_positions))] = -1
        return np.flatnonzero(hashes < 0)

    def _word_offsets(self) -> np.ndarray:
        """Return word offsets in code points. Words include trailing whitespace; the first also includes leading."""
        lengths = list(
            map(
                len,
                chain.from_iterable(
                    map(_WORD_WITH_SPACE_PATTERN.findall, self._sentences)
                ),
            )
        )
        lengths[0] += len(self._text) - sum(lengths)
        return lengths_to_offsets(lengths)
