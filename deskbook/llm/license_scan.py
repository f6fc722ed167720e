"""Licence notice detection using a positional index of each template's rarest words.

A template matches where enough of its words, and all of its key phrases, appear at the expected offsets. If up to m
words may differ, at least two of any m + 2 words must match, so only the m + 2 words with the highest inverse document
frequency (IDF) in the corpus are indexed. Each occurrence of an indexed word votes for a template and a start position,
and only positions with at least two votes are verified. IDF affects performance only, never the result.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskbook.llm.batches import add_batch_columns, map_batches, split_words
from deskbook.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_OOV_ID = -1
_RESULT_SCHEMA = (
    "n_words long, notices array<struct<word: long, label: string, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Add `n_words` and `notices`, an array of all template matches in the full `text`.

    Each notice has its zero-based start index as `word`, the template's `label`, and the fraction of template words that
    match as `score`. At least `min_percent` percent must match. Notices are sorted by those fields and may overlap.
    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    Null or empty text has no words and no notices. Only `text` is read, so duplicate rows get identical results.
    """
    vocabulary = pa.array(
        sorted({word for template in templates for word in _words(template.text)}),
        pa.string(),
    )
    idf = compute_idf(docs, vocabulary)
    index = [
        _IndexedTemplate.of(template, vocabulary, idf, min_percent)
        for template in templates
    ]
    return add_batch_columns(
        docs, ["text"], partial(_scan_batch, vocabulary, index), _RESULT_SCHEMA
    )


def compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    counts_df = map_batches(
        docs.select("text"),
        partial(_count_document_frequencies, vocabulary),
        "code int, documents long",
    )
    totals = dict(counts_df.groupBy("code").sum("documents").collect())
    doc_freqs = np.array([totals.get(word_id, 0) for word_id in range(len(vocabulary))])
    return np.log((1 + totals.get(len(vocabulary), 0)) / (1 + doc_freqs))


@dataclass(frozen=True)
class _IndexedTemplate:
    label: str
    codes: np.ndarray
    is_key: np.ndarray
    min_in_place: int
    posted: np.ndarray

    @classmethod
    def of(
        cls,
        template: LicenseTemplate,
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_percent: int,
    ) -> "_IndexedTemplate":
        segments = [_words(segment) for segment in re.split("[{}]", template.text)]
        is_key = np.array(
            [i % 2 == 1 for i, segment in enumerate(segments) for _ in segment]
        )
        if not len(is_key):
            raise ValueError(f"a template of {template.label} has no words")
        word_ids = pc.index_in(pa.array(_words(template.text)), vocabulary).to_numpy()
        min_matches = max(
            math.ceil(len(word_ids) * min_percent / 100), int(is_key.sum()), 1
        )
        rarest_first = np.argsort(-idf[word_ids], kind="stable")
        return cls(
            template.label,
            word_ids,
            is_key,
            min_matches,
            rarest_first[: len(word_ids) - min_matches + 2],
        )

    def candidates(self, postings: dict[int, np.ndarray]) -> np.ndarray:
        """Return the start positions that get enough votes from the indexed words."""
        votes = np.concatenate(
            [postings[self.codes[offset]] - offset for offset in self.posted]
        )
        starts, counts = np.unique(votes, return_counts=True)
        return starts[
            counts >= len(self.posted) - (len(self.codes) - self.min_in_place)
        ]

    def verify(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions where the template matches, and their scores."""
        match_counts = np.zeros(len(starts), int)
        has_key_phrases = np.ones(len(starts), bool)
        for offset, (word_id, is_key) in enumerate(zip(self.codes, self.is_key)):
            is_equal = word_ids[starts + offset] == word_id
            match_counts += is_equal
            has_key_phrases &= is_equal | ~is_key
        is_match = has_key_phrases & (match_counts >= self.min_in_place)
        return starts[is_match], match_counts[is_match] / len(self.codes)


def _words(text: str) -> list[str]:
    return [
        word.decode() for word in text.encode().translate(_NORMALIZATION_TABLE).split()
    ]


def _encode_words(
    vocabulary: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words of all texts as a flat array of vocabulary ids, and the offsets of the texts within it."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.fill_null("").cast(pa.binary()).to_pylist()
    ]
    words = split_words(pa.array(normalized, pa.binary()).view(pa.string()))
    return (
        pc.index_in(words.values, vocabulary).fill_null(_OOV_ID).to_numpy(),
        words.offsets,
    )


def _count_document_frequencies(vocabulary: pa.Array, rows: pa.RecordBatch) -> list:
    """Count the rows containing each word. The total row count is returned under the sentinel id `len(vocabulary)`."""
    word_ids, offsets = _encode_words(vocabulary, rows["text"])
    row_indices = np.repeat(np.arange(len(rows)), np.diff(offsets))
    ids_deduped_per_row = np.unique(
        (row_indices * len(vocabulary) + word_ids)[word_ids != _OOV_ID]
    ) % len(vocabulary)
    unique_ids, doc_freqs = np.unique(ids_deduped_per_row, return_counts=True)
    return [np.append(unique_ids, len(vocabulary)), np.append(doc_freqs, len(rows))]


def _scan_batch(
    vocabulary: pa.Array, index: list[_IndexedTemplate], texts: pa.Array
) -> list:
    word_ids, offsets = _encode_words(vocabulary, texts)
    # Pad by the longest template so a match cannot span two texts but can be truncated at either end of one.
    padding = max(len(template.codes) for template in index)
    word_ids = np.insert(word_ids, np.repeat(offsets, padding), _OOV_ID)
    text_starts = offsets[:-1] + padding * np.arange(1, len(offsets))
    text_ends = text_starts + np.diff(offsets)

    indexed_ids = np.unique(
        np.concatenate([template.codes[template.posted] for template in index])
    )
    hits = np.flatnonzero(np.isin(word_ids, indexed_ids))
    hits = hits[np.argsort(word_ids[hits], kind="stable")]
    postings = dict(
        zip(
            indexed_ids,
            np.split(hits, np.searchsorted(word_ids[hits], indexed_ids[1:])),
        )
    )

    notices = [[] for _ in text_starts]
    for template in index:
        starts, scores = template.verify(word_ids, template.candidates(postings))
        text_indices = np.searchsorted(text_ends, starts, side="right")
        for i, position, score in zip(
            text_indices,
            np.maximum(starts - text_starts[text_indices], 0).tolist(),
            scores.tolist(),
        ):
            notices[i].append((position, template.label, score))
    return [np.diff(offsets), [sorted(text_notices) for text_notices in notices]]
