"""Language identification using a bidirectional GRU over UTF-8 bytes.

Texts are split into consecutive fixed-size windows, so windows from many texts can be batched together and the
network's memory use does not depend on text length. The network classifies every byte of every window, and a
document's probabilities are the mean over all its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from deskbook.llm.batches import add_batch_columns, lengths_to_offsets
from deskbook.llm.gru import PAD_ID, ByteGru
from deskbook.llm.rows import hash_fraction
from deskbook.storage.scratch import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128

_INFERENCE_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 48
_EXCERPT_CHARS = 512
_LEARNING_RATE = 0.04
_SPLICED_FRACTION = 0.25


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its sorted language labels. The model size is independent of the corpus size."""

    languages: tuple[str, ...]
    network: ByteGru


def train_identifier(
    labelled_df: DataFrame,
    max_documents: int = 8000,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on the `text` and `lang` of at most `max_documents` rows, sampled evenly across languages.

    Rows and excerpts are selected by hashing the text, so the result is independent of partitioning. Rows with a null
    language or no letters are ignored. If no rows remain, the identifier has no languages and always predicts `und`.
    """
    excerpts = _sample_excerpts(labelled_df, max_documents, seed)
    languages = tuple(sorted(excerpts))
    rng = np.random.default_rng(seed)
    network = ByteGru.initial(max(len(languages), 1), hidden_size, rng)
    if len(languages) > 1:
        batches = _generate_training_batches(
            [excerpts[language] for language in languages], rng
        )
        network.fit(
            batches, np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist()
        )
    return LanguageIdentifier(languages, network)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, the language with the highest mean per-byte probability, and that probability as `score`.

    Only `text` is read, so duplicate rows get identical results. Text that is null, empty or has no letters gets `und`
    with score 0. Ties resolve to the first language in sort order.
    """
    return add_batch_columns(
        docs,
        ["text"],
        partial(_predict_languages, identifier),
        "lang_pred string, score double",
    )


def label_language_spans(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_runs`, the byte ranges [`start`, `end`) with the same predicted language. Null or empty text has no runs."""
    schema = "lang_runs array<struct<start: long, end: long, lang: string>>"
    return add_batch_columns(
        docs, ["text"], partial(_predict_language_spans, identifier), schema
    )


def _predict_languages(identifier: LanguageIdentifier, texts: pa.Array) -> list:
    windows, text_indices, lengths = _split_into_windows(texts)
    prob_sums = np.zeros((len(texts), len(identifier.network.bias)))
    for batch in _batch_slices(windows):
        np.add.at(
            prob_sums,
            text_indices[batch],
            identifier.network.probabilities(windows[batch]).sum(axis=0).T,
        )
    has_letter = (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    can_predict = has_letter & bool(identifier.languages)
    predictions = np.array([*identifier.languages, UNDETERMINED], object)[
        np.where(can_predict, prob_sums.argmax(axis=1), -1)
    ]
    return [
        predictions,
        np.where(
            can_predict,
            np.minimum(prob_sums.max(axis=1) / np.maximum(lengths, 1), 1.0),
            0.0,
        ),
    ]


def _predict_language_spans(identifier: LanguageIdentifier, texts: pa.Array) -> list:
    windows, _, lengths = _split_into_windows(texts)
    labels = np.empty(windows.shape, np.int32)
    languages = identifier.languages or (UNDETERMINED,)
    for batch in _batch_slices(windows):
        labels[batch] = (
            identifier.network.probabilities(windows[batch]).argmax(axis=1).T
        )
    spans = []
    for text_labels in np.split(
        labels[windows != PAD_ID], lengths_to_offsets(lengths)[1:-1]
    ):
        boundaries = [
            *np.flatnonzero(np.diff(text_labels, prepend=-1)).tolist(),
            len(text_labels),
        ]
        spans.append(
            [
                (start, end, languages[text_labels[start]])
                for start, end in zip(boundaries, boundaries[1:])
            ]
        )
    return [spans]


def _batch_slices(windows: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _INFERENCE_BATCH_SIZE)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE)
    ]


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded windows of all texts, the text index of each window, and each text's length in bytes."""
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    lengths = np.array([len(text) for text in encoded])
    window_counts = -(-lengths // WINDOW_BYTES)
    byte_ids = np.full(window_counts.sum() * WINDOW_BYTES, PAD_ID, np.int16)
    for text, start in zip(
        encoded, (lengths_to_offsets(window_counts) * WINDOW_BYTES).tolist()
    ):
        byte_ids[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return (
        byte_ids.reshape(-1, WINDOW_BYTES),
        np.repeat(np.arange(len(texts)), window_counts),
        lengths,
    )


def _sample_excerpts(
    labelled_df: DataFrame, max_documents: int, seed: int
) -> dict[str, list[bytes]]:
    valid_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.withColumn("draw", hash_fraction(seed, "text"))
    stats_df = materialize(
        hashed_df.groupBy("lang").agg(
            count("*").alias("n"), F.min("draw").alias("least")
        ),
        "languages",
    )
    quota = max_documents / max(stats_df.count(), 1)
    # Approximate rank by `draw` within each language. The first row gets exactly 0, so every language is sampled.
    rank = (col("draw") - col("least")) * col("n")
    start = (
        pmod(
            xxhash64("text"), greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))
        ).cast("int")
        + 1
    )
    excerpt = substring("text", start, _EXCERPT_CHARS).cast("binary")
    sample_df = (
        hashed_df.join(stats_df, "lang")
        .filter(rank < quota)
        .select(rank.alias("turn"), "lang", excerpt.alias("excerpt"))
    )
    excerpts: dict[str, list[bytes]] = {}
    for row in (
        sample_df.distinct().orderBy("turn", "lang", "excerpt").take(max_documents)
    ):
        excerpts.setdefault(row.lang, []).append(bytes(row.excerpt))
    return excerpts


def _generate_training_batches(
    excerpts: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield windows with per-byte labels. Some switch language midway so the network learns to label each position."""
    while True:
        windows = np.full((_TRAINING_BATCH_SIZE, WINDOW_BYTES), PAD_ID, np.int16)
        labels = np.zeros(windows.shape, np.int32)
        for window, window_labels in zip(windows, labels):
            offset = 0
            is_spliced = rng.random() < _SPLICED_FRACTION
            for end in (
                (rng.integers(1, WINDOW_BYTES), WINDOW_BYTES)
                if is_spliced
                else (WINDOW_BYTES,)
            ):
                language = rng.integers(len(excerpts))
                excerpt = excerpts[language][rng.integers(len(excerpts[language]))]
                start = rng.integers(max(len(excerpt) - (end - offset), 0) + 1)
                segment = np.frombuffer(excerpt[start : start + end - offset], np.uint8)
                window[offset : offset + len(segment)], window_labels[offset:] = (
                    segment,
                    language,
                )
                offset += len(segment)
        yield windows, labels
