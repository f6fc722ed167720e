"""Span-level deduplication: remove runs of consecutive sentences that occur more than once in the corpus.

Each task first finds duplicates among its own spans, and only the first occurrence of each is compared across tasks.
This limits skew: even a span that appears in a third of the corpus puts at most about a millionth of the rows, or one
row per task, on its shuffle key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    rank,
    sort_array,
    when,
    xxhash64,
)

from deskbook.llm.batches import add_batch_columns, map_partitions
from deskbook.llm.rows import restore_input_columns, prefix_input_columns
from deskbook.llm.sentences import SpanConfig, TextSpans
from deskbook.storage.scratch import materialize

# Approximate number of spans a task buffers and compares at a time, at 40 bytes each.
SPANS_AT_ONCE = 1_000_000

_ROWS_PER_BATCH = 100_000
_MAX_DOC_ID = 2**63 - 1
_SPAN_SCHEMA = (
    "span_hash long, size int, place long, variant long, span int, is_repeat boolean"
)
_RESULT_SCHEMA = "text string, n_removed_sentences long, n_removed_chars long, removed array<struct<start: long, end: long>>"


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from `text` every sentence in a span that already occurs in a lower doc_id or earlier in the same text.

    Adds `n_removed_sentences` (including partially removed long sentences), `n_removed_chars` and `removed`, the
    removed ranges as code point offsets into the original text. Spans are compared by length and 64-bit hash after
    whitespace normalisation. All other text is preserved.

    Null texts, empty texts and texts too short to contain a span are unchanged. A later duplicate of an entire text
    becomes empty. Null ids sort last, and different texts with the same id are ordered by their hash. Duplicate rows
    are treated as one document and get identical results.
    """
    sort_key = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    keyed_docs = prefix_input_columns(docs, place=sort_key, variant=xxhash64("text"))
    spans = map_partitions(
        keyed_docs.select("place", "variant", "row_text"),
        partial(_extract_spans, shape),
        _SPAN_SCHEMA,
    )
    cuts = (
        _find_duplicate_spans(spans)
        .groupBy("place", "variant")
        .agg(sort_array(collect_set("span")).alias("cuts"))
    )
    with_cuts = keyed_docs.join(materialize(cuts, "cuts"), ["place", "variant"], "left")
    cleaned = add_batch_columns(
        with_cuts,
        ["row_text", "cuts"],
        partial(_remove_spans_from_batch, shape),
        _RESULT_SCHEMA,
    )
    return restore_input_columns(
        cleaned, "text", "n_removed_sentences", "n_removed_chars", "removed"
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each span.

    Spans already flagged as duplicates need no further comparison, so they are partitioned by document to avoid skew.
    """
    partition_key = when(col("is_repeat"), xxhash64("place", "variant")).otherwise(
        col("span_hash")
    )
    occurrence_rank = rank().over(
        Window.partitionBy("span_hash", "size", "is_repeat").orderBy("place", "variant")
    )
    return (
        spans.withColumn("span_hash", partition_key)
        .withColumn("turn", occurrence_rank)
        .filter("is_repeat OR turn > 1")
    )


def _extract_spans(
    shape: SpanConfig, slices: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    buffer, n_buffered = [], 0
    for batch in slices:
        for sort_key, text_hash, text in zip(*batch.to_pydict().values()):
            hashes, sizes = TextSpans(text or "", shape).fingerprints()
            if n_spans := len(hashes):
                buffer.append(
                    np.array(
                        [
                            hashes,
                            sizes,
                            np.full(n_spans, sort_key),
                            np.full(n_spans, text_hash),
                            np.arange(n_spans),
                        ]
                    )
                )
                n_buffered += n_spans
            if n_buffered >= SPANS_AT_ONCE:
                yield from _flag_duplicate_spans(np.hstack(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield from _flag_duplicate_spans(np.hstack(buffer))


def _flag_duplicate_spans(spans: np.ndarray) -> Iterator[list]:
    """Yield batches of distinct spans, flagging those with the same hash and size as an earlier span.

    `spans` has one row per field and one column per span.
    """
    order = np.lexsort(spans[::-1])
    equals_previous = np.zeros(spans.shape, bool)
    for field_mask, field in zip(equals_previous, spans):
        field_mask[order[1:]] = np.diff(field[order]) == 0
    is_repeat = equals_previous[:2].all(axis=0)
    distinct_indices = np.flatnonzero(~equals_previous.all(axis=0))
    for start in range(0, len(distinct_indices), _ROWS_PER_BATCH):
        batch_indices = distinct_indices[start : start + _ROWS_PER_BATCH]
        yield [*spans[:, batch_indices], is_repeat[batch_indices]]


def _remove_spans_from_batch(
    shape: SpanConfig, texts: pa.Array, cuts: pa.Array
) -> list:
    return list(
        zip(
            *map(
                partial(_remove_spans_from_text, shape),
                texts.to_pylist(),
                cuts.to_pylist(),
            )
        )
    )


def _remove_spans_from_text(
    shape: SpanConfig, text: str | None, cuts: list[int] | None
) -> tuple[str | None, int, int, list[tuple]]:
    if not text or not cuts:
        return text, 0, 0, []
    cleaned_text, n_removed_sentences, removed_ranges = TextSpans(text, shape).without(
        cuts
    )
    return (
        cleaned_text,
        n_removed_sentences,
        len(text) - len(cleaned_text),
        removed_ranges,
    )
