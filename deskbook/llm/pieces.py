"""Encode text to SentencePiece ids with a streaming Viterbi search, and decode ids back to text.

The `sentencepiece` library is only used to load the model and normalise text; segmentation and decoding are done here.
"""

import re
import struct
from collections.abc import Iterable
from functools import cached_property
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from deskbook.llm.batches import add_batch_columns, lengths_to_offsets
from deskbook.llm.viterbi import StreamingViterbi

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"
# Maximum number of words whose ids are cached per Python worker, at about 200 bytes each.
MAX_CACHED_WORDS = 300_000

_MAX_CACHED_WORD_CHARS = 64
_WORD_PATTERN = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
_ID_STRUCT = struct.Struct("<i")


def encode_pieces(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Tokenize the full `text` with a unigram or BPE model, adding `ids` and `n_tokens` columns.

    If `verify` is set, also add `round_trip`, which is true when decoding the ids reproduces the text.

    Out-of-vocabulary characters fall back to bytes if the model has byte pieces, and to the unknown id otherwise. An
    empty text has no ids. A null text has null ids and 0 tokens. Only `text` is read, so duplicate rows get identical
    results. Ties between equally scored paths are broken by the longest final piece.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def encode_batch(texts: pa.Array) -> list:
        ids, counts = model.value.encode(texts)
        return (
            [ids, counts, list(map(eq, model.value.decode(ids), texts.to_pylist()))]
            if verify
            else [ids, counts]
        )

    return add_batch_columns(
        docs,
        ["text"],
        encode_batch,
        "ids array<int>, n_tokens long" + ", round_trip boolean" * verify,
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into a `decoded` column: the model-normalised original text, with U+2581 replaced by a space.

    The result is null if `ids` is null or contains a null or out-of-vocabulary id. Control ids produce no text, and
    invalid UTF-8 bytes decode to U+FFFD.
    """
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_file))
    return add_batch_columns(
        df, ["ids"], lambda ids: [model.value.decode(ids)], "decoded string"
    )


class PieceModel:
    """A serialized SentencePiece model from which each Python worker lazily builds its lookup tables."""

    def __init__(self, model_file: str):
        self._content = Path(model_file).read_bytes()

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the token ids and token count of each text."""
        word_ids, encoded = self._word_ids, []
        for text in texts.fill_null("").to_pylist():
            normalized = self._library.normalize(text)
            words = (
                _WORD_PATTERN.findall(normalized)
                if self._keeps_words_apart
                else [normalized]
            )
            encoded.append(b"".join(map(word_ids.__getitem__, words)))
        counts = np.array([len(ids) // _ID_STRUCT.size for ids in encoded])
        offsets = pa.array(lengths_to_offsets(counts), pa.int32())
        return (
            pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(encoded), "<i4"), mask=texts.is_null()
            ),
            counts,
        )

    def decode(self, ids: pa.Array) -> list[str | None]:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        offsets = pa.array(
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            pa.int32(),
        )
        piece_bytes = self._surfaces.take(pc.if_else(in_vocab, flat_ids, None))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes, mask=ids.is_null()), b""
        )
        prefix = " " if self._library.normalize("a").startswith(SPACE_MARKER) else ""
        return [
            raw if raw is None else raw.decode(errors="replace").removeprefix(prefix)
            for raw in joined.to_pylist()
        ]

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _word_ids(self) -> "_WordIds":
        return _WordIds(self._library)

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether no piece crosses a word boundary. If so, all paths converge there and ids can be cached per word."""
        return not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER)
            for piece in self._word_ids.piece_ids
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of each piece, indexed by id."""
        processor = self._library

        def id_to_bytes(piece_id: int) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            if processor.is_unknown(piece_id):
                return " \u2047 ".encode()
            return (
                b""
                if processor.is_control(piece_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )

        return pa.array(map(id_to_bytes, range(len(processor))), pa.binary())


class _WordIds(dict):
    """A cache from normalised words to their serialized ids, computed on first lookup."""

    def __init__(self, processor: SentencePieceProcessor):
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i): i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        }
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        # Detect BPE models by their scores: merge ranks are integers, while log probabilities are never all integers.
        self._search = StreamingViterbi(
            scores, merges=all(score.is_integer() for score in scores.values())
        )
        self._byte_ids = [
            _ID_STRUCT.pack(piece_id)
            for piece_id in range(len(processor))
            if processor.is_byte(piece_id)
        ]
        self._unknown = _ID_STRUCT.pack(processor.unk_id())
        self.piece_ids = {
            piece: _ID_STRUCT.pack(piece_id) for piece, piece_id in vocab.items()
        }

    def __missing__(self, word: str) -> bytes:
        if len(word) > _MAX_CACHED_WORD_CHARS:
            return self._serialized(self._search.segment(word))
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids = self._serialized(self._search.segment_word(word))
        return ids

    def _serialized(self, pieces: Iterable[str]) -> bytes:
        packed_ids = []
        for piece in pieces:
            if packed_id := self.piece_ids.get(piece):
                packed_ids.append(packed_id)
            elif self._byte_ids:
                packed_ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif packed_ids[-1:] != [self._unknown]:
                packed_ids.append(self._unknown)
        return b"".join(packed_ids)
