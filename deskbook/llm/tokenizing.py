"""Encode text as token ids using a Hugging Face `tokenizers` file."""

import hashlib
import os
from collections.abc import Callable
from functools import cached_property
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deskbook.llm.batches import lengths_to_offsets, split_words
from deskbook.llm.plain_words import PlainWordEncoder, is_plain_word

# Each Python worker clears its word-to-token-ids cache once the estimated size exceeds this limit.
MAX_CACHE_BYTES = 200 << 20

_BYTES_PER_WORD, _BYTES_PER_CHARACTER = 120, 4
_WORDS_PER_CALL = 500


def tokenizer_path(name: str) -> str:
    """Return the path of the named file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as little-endian token ids (16-bit if the vocabulary fits), appending `end_id` to each text.

    Set `by_word` if the tokenizer discards whitespace and no token crosses it. A text's ids are then the concatenation
    of its words' ids, so words are cached and tokenized only on a cache miss. The tokenizer file is read on the driver
    and serialized to the executors with the encoder.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = by_word
        self._word_ids: dict[str, bytes] = {}
        self._remembered_bytes = 0
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self.end_id = end_id
        self.sha256 = hashlib.sha256(self._definition.encode()).hexdigest()

    def __getstate__(self) -> dict:
        state = {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_plain_words")
        }
        return state | {"_word_ids": {}, "_remembered_bytes": 0}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's serialized token ids, adding no special tokens but `end_id`. Nulls are treated as empty."""
        texts = texts.fill_null("")
        end_token = self._serialized([self.end_id])
        encoded_texts = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_whole(texts.to_pylist())
        )
        return [encoded + end_token for encoded in encoded_texts]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_words(self) -> PlainWordEncoder | None:
        return PlainWordEncoder.of(self._tokenizer)

    def _serialized(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self._serialized(encoding.ids) for encoding in encodings]

    def _encode_words(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Return token ids and per-word offsets. One tokenizer call costs half as much as one call per word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        # Reordered accents can move a token's offset onto the space before its word.
        word_starts = lengths_to_offsets([len(word) + 1 for word in words]) - 1
        return encoding.ids, np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )

    def _ids_of(self, words: list[str], encode_fn: Callable) -> dict[str, bytes]:
        ids_by_word = {}
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids, offsets = encode_fn(batch)
            serialized, byte_offsets = (
                self._serialized(ids),
                (offsets * self.dtype.itemsize).tolist(),
            )
            ids_by_word.update(
                zip(
                    batch,
                    [
                        serialized[begin:end]
                        for begin, end in zip(byte_offsets, byte_offsets[1:])
                    ],
                )
            )
        return ids_by_word

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        new_entries = (
            self._ids_of(list(filter(is_plain_word, words)), self._plain_words.encode)
            if self._plain_words
            else {}
        )
        new_entries |= self._ids_of(
            list(filterfalse(new_entries.__contains__, words)), self._encode_words
        )
        self._word_ids |= new_entries
        self._remembered_bytes += _BYTES_PER_WORD * len(
            words
        ) + _BYTES_PER_CHARACTER * sum(map(len, words))
        return new_entries

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        if self._remembered_bytes > MAX_CACHE_BYTES:
            self._word_ids, self._remembered_bytes = {}, 0
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._word_ids.get, distinct_words))
        new_entries = self._learn(
            [word for word, ids in zip(distinct_words, cached_ids) if ids is None]
        )
        ids = pa.array(
            list(map(new_entries.get, distinct_words, cached_ids)), pa.binary()
        ).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()
