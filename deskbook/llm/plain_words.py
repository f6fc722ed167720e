"""A tokenizer fast path for the most common kind of word: Latin letters with an optional trailing period or comma.

Normalisation, pre-tokenization and offset tracking cost more than the BPE merges. For plain words, their result can be
derived from a per-character translation table that is built once from the tokenizer. The translated words are then
passed directly to the tokenizer's model.
"""

import re
from typing import Self

import numpy as np
from tokenizers import Tokenizer

from deskbook.llm.batches import lengths_to_offsets

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ".,"

is_plain_word = re.compile(f"[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]?").fullmatch


class PlainWordEncoder:
    """Encodes words that match `is_plain_word` to the same ids as the full tokenizer pipeline."""

    def __init__(self, tokenizer: Tokenizer, translation_table: dict[int, str]):
        self._model = Tokenizer(tokenizer.model)
        self._spellings = translation_table
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> Self | None:
        """Create an encoder, or return None if the tokenizer does not support the fast path.

        The tokenizer must use an end-of-word suffix, keep runs of letters together and split off trailing punctuation.
        """
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if (
            not suffix
            or tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
        ):
            return None
        if any(
            is_plain_word(f"a{token.content}")
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return None

        def preprocess(text: str) -> str:
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
            return " ".join(pre_token for pre_token, _ in pre_tokens)

        translation_table = {
            ord(char): " " * (char in _TRAILING_PUNCTUATION) + preprocess(char)
            for char in _LETTERS + _TRAILING_PUNCTUATION
        }
        is_equivalent = all(
            preprocess(_LETTERS + punct)
            == (_LETTERS + punct).translate(translation_table)
            for punct in _TRAILING_PUNCTUATION
        )
        return cls(tokenizer, translation_table) if is_equivalent else None

    def encode(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids of all words, and the word offsets into that list."""
        pre_tokens = " ".join(words).translate(self._spellings).split(" ")
        ids = self._model.encode_batch_fast(
            [pre_tokens], is_pretokenized=True, add_special_tokens=False
        )[0].ids
        pre_token_offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return (
            ids,
            pre_token_offsets[
                lengths_to_offsets(
                    [1 + (word[-1] in _TRAILING_PUNCTUATION) for word in words]
                )
            ],
        )
