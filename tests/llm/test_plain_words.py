import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from deskbook.llm.jobs import WORD_TOKENIZER_FILE
from deskbook.llm.plain_words import PlainWordEncoder
from deskbook.llm.tokenizing import TextEncoder, tokenizer_path


def test_fast_path_and_fallback_match_reference_tokenizer():
    rng = random.Random(0)
    tokenizer_file = tokenizer_path(WORD_TOKENIZER_FILE)
    fragments = [
        *map(chr, range(256)),
        *" " * 60,
        *".," * 20,
        "the",
        "'s",
        "\u0301",
        "İ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = TextEncoder(tokenizer_file, end_id=1, by_word=True)
    assert PlainWordEncoder.of(tokenizer) is not None
    actual = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_fast_path_is_disabled_without_end_of_word_suffix():
    assert (
        PlainWordEncoder.of(Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")))
        is None
    )
