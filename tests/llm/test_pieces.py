import random
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from deskbook.llm import jobs, viterbi
from deskbook.llm.pieces import SPACE_MARKER, PieceModel, decode_pieces, encode_pieces
from deskbook.llm.tokenizing import tokenizer_path
from deskbook.llm.viterbi import INITIAL_WINDOW, StreamingViterbi
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_prose,
    with_edge_case_rows,
)

FRAGMENTS = [
    *" \n-=.0eé",
    "    ",
    "the",
    "ing",
    "tion",
    "inter",
    "----",
    "aaa",
    "ска",
    SPACE_MARKER,
    "<s>",
]


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


def all_segmentations(text: str, pieces) -> list[tuple[str, ...]]:
    if not text:
        return [()]
    prefixes = [piece for piece in pieces if text.startswith(piece)]
    return [
        (prefix, *rest)
        for prefix in prefixes
        for rest in all_segmentations(text[len(prefix) :], pieces)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_unigram_segmentation_is_optimal(seed, monkeypatch):
    monkeypatch.setattr(viterbi, "MAX_REMEMBERED_STEPS", 20)
    rng = random.Random(seed)
    pieces = [
        "a",
        "b",
        *["".join(rng.choices("ab", k=rng.randrange(2, 6))) for _ in range(14)],
    ]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    segmenter = StreamingViterbi(scores, merges=False)
    for _ in range(40):
        text = "".join(rng.choices("ab", k=rng.randrange(12)))
        best_score = max(
            sum(map(scores.get, path)) for path in all_segmentations(text, scores)
        )
        for path in (tuple(segmenter.segment(text)), segmenter.segment_word(text)):
            assert "".join(path) == text and sum(
                map(scores.get, path)
            ) == pytest.approx(best_score)


def test_segments_infinite_stream_with_bounded_window():
    segmenter = StreamingViterbi(
        {"a": -2.5, "b": -2.5, "c": -2.5, "ab": -3.5, "bca": -1.5, "abcd": -1.5},
        merges=False,
    )
    assert list(islice(segmenter.segment(cycle("abca?")), 6)) == [
        "a",
        "bca",
        "?",
        "a",
        "bca",
        "?",
    ]
    window = INITIAL_WINDOW
    for character in "abcabcdab" * 50:
        _, window = segmenter.advance(window, character)
        assert len(window) <= len("abcd") and all(
            len(pieces) <= 4 for _, _, pieces in window
        )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    strategies.lists(
        strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3), max_size=60
    ).map("".join)
)
def test_bpe_encoding_and_decoding_match_sentencepiece(model, library, text):
    ids, _ = model.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert model.decode(ids) == [library.decode(library.encode(text))]


def test_dataframe_encode_decode_round_trip(spark, model_file, library):
    rows = with_edge_case_rows(
        [
            (0, " two  spaces "),
            (1, random_prose(random.Random(0), 3000)),
            (2, "ab" * 20_000 + " " * 5000),
        ]
    )
    encoded_df = encode_pieces(
        make_documents_df(spark, rows, "row", "IDS", "decoded"), model_file, verify=True
    )
    actual = decode_pieces(encoded_df, model_file).collect()
    assert_extra_columns_preserved(actual, "row")
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        assert row.ids == (None if row.text is None else library.encode(row.text))
        assert row.n_tokens == len(row.ids or [])
        assert row.decoded == (row.text and row.text.replace(SPACE_MARKER, " "))
        assert row.round_trip == (SPACE_MARKER not in (row.text or ""))


def test_decode_handles_null_invalid_and_special_ids(model, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = pa.array(
        [None, [], [-1], [len(library)], [None], [1, *word_ids, 2], [lead_byte_id]],
        pa.list_(pa.int32()),
    )
    assert model.decode(ids) == [None, "", None, None, None, "word", "�"]
