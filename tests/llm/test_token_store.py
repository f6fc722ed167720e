import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from deskbook.llm import jobs
from deskbook.llm.token_shard import ShardReader, ShardWriter, train_dictionary
from deskbook.llm.token_store import TokenStore
from deskbook.llm.tokenizing import TextEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    write_corpus,
    random_prose,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path(jobs.WORD_TOKENIZER_FILE), 1, by_word=True)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.WORD_TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def make_shard(serialized_docs: list[bytes], dictionary: bytes) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, dictionary, 2, 3)
    writer.add(pa.array(range(len(serialized_docs))), serialized_docs)
    writer.finish()
    return sink.getvalue()


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text(max_size=4)
        | strategies.sampled_from([*" \ń Σİ", "'s", *EDGE_CASE_TEXTS[1:]])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, parts):
    text = "".join(parts)
    assert np.frombuffer(
        encoder.encode(pa.array([text]))[0], encoder.dtype
    ).tolist() == library_ids(text)


def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, library_ids, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_prose(rng, 3000),
                *[random_prose(rng, 2) for _ in range(200)],
            ],
            -5,
        )
    )
    expected, offset = [], 0
    for doc_id, text in rows:
        token_ids = np.array(library_ids(text), "<u4")
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    actual_df = jobs.token_files(
        spark,
        write_corpus(tmp_path, rng.sample(rows, len(rows))),
        f"{tmp_path}/a store 100%",
    )
    assert sorted(map(tuple, actual_df.collect())) == expected
    assert (tmp_path / "a store 100%/dictionary").stat().st_size > 0


def test_store_handles_edge_case_rows_small_shards_and_orphaned_files(
    spark, out, encoder, library_ids, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = with_edge_case_rows(
        [(0, "first text"), (1, "second text"), (1, "same id, other text")]
    )
    store = TokenStore(spark, out)
    store.write(
        make_documents_df(spark, rows, "part", "ids", "start"), encoder, shard_bytes=1
    )
    (Path(out) / "shards/000000-0000-lost.tokens").write_bytes(b"cut short")

    actual = sorted(store.read().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in actual] == [0, 0, 1, 1, *range(9000, 9008), None]
    assert sorted(np.frombuffer(row.ids, "<u4").tolist() for row in actual) == sorted(
        library_ids(r[1]) for r in rows
    )
    assert store.manifest().count() >= 5
    assert store.fetch(9005).tolist() == library_ids(EDGE_CASE_TEXTS[5])
    with pytest.raises(KeyError):
        store.fetch(2)
    with pytest.raises(FileExistsError):
        store.write(make_documents_df(spark, rows), encoder)


def test_bpe_tokenizer_encodes_full_text_and_uses_uint32_for_large_ids():
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    token_ids = np.frombuffer(
        TextEncoder(tokenizer_file, 70_000).encode(pa.array(["two  words"]))[0], "<u4"
    )
    assert token_ids.tolist() == [
        *Tokenizer.from_file(tokenizer_file).encode("two  words").ids,
        70_000,
    ]


def test_dictionary_improves_short_document_compression_and_is_validated_on_read(
    encoder,
):
    rng = random.Random(1)
    serialized_docs = encoder.encode(
        pa.array([random_prose(rng, 2) for _ in range(1200)])
    )
    dictionary = train_dictionary(serialized_docs[:1000], 16 << 10, 3)
    held_out_docs = serialized_docs[1000:]
    shard = make_shard(held_out_docs, dictionary)
    assert shard.size < 0.85 * make_shard(held_out_docs, b"").size
    reader = ShardReader(pa.BufferReader(shard), dictionary)
    assert reader.read(reader.index[7:8]).tobytes() == held_out_docs[7]
    with pytest.raises(ValueError, match="another dictionary"):
        ShardReader(pa.BufferReader(shard), b"")
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(shard[:-1]), dictionary)
