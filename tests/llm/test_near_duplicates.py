import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from deskbook.definitions import render_sql
from deskbook.llm import minhash, near_duplicates
from deskbook.llm.minhash import MinHash
from deskbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    table,
    with_edge_case_rows,
    random_words,
)


def brute_force_duplicate_groups(rows: list[tuple]) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", table(rows))
        return pa.table(connection.sql(render_sql("near_duplicate_groups")))


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def inject_typos(rng: random.Random, words: list[str], num_typos: int) -> str:
    typo_positions = set(rng.sample(range(len(words)), num_typos))
    return " ".join(
        "typo" if i in typo_positions else word for i, word in enumerate(words)
    )


def test_signature_uses_circular_shifts_of_one_permutation():
    hasher = MinHash()
    initial_permutation, shifted_permutations = minhash._build_permutations(
        hasher.seed, 128
    )
    base_permutation = shifted_permutations[:, 0]
    assert all(
        np.bincount(permutation).max() == 1
        for permutation in (initial_permutation, base_permutation)
    )
    shingles = hasher.shingle_sets(pa.array([make_numbered_words("w", 0, 3000)]))[0]
    positions = initial_permutation[shingles >> np.uint64(64 - minhash.UNIVERSE_BITS)]
    assert hasher.signature(shingles).tolist() == [
        base_permutation[(positions + k) % len(base_permutation)].min()
        for k in range(128)
    ]


def test_signatures_estimate_jaccard_and_pairs_at_threshold_share_lsh_bucket():
    hasher, estimates = MinHash(), []
    for trial in range(300):
        shingle_sets = hasher.shingle_sets(
            pa.array(
                [
                    make_numbered_words(f"{trial}-", 0, 74),
                    make_numbered_words(f"{trial}-", 10, 84),
                ]
            )
        )
        estimates.append(
            np.mean(
                hasher.signature(shingle_sets[0]) == hasher.signature(shingle_sets[1])
            )
        )
        assert len(np.intersect1d(*hasher.buckets(shingle_sets))) > 0
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_duplicate_groups_match_brute_force(spark, monkeypatch, setting):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 20)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    base_words = random_words(rng, 70)
    passage = " ".join(random_words(rng, 60))
    long_text = make_numbered_words("long", 0, 2000)
    texts = [
        *[inject_typos(rng, base_words, rng.randrange(1, 4)) for _ in range(150)],
        *[
            " ".join([passage, *random_words(rng, rng.randrange(5, 40))])
            for _ in range(60)
        ],
        *[make_numbered_words("chain", 5 * step, 5 * step + 50) for step in range(6)],
        *["one text with very many exact copies"] * 120,
        *[
            make_numbered_words("at", 0, 74),
            make_numbered_words("at", 10, 84),
            make_numbered_words("under", 0, 74),
            make_numbered_words("under", 10, 85),
        ],
        *[
            "Few words",
            "few\tWORDS",
            "few words more",
            "Élan",
            "élan",
            long_text,
            f"other start {long_text}",
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), -3))
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, rows)).toArrow(),
        brute_force_duplicate_groups(rows),
    )


def test_deduplication_preserves_columns_and_edge_case_rows(spark):
    long_text = make_numbered_words("w", 0, 100_000)
    rows = with_edge_case_rows(
        [
            (0, long_text),
            (1, "a b c"),
            (2, f"{long_text} more"),
            (3, "A B C"),
            (3, "a b c"),
        ]
    )
    extra_columns = "kept", "bucket", "component_id"
    actual = drop_near_duplicates(
        make_documents_df(spark, rows, *extra_columns)
    ).collect()
    assert_extra_columns_preserved(actual, *extra_columns)
    assert sorted(str(row.doc_id) for row in actual) == sorted(
        str(row[0]) for row in rows if row[0] not in (2, 3)
    )
