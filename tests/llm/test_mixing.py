from collections import Counter

import pytest
from pyspark.sql.functions import expr

from deskbook.llm import jobs
from deskbook.llm.mixing import (
    MixtureConfig,
    compute_copy_counts,
    resample_documents,
    compute_sampling_rates,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    write_corpus,
    with_edge_case_rows,
)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark, tmp_path):
    # In code point order, the weights are Z=5, a=2, é=1 and null=5. With a 1,500-word budget, Z is capped first, then null.
    sizes = {"a": 400, None: 350, "Z": 50, "é": 200}
    rows = [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    actual = jobs.source_mix(
        spark, write_corpus(tmp_path, [*rows, (9, None, None, "a")])
    ).collect()
    assert {row.source: row.source_size for row in actual} == sizes
    targets = {row.source: row.target for row in actual}
    assert targets == pytest.approx({"Z": 100, None: 700, "a": 1400 / 3, "é": 700 / 3})
    sampled_words = {row.doc_id: row.taken for row in actual}
    assert (
        (sampled_words[1], sampled_words[2], sampled_words[9]) == (700, 100, 0)
        and sampled_words[0] in (400, 800)
        and sampled_words[3] in (200, 400)
    )


def test_resampling_meets_targets_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark,
        [
            (n, "w " * (n % 7), None, ("web", "web", "books", "spam")[n % 4])
            for n in range(6000)
        ],
    )
    config = MixtureConfig({"web": 1, "books": 3}, budget=0.8, tries=1)
    resampled = resample_documents(docs, config).collect()
    sampled_words = Counter(row.source for row in resampled for _ in row.text.split())
    assert sampled_words == pytest.approx({"web": 3600, "books": 10_800}, rel=0.06)
    copy_counts = Counter(row.doc_id for row in resampled)
    assert {copy_counts[n] for n in range(2, 6000, 4)} == {2, 3}
    assert copy_counts == Counter(
        dict(
            compute_copy_counts(docs.repartition(3), config)
            .select("doc_id", "copies")
            .collect()
        )
    )


def test_seed_search_keeps_small_sources_near_target(spark):
    docs = make_documents_df(
        spark, [(n, "w " * (n % 23) ** 2, None, str(n % 20)) for n in range(400)]
    )
    by_source = compute_copy_counts(docs, MixtureConfig((1,), budget=0.5)).groupBy(
        "source", "target"
    )
    assert all(
        0.85 < row[-1] < 1.15
        for row in by_source.agg(expr("sum(size * copies) / target")).collect()
    )


def test_weights_follow_source_order_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rates = compute_sampling_rates(
        make_documents_df(spark, [(n, "w", None, f"{n:03d}") for n in range(200)]),
        MixtureConfig((5, 2, 1)),
    )
    assert [row.weight for row in sorted(rates.collect())] == [
        (5, 2, 1)[n % 3] for n in range(200)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = with_edge_case_rows(
        [
            (0, "long " * 200_000, None, "a"),
            (1, "two words", None, "a"),
            (2, " ", None, "wordless"),
        ]
    )
    extra_columns = "row", "draw", "weight", "a.b"
    actual = compute_copy_counts(
        make_documents_df(spark, rows, *extra_columns, "SIZE"),
        MixtureConfig((1,), budget=9, max_epochs=2),
    ).collect()
    assert_extra_columns_preserved(actual, *extra_columns)
    assert Counter((row.source, row.source_size, row.copies) for row in actual) == {
        ("a", 400_004, 2): 4,
        ("wordless", 0, 0): 1,
        (None, 11, 2): 8,
    }
    assert "SIZE" not in actual[0].asDict()


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
