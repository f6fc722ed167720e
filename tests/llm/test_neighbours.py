import math

import numpy as np
import pyarrow.parquet as pq

from deskbook.llm import jobs
from deskbook.llm.neighbours import build_forest, compute_recall, search_forest
from deskbook.llm.vantage_tree import TreeSearch, VantageTree


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        ranked = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates.items()
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_exact_search_matches_brute_force_across_shards_with_ties_and_invalid_rows(
    spark,
):
    rng = np.random.default_rng(0)
    valid_vectors = dict(
        enumerate((rng.normal(size=(900, 4)) * rng.uniform(0.1, 5, (900, 1))).tolist())
    )
    valid_vectors |= dict.fromkeys(range(0, 900, 3), [0.1, 0.7, -3.3, 9.9])
    valid_vectors |= {1000: [1.0, 2.0], 1001: [-1.0, 0.0], 1050: [5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan, 1.0, 1.0, 1.0],
        [math.inf, 1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *[(2000 + 25 * n, vector) for n, vector in enumerate(invalid_vectors)],
    ]
    rows += [(0, valid_vectors[0]), (None, valid_vectors[1])]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 AS part")
    actual_df = search_forest(
        build_forest(vectors_df, shard_rows=400),
        vectors_df.filter("vec_id % 25 = 0"),
        7,
        block_rows=15,
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_knn(
        valid_vectors, [n for n in valid_vectors if n % 25 == 0], 7
    )


def test_triangle_inequality_pruning_increases_with_approximation_factor():
    vectors, ids = np.random.default_rng(1).normal(size=(8000, 5)), np.arange(8000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree.from_bytes(VantageTree.build(ids, vectors).to_bytes())
    ground_truth = {
        (query, row)
        for query in range(100)
        for row in np.argsort(-vectors @ vectors[query])[1:11]
    }
    exact, approximate = (
        TreeSearch(tree, ids[:100], vectors[:100], 10, factor) for factor in (1, 2)
    )
    assert set(zip(*exact.run()[:2])) == ground_truth
    assert (
        0.9
        < len(set(zip(*approximate.run()[:2])) & ground_truth) / len(ground_truth)
        < 1
    )
    assert approximate.n_compared < 0.75 * exact.n_compared < 0.25 * 100 * 8000


def test_approximate_search_is_robust_to_large_norm_outlier():
    vectors = np.random.default_rng(2).normal(size=(2000, 32))
    ids = np.arange(2000)
    vectors[-1] *= 1000
    tree = VantageTree.build(ids, vectors)
    exact, approximate = (
        set(zip(*TreeSearch(tree, ids[:50], vectors[:50], 20, factor).run()[:2]))
        for factor in (1, 2)
    )
    assert len(approximate & exact) > 0.95 * len(exact)


def test_production_settings_reach_90_percent_recall(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.1/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    ground_truth = [
        (int(ids[q]), int(ids[row]))
        for q in np.flatnonzero(ids % 20 == 0)
        for row in np.argsort(-scores[q])[:20]
    ]
    actual_df = jobs.nearest_neighbours(spark, str(data_dir / "sf0.1"))
    assert (
        compute_recall(
            actual_df, spark.createDataFrame(ground_truth, "query_id long, vec_id long")
        )
        >= 0.9
    )


def test_recall_is_fraction_of_true_neighbours_retrieved(spark):
    exact_df = spark.range(4).selectExpr("0L AS query_id", "id AS vec_id")
    assert (
        compute_recall(
            exact_df.selectExpr("query_id", "vec_id + 1 AS vec_id"), exact_df
        )
        == 0.75
    )
