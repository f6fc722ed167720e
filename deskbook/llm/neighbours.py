"""Nearest-neighbour search by inner product, using one vantage-point tree per shard of vectors.

Input tables have `vec_id` and `embedding` columns. A row is ignored if its id or vector is null, or if the vector is
empty, all zeros, or contains a null or non-finite value. Duplicate rows count once. Only vectors of the same dimension
are compared.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from deskbook.llm.batches import map_partitions, ship_package
from deskbook.llm.vantage_tree import TreeSearch, VantageTree
from deskbook.operators.skew import get_shuffle_partitions
from deskbook.storage.scratch import materialize


def build_forest(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """Build and materialize an index of trees with about `shard_rows` vectors each.

    The result has one row per tree, with columns `shard`, `dimension` and `tree`. Rows are hash-partitioned on a key
    that includes their id, so a heavily duplicated vector does not skew a shard.
    """

    def build_tree(table: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_to_numpy_arrays(table))
        return (
            table.select(["part", "dimension"])
            .slice(0, 1)
            .append_column("tree", pa.array([tree.to_bytes()]))
        )

    trees = _partition_vectors(vectors, shard_rows).applyInArrow(
        build_tree, "part long, dimension int, tree binary"
    )
    return materialize(trees.withColumnRenamed("part", "shard"), "forest")


def search_forest(
    forest: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the exact inner product. A `relaxation` of 1 gives an exact search; higher values prune more and may
    miss neighbours. Ties are broken by the smaller vec_id, and a query never matches its own id. A query with fewer
    than k candidates returns all of them, and one with none returns no rows. Different vectors with the same query id
    share one ranking. Queries run against every tree, in blocks of about `block_rows`.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def serialize_block(table: pa.Table) -> pa.Table:
        ids, vectors = ([array.tobytes()] for array in _to_numpy_arrays(table))
        return pa.table(
            {"dimension": table["dimension"][:1], "ids": ids, "vectors": vectors}
        )

    blocks = _partition_vectors(queries, block_rows).applyInArrow(
        serialize_block, "dimension int, ids binary, vectors binary"
    )
    max_shard = forest.agg(F.max("shard")).first()[0] or 0
    replicated_blocks = blocks.withColumn(
        "shard", explode(sequence(lit(0).cast("long"), lit(max_shard)))
    )
    # Shuffle each tree only once, and sort it ahead of its query blocks so they can be streamed one at a time.
    trees_and_blocks = forest.unionByName(replicated_blocks, allowMissingColumns=True)
    by_shard = trees_and_blocks.repartition(
        get_shuffle_partitions(forest.sparkSession), "shard", "dimension"
    )
    sorted_df = by_shard.sortWithinPartitions("shard", "dimension", isnull("tree"))
    candidates = map_partitions(
        sorted_df,
        partial(_search_shards, k, relaxation),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if there are none. Useful for tuning `relaxation`."""
    with_hits = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit").distinct(),
        ["query_id", "vec_id"],
        "left",
    )
    return with_hits.selectExpr(
        "coalesce(try_divide(count(hit), count(*)), 1D)"
    ).first()[0]


def _partition_vectors(vectors: DataFrame, rows_per_partition: int) -> GroupedData:
    ship_package(vectors.sparkSession)
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    n_partitions = max(math.ceil(vectors.count() / rows_per_partition), 1)
    partition_id = pmod(xxhash64("vec_id", "embedding"), lit(n_partitions))
    return (
        valid_df.distinct()
        .withColumns({"part": partition_id, "dimension": size("embedding")})
        .groupBy("part", "dimension")
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_shards(
    k: int, relaxation: float, slices: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    tree, tree_key = None, None
    for row in chain.from_iterable(batch.to_pylist() for batch in slices):
        if row["tree"] is not None:
            tree = VantageTree.from_bytes(row["tree"])
            tree_key = (row["shard"], row["dimension"])
        elif tree_key == (row["shard"], row["dimension"]):
            ids = np.frombuffer(row["ids"], np.int64)
            queries = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
            yield TreeSearch(tree, ids, queries, k, relaxation).run()
