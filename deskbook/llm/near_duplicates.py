"""Near-duplicate detection: MinHash LSH buckets generate candidates, which are verified against full shingle sets.

The connected components match those of an all-pairs comparison within each bucket, without materializing the pairs:

1. Documents with identical shingle sets are deduplicated and represented by their minimum id.
2. Each bucket member is compared with the bucket's leader (its minimum id). This links a large cluster of
   near-duplicates in linear time.
3. In buckets that still contain multiple components, members are pruned if they share too few shingles with all other
   components combined. This removes documents that only quote a common passage.
4. The remaining members are compared in bounded-size tiles, skipping comparisons within a bucket's largest component.
   Each tile returns only the edges that merge components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, greatest
from xxhash import xxh3_128_digest

from deskbook.functions.columns import named_columns
from deskbook.llm.batches import map_batches, lengths_to_offsets
from deskbook.llm.minhash import MinHash
from deskbook.operators.components import connected_components
from deskbook.operators.joins import skew_aware_join, semi_join
from deskbook.operators.skew import get_shuffle_partitions
from deskbook.storage.scratch import materialize

# Approximate target shingle count and maximum document count for each side of a tile.
TILE_SHINGLES = 200_000
TILE_DOCUMENTS = 250

_TILE_KEY = "bucket", "i", "j"


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` for each input row.

    A text that is null or has no words has no shingles and matches nothing. Rows with a null id are excluded from
    matching: they get a null component and are kept. Rows that share an id are treated as one document, which can
    match on any of their texts.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, set_hash binary, buckets array<long>"
    signatures = materialize(
        map_batches(texts, partial(_compute_signatures, minhash), schema), "sketches"
    )
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize(
        valid_signatures.groupBy("set_hash", "n_shingles", "buckets").agg(
            *named_columns(doc_id="min(doc_id)")
        ),
        "sets",
    )

    components = distinct_sets.selectExpr("set_hash", "doc_id AS component_id")
    for mapping in _merges(distinct_sets, texts, minhash):
        components = _relabel_components(components, mapping)
    component_expr = "if(doc_id IS NULL, NULL, coalesce(component_id, doc_id))"
    labeled = signatures.select("doc_id", "n_shingles", "set_hash").join(
        components, "set_hash", "left"
    )
    return labeled.selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"doc_id <=> {component_expr} AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Drop near-duplicate rows, preserving all columns. Rows that share an id are kept or dropped together."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id"),
        "duplicates",
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _merges(
    distinct_sets: DataFrame, texts: DataFrame, minhash: MinHash
) -> list[DataFrame]:
    """Return `node` to `root` mappings that, applied in order, map each set's id to its component's minimum id."""
    bucket_entries = distinct_sets.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    candidate_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(*named_columns(leader="min(doc_id)", size="count(*)"))
        .filter("size > 1")
    )
    members = materialize(
        skew_aware_join(bucket_entries, candidate_buckets, ["bucket"]), "bucket-members"
    )
    texts = materialize(semi_join(texts, members, ["doc_id"]), "candidate-texts")

    non_leaders = members.filter("doc_id != leader")
    leader_components = connected_components(
        _link_to_leaders(non_leaders, texts, minhash)
    )
    pending = non_leaders.filter("size > 2").selectExpr(
        "bucket", "doc_id", "n_shingles", "doc_id AS component_id"
    )
    unresolved = materialize(
        _filter_multi_component_buckets(
            _relabel_components(pending, leader_components)
        ),
        "unsettled",
    )
    if unresolved.isEmpty():
        return [leader_components]
    candidates = materialize(
        _prune_by_similarity_bound(unresolved, texts, minhash), "hopeful"
    )
    return [
        leader_components,
        connected_components(_find_links_in_tiles(candidates, texts, minhash)),
    ]


def _relabel_components(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        rows,
        mapping.withColumnRenamed("node", "component_id"),
        ["component_id"],
        "left",
    )
    return joined.withColumn("component_id", coalesce("root", "component_id")).drop(
        "root"
    )


def _link_to_leaders(
    non_leaders: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = non_leaders.select("doc_id", "leader").distinct()
    pair_texts = pairs.join(texts, "doc_id").join(
        texts.toDF("leader", "leader_text"), "leader"
    )
    return map_batches(
        pair_texts,
        partial(_verify_candidate_pairs, minhash),
        "doc_id long, leader long",
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("bucket").agg(
        *named_columns(divided="min(component_id) < max(component_id)")
    )
    return skew_aware_join(members, buckets.filter("divided"), ["bucket"], "left_semi")


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members whose similarity upper bound reaches the threshold.

    The bound assumes a best-case match that contains every shingle the member shares with any other component and is
    as small as the bucket allows.
    """
    labeled_texts = texts.join(
        members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    schema = "doc_id long, component_id long, n_shingles long, shingle long"
    shingles = materialize(
        map_batches(labeled_texts, partial(_explode_shingles, minhash), schema),
        "shingles",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(*named_columns(divided="min(component_id) < max(component_id)"))
        .filter("divided")
    )
    shared_counts = (
        skew_aware_join(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    min_set_sizes = members.groupBy("bucket").agg(
        *named_columns(smallest="min(n_shingles)")
    )
    with_bounds = skew_aware_join(
        members.join(shared_counts, ["doc_id", "n_shingles"]), min_set_sizes, ["bucket"]
    )
    can_match = minhash.alike(
        col("count"), col("n_shingles"), greatest("count", "smallest")
    )
    return with_bounds.filter(can_match).select(*members.columns)


def _find_links_in_tiles(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components, found by comparing each probe with every member of its bucket in some tile.

    Probes are the members outside the bucket's largest component.
    """
    weight_expr = (
        f"sum(least(greatest(n_shingles / {TILE_SHINGLES}, 1 / {TILE_DOCUMENTS}), 1))"
    )
    components = members.groupBy("bucket", "component_id").agg(
        *named_columns(weight=weight_expr, cast="bit_xor(xxhash64(doc_id))")
    )
    buckets = components.groupBy("bucket").agg(
        *named_columns(
            largest="max_by(component_id, struct(weight, component_id))",
            n_rows="ceil(sum(weight) - max(weight))",
            n_columns="ceil(sum(weight))",
            cast="struct(sum(weight), bit_xor(xxhash64(component_id, `cast`)))",
        )
    )
    # The same documents often collide in many bands, so deduplicate buckets by their membership fingerprint (`cast`).
    distinct_buckets = (
        buckets.filter("n_rows > 0")
        .groupBy("cast")
        .agg(*named_columns(grid="min(struct(* EXCEPT (`cast`)))"))
    )
    with_grid = members.join(
        materialize(distinct_buckets.select("grid.*"), "tile-grids"), "bucket"
    )

    member_key = "bucket", "doc_id", "component_id"
    build_side = with_grid.selectExpr(
        *member_key,
        "explode(sequence(0, n_rows - 1)) AS i",
        "pmod(xxhash64(doc_id), n_columns) AS j",
        "false AS probes",
    )
    probe_side = with_grid.filter("component_id != largest").selectExpr(
        *member_key,
        "pmod(xxhash64(doc_id), n_rows) AS i",
        "explode(sequence(0, n_columns - 1)) AS j",
        "true AS probes",
    )
    assignments = (
        build_side.unionByName(probe_side)
        .groupBy(*member_key, "i", "j")
        .agg(*named_columns(probes="bool_or(probes)"))
    )
    tiles = assignments.join(texts, "doc_id").repartition(
        get_shuffle_partitions(texts.sparkSession), *_TILE_KEY
    )
    return tiles.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: _find_tile_links(minhash, tile), "one long, other long"
    )


def _compute_signatures(minhash: MinHash, rows: pa.RecordBatch) -> list:
    shingle_sets = minhash.shingle_sets(rows["text"])
    buckets = pa.FixedSizeListArray.from_arrays(
        minhash.buckets(shingle_sets).ravel(), minhash.bands
    )
    return [
        rows["doc_id"],
        [len(s) for s in shingle_sets],
        [xxh3_128_digest(s.tobytes()) for s in shingle_sets],
        buckets,
    ]


def _verify_candidate_pairs(minhash: MinHash, pairs: pa.RecordBatch) -> list:
    encoded_texts = pa.concat_arrays(
        [pairs["text"], pairs["leader_text"]]
    ).dictionary_encode()
    distinct_sets = minhash.shingle_sets(encoded_texts.dictionary)
    shingle_sets = [distinct_sets[index] for index in encoded_texts.indices.to_pylist()]
    is_match = [
        minhash.alike(
            len(np.intersect1d(doc_set, leader_set, assume_unique=True)),
            len(doc_set),
            len(leader_set),
        )
        for doc_set, leader_set in zip(shingle_sets, shingle_sets[len(pairs) :])
    ]
    return pairs.select(["doc_id", "leader"]).filter(pa.array(is_match)).columns


def _explode_shingles(minhash: MinHash, rows: pa.RecordBatch) -> list:
    shingle_sets = minhash.shingle_sets(rows["text"])
    sizes = np.array([len(s) for s in shingle_sets])
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingles = np.concatenate(shingle_sets).view(np.int64)
    return [
        rows["doc_id"].take(row_indices),
        rows["component_id"].take(row_indices),
        sizes[row_indices],
        shingles,
    ]


def _find_tile_links(minhash: MinHash, tile: pa.Table) -> pa.Table:
    shingle_sets = minhash.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(s) for s in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    distinct_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    # Append a sentinel code that matches no probe, so `reduceat` can start a sum at the end of the array.
    codes = np.append(codes, len(distinct_shingles))
    initial_labels = tile["component_id"].to_numpy()
    labels = initial_labels.copy()
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        in_probe = np.zeros(len(distinct_shingles) + 1, bool)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
        shared_counts = np.minimum(
            np.add.reduceat(in_probe[codes], offsets[:-1], dtype=np.int64), sizes
        )
        matched_labels = np.append(
            labels[minhash.alike(shared_counts, sizes[probe], sizes)], labels[probe]
        )
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    src, dst = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table({"one": src, "other": dst})
