"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
    xxhash64,
)

from deskbook.llm.rows import (
    with_columns_once,
    restore_input_columns,
    prefix_input_columns,
    hash_fraction,
    word_count,
)
from deskbook.storage.scratch import materialize

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_PARTITION_STRIDE = 1 << 33


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition of a data mixture.

    `weights` maps source names to weights, with 0 for unlisted sources. A sequence is instead assigned round-robin to
    the sources in code point order, nulls last. The total target is `budget` times the corpus word count, split by
    weight. Each source is capped at `max_epochs` times its own word count, and the excess is redistributed by weight.

    Sampling variance is significant for small sources, so each source evaluates `tries` consecutive seeds starting at
    `seed` and uses the one whose sampled word count is closest to its target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    tries: int = 16

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_epochs) < 0
            or self.tries < 1
        ):
            raise ValueError(
                "a mixture needs weights and a try, and none of its numbers may be negative"
            )


def resample_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Replicate each row by its count from `compute_copy_counts`, returning only the input columns."""
    sampled_df = _add_copy_counts(docs, mixture).filter("copies > 0")
    return restore_input_columns(
        sampled_df.selectExpr("*", "explode(sequence(1, copies))")
    )


def compute_copy_counts(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size`, `target` and `rate`, and its number of `copies`.

    A row gets floor(rate) copies, plus one if a seeded hash of its id and text is below the rate's fractional part.

    A null source is treated as a separate source. Null or blank text has size 0 and is sampled normally, but a source
    with no words has rate 0. Null ids are hashed like any other value. Duplicate rows are all counted and get the same
    number of copies.
    """
    return restore_input_columns(
        _add_copy_counts(docs, mixture),
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def compute_sampling_rates(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Materialize one row per `source` with its `source_size` and `target` in words, `weight`, `rate` and `seed`."""
    doc_sizes_df = materialize(
        docs.select(
            "source", _document_size().alias("size"), _document_hash().alias("identity")
        ),
        "sizes",
    )
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = materialize(
        _assign_source_weights(source_sizes_df, mixture.weights), "source-weights"
    )
    words_per_weight = _solve_words_per_weight(sources_df, mixture)
    target = least(
        col("weight") * words_per_weight, col("source_size") * float(mixture.max_epochs)
    )
    rates_df = sources_df.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )

    seeds = [lit(mixture.seed + offset).cast("long") for offset in range(mixture.tries)]
    abs_errors = array(
        *[
            F.abs(F.sum(col("size") * _sample_copy_count(seed)) - col("target"))
            for seed in seeds
        ]
    )
    best_seed = mixture.seed + array_position(abs_errors, array_min(abs_errors)) - 1
    joined_df = doc_sizes_df.withColumnRenamed("source", "name").join(
        rates_df, expr("name <=> source")
    )
    return materialize(
        joined_df.groupBy(*rates_df.columns).agg(best_seed.alias("seed")), "rates"
    )


def _add_copy_counts(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    prefixed_df = prefix_input_columns(
        docs, size=_document_size(), identity=_document_hash()
    )
    joined_df = prefixed_df.join(
        compute_sampling_rates(docs, mixture), expr("row_source <=> source")
    )
    return with_columns_once(joined_df, copies=_sample_copy_count(col("seed")))


def _document_size() -> Column:
    return word_count(col("text"))


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _sample_copy_count(seed: Column) -> Column:
    base_copies = floor("rate")
    return (
        base_copies
        + (hash_fraction(seed, "identity") < col("rate") - base_copies).cast("long")
    ).cast("int")


def _assign_source_weights(
    sizes_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sizes_df.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        return (
            sizes_df.join(weights_df, expr("source <=> name"), "left")
            .drop("name")
            .fillna(0.0, "weight")
        )
    weight_array = lit([float(weight) for weight in weights])
    return _rank_sources(sizes_df).select(
        *sizes_df.columns,
        weight_array[(col("rank") % len(weights)).cast("int")].alias("weight"),
    )


def _rank_sources(sizes_df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` by source. To scale to many sources, the global window sees only one row per partition."""
    sorted_df = sizes_df.orderBy(asc_nulls_last("source")).withColumn(
        "place", monotonically_increasing_id()
    )
    indexed_df = materialize(sorted_df, "sources").withColumn(
        "part", expr(f"place div {_PARTITION_STRIDE}")
    )
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = (
        indexed_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    return indexed_df.join(offsets_df, "part").withColumn(
        "rank", col("earlier") + col("place") % _PARTITION_STRIDE
    )


def _solve_words_per_weight(sources_df: DataFrame, mixture: MixtureConfig) -> float:
    """Solve for words per unit of weight by water-filling: increase it until uncapped sources use the remaining budget."""
    words_per_weight = 0.0
    cap = col("source_size") * float(mixture.max_epochs)
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * float(mixture.budget) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_estimate = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
