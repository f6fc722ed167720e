"""Data catalog of the published models for downstream consumers."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from deskbook.operators.parallel import run_in_parallel
from deskbook.plans.models import LAYERS, MARTS, MODELS
from deskbook.plans.warehouse import PublishedModels
from deskbook.storage.scratch import materialize


def describe_models(published: PublishedModels) -> DataFrame:
    """Return one row per model column with its ordinal position, data type, row count and null count.

    Marts are small but expensive to compute, so those that other models depend on are cached during profiling.
    """

    def profile_model(name: str) -> DataFrame:
        model = published.model(name)
        df = published.sql(f"SELECT * FROM {name}")
        column_stats_sql = ", ".join(
            f"struct({position} AS column_no, '{column}' AS column_name, '{data_type}' AS data_type, "
            f"count(*) AS row_count, count(*) - count({column}) AS null_rows)"
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        )
        return df.selectExpr(f"array({column_stats_sql}) AS columns").selectExpr(
            f"'{LAYERS.index(model.layer) + 1:02d}_{model.layer}' AS schema_name",
            f"'{name}' AS model_name",
            f"'{model.stored_as}' AS stored_as",
            "inline(columns)",
        )

    profiles = run_in_parallel(
        published.spark, *[partial(profile_model, name) for name in MODELS]
    )
    dependencies = {
        dependency for name in MODELS for dependency in published.model(name).reads
    }
    cached_marts = [
        published.read(name).persist()
        for name in dependencies
        if published.model(name).layer == MARTS
    ]
    try:
        return materialize(reduce(DataFrame.union, profiles), "model-catalog")
    finally:
        for df in cached_marts:
            df.unpersist()
