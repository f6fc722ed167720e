"""Detect skewed groups and duplicate keys that need special handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskbook.functions.columns import named_columns
from deskbook.storage.scratch import materialize, materialize_if_nonempty

# Groups above this row count are sorted across multiple tasks.
MAX_GROUP_ROWS = 50_000

# Expected sample size for a group at the limit, large enough that a group twice the limit is reliably detected.
_ROWS_PER_ESTIMATE = 200


def hot_groups(
    df: DataFrame, keys: Sequence[str], limit: int | None = None, **conditions: str
) -> DataFrame | None:
    """Return the keys of groups estimated to exceed `limit` rows (default MAX_GROUP_ROWS), or None if there are none.

    Each entry in `conditions` adds a column with the estimated number of matching rows. Estimates only select between
    equivalent query plans, and are materialized so that all consumers see the same values.
    """
    limit = limit or MAX_GROUP_ROWS
    fraction = min(1.0, _ROWS_PER_ESTIMATE / limit)
    estimate_exprs = {
        name: f"count_if({condition}) / {fraction}D"
        for name, condition in (conditions | {"group_rows": "true"}).items()
    }
    group_sizes = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(*named_columns(**estimate_exprs))
    )
    return materialize_if_nonempty(
        group_sizes.filter(f"group_rows > {limit}"), "hot-groups"
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Return duplicate keys with exact row counts in `count_col`, materialized so that Spark has size statistics."""
    return materialize(
        df.groupBy(*keys)
        .agg(*named_columns(**{count_col: "count(*)"}))
        .filter(f"{count_col} > 1"),
        "repeated-keys",
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops adaptive query execution from coalescing a small but compute-heavy shuffle.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
