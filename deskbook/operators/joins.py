"""Joins on potentially skewed keys. None forces a broadcast; Spark only broadcasts a side below its size threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskbook.functions.columns import null_safe_join_condition

_UNCOALESCED_PARTITION_LIMIT = 1_000_000


def skew_aware_join(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate grouped by the join keys, allowing adaptive query execution (AQE) to split skewed partitions.

    Spark would otherwise reuse the aggregate's partitioning for the join, which prevents skew splitting. Coalescing to
    more than the current partition count moves no data itself, but gives the aggregate a separate shuffle for the join.
    """
    return df.join(
        aggregated_df.coalesce(_UNCOALESCED_PARTITION_LIMIT), list(keys), how
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose non-null key appears in `other_df`, which may contain duplicate keys."""
    return skew_aware_join(
        df, other_df.select(*keys).distinct(), keys, "left_semi"
    ).select(*df.columns)


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is among the distinct keys in `keys_df`, using null-safe equality."""
    return df.alias("own").join(
        keys_df.alias("listed"),
        expr(null_safe_join_condition(keys, "own", "listed")),
        "left_semi",
    )


def null_safe_anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not among the distinct keys in `keys_df`, using null-safe equality."""
    return df.alias("own").join(
        keys_df.alias("listed"),
        expr(null_safe_join_condition(keys, "own", "listed")),
        "left_anti",
    )
