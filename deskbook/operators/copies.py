"""Exact deduplication, optimized for wide tables with few duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskbook.operators.joins import null_safe_anti_join
from deskbook.operators.sieve import BloomFilter
from deskbook.operators.skew import find_duplicate_keys


def deduplicate_rows(
    df: DataFrame, keys: Sequence[str], existing_df: DataFrame | None = None
) -> DataFrame:
    """Return distinct rows, excluding those in `existing_df`, which must itself be distinct. Comparisons are null-safe.

    Duplicate rows also share their `keys`, so only the key columns are shuffled first, followed by the full rows for
    keys that occur more than once.
    """
    all_keys = (
        df.select(*keys)
        if existing_df is None
        else df.select(*keys).union(existing_df.select(*keys))
    )
    duplicate_key_filter = BloomFilter(find_duplicate_keys(all_keys, keys), keys)
    deduplicated_df = duplicate_key_filter.listed(df).distinct()
    if existing_df is not None:
        deduplicated_df = null_safe_anti_join(
            deduplicated_df, duplicate_key_filter.listed(existing_df), df.columns
        )
    return duplicate_key_filter.unlisted(df).union(deduplicated_df)
