"""Table partitioning strategies, defined as SQL expressions that map each row to an integer partition ID."""

import re

from pyspark.sql import SparkSession

BUCKETS_SETTING = "spark.deskbook.buckets"


def hash_partition_expr(spark: SparkSession, *columns: str) -> str:
    """Return an expression that hash-partitions rows by the given columns or SQL expressions.

    The bucket count comes from `BUCKETS_SETTING` and defaults to one per core. A table keeps its initial bucket count.
    """
    num_buckets = int(
        spark.conf.get(BUCKETS_SETTING, None) or spark.sparkContext.defaultParallelism
    )
    return f"pmod(xxhash64({', '.join(columns)}), {num_buckets})"


def get_bucket_count(partition_expr: str) -> int | None:
    """Return the bucket count of a `hash_partition_expr` expression, or None for other (unbounded) strategies."""
    match = re.fullmatch(r"pmod\(xxhash64\(.*\), (\d+)\)", partition_expr)
    return int(match[1]) if match else None


def date_partition_expr(date_column: str, days: int = 1) -> str:
    """Return an expression that partitions rows into intervals of `days` days. The date must not be null."""
    return f"unix_date({date_column}) div {days}"


def utc_day_partition_expr(timestamp_column: str) -> str:
    """Return an expression that partitions by UTC day in any session time zone. The timestamp must not be null."""
    return f"unix_seconds({timestamp_column}) div 86400"
