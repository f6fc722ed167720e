"""Column expressions shared by the operators, and helpers for passing input columns through them unchanged."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INPUT_PREFIX = "row_"


def prefix_input_columns(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, renaming the input columns to `row_<name>` to avoid name collisions."""
    combined = docs.select("*", *temp_columns.values())
    return combined.toDF(
        *[_INPUT_PREFIX + name for name in docs.columns], *temp_columns
    )


def restore_input_columns(prefixed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the input columns under their original names, followed by the result columns.

    A result column replaces any input column with the same name.
    """
    input_columns = [
        name.removeprefix(_INPUT_PREFIX)
        for name in prefixed_df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    passthrough_columns = [
        name for name in input_columns if name.lower() not in result_columns
    ]
    return prefixed_df.select(
        *[
            col(f"`{_INPUT_PREFIX}{name.replace('`', '``')}`").alias(name)
            for name in passthrough_columns
        ],
        *result_columns,
    )


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so the optimizer cannot inline them into later filters and lambdas."""
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` or a nested lambda references it multiple times."""
    return transform(array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_fraction(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is deterministic across reruns and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)
