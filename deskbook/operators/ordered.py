"""Skew-aware window functions for groups of any size.

Spark sorts each window group in a single task, so skewed groups are range-partitioned into slices that are contiguous
in sort order. The window runs per slice, and one aggregate row per slice carries state across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskbook.functions.columns import (
    aliased_exprs,
    named_columns,
    null_safe_join_condition,
)
from deskbook.operators.joins import null_safe_semi_join, null_safe_anti_join
from deskbook.operators.skew import hot_groups
from deskbook.storage.scratch import materialize

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class WindowFunction:
    """A function of value `{x}` over window `{w}`, defined as four SQL templates so it can be evaluated across slices."""

    per_row: str
    per_slice: str
    across_slices: str
    combined: str

    def __init__(self, value: str):
        self.value = value


class RunningSum(WindowFunction):
    """Cumulative sum of a non-null value, including the current row."""

    per_row = f"sum({{x}}) OVER ({{w}} {_CUMULATIVE_FRAME})"
    per_slice = "sum({x})"
    across_slices = f"sum({{x}}) OVER ({{w}} {_PRECEDING_FRAME})"
    combined = "{own} + coalesce({carried}, 0)"


class GroupTotal(WindowFunction):
    """Sum of a value over the entire group."""

    per_row = across_slices = f"sum({{x}}) OVER ({{w}} {_UNBOUNDED_FRAME})"
    per_slice = "sum({x})"
    combined = "{carried}"


class LastNonNull(WindowFunction):
    """Last non-null value up to and including the current row (forward fill)."""

    per_row = f"last({{x}}, true) OVER ({{w}} {_CUMULATIVE_FRAME})"
    per_slice = "max_by({x}, struct({order})) FILTER (WHERE {x} IS NOT NULL)"
    across_slices = f"last({{x}}, true) OVER ({{w}} {_PRECEDING_FRAME})"
    combined = "coalesce({own}, {carried})"


class NextValue(WindowFunction):
    """Value of the next row (lead), or null for the last row in a group. Input values must be non-null."""

    per_row = across_slices = "lead({x}) OVER ({w})"
    per_slice = "min_by({x}, struct({order}))"
    combined = "coalesce({own}, {carried})"


# Called as over(df, order, name=function, ...). Adds one column per window function, named after its keyword.
WindowFn = Callable[..., DataFrame]


def apply_skew_aware_windows(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, WindowFn], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Run `transform(df, over)` with standard windows for regular groups and range-partitioned ones for skewed groups.

    `like` is an optional proxy for skew detection: it has similar group sizes but is cheaper to read than `df`.
    """

    def apply_standard(
        subset_df: DataFrame, order: Sequence[str], **functions: WindowFunction
    ) -> DataFrame:
        return subset_df.selectExpr(
            "*", *aliased_exprs(_build_window_exprs(keys, order, functions))
        )

    def apply_partitioned(
        subset_df: DataFrame, order: Sequence[str], **functions: WindowFunction
    ) -> DataFrame:
        return _apply_partitioned_windows(
            _add_range_partition_id(subset_df, keys, order), keys, order, functions
        ).drop("slice")

    hot_keys = hot_groups(df if like is None else like, keys)
    if hot_keys is None:
        return transform(df, apply_standard)
    return transform(
        null_safe_anti_join(df, hot_keys, keys), apply_standard
    ).unionByName(transform(null_safe_semi_join(df, hot_keys, keys), apply_partitioned))


def _add_range_partition_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as `slice`. Ties can be split across partitions.

    The result is materialized because a retry could choose different partition boundaries.
    """
    indexed_df = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS tie_break"), "hot-rows"
    )
    partitioned_df = indexed_df.repartitionByRange(*keys, *order, "tie_break")
    return materialize(
        partitioned_df.selectExpr(*df.columns, "spark_partition_id() AS slice"),
        "slices",
    )


def _apply_partitioned_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, WindowFunction],
) -> DataFrame:
    slice_key = [*keys, "slice"]
    slice_aggs = {
        name: f.per_slice.format(x=f.value, order=", ".join(order))
        for name, f in functions.items()
    }
    carry_exprs = {
        name: f.across_slices.format(x=name, w=_build_window_spec(keys, ["slice"]))
        for name, f in functions.items()
    }
    carry_df = (
        df.groupBy(*slice_key)
        .agg(*named_columns(**slice_aggs))
        .selectExpr(*slice_key, *aliased_exprs(carry_exprs))
    )
    joined_df = df.alias("own").join(
        carry_df.alias("carried"),
        expr(null_safe_join_condition(slice_key, "own", "carried")),
    )
    joined_df = joined_df.selectExpr(
        "own.*", *[f"carried.{name} AS carried_{name}" for name in functions]
    )
    local_exprs = _build_window_exprs(slice_key, order, functions)
    result_exprs = {
        name: f.combined.format(own=local_exprs[name], carried=f"carried_{name}")
        for name, f in functions.items()
    }
    return joined_df.selectExpr(*df.columns, *aliased_exprs(result_exprs))


def _build_window_exprs(
    keys: Sequence[str], order: Sequence[str], functions: Mapping[str, WindowFunction]
) -> dict[str, str]:
    return {
        name: f.per_row.format(x=f.value, w=_build_window_spec(keys, order))
        for name, f in functions.items()
    }


def _build_window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
