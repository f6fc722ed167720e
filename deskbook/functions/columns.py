"""Helpers for building column lists and SQL expressions."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def aliased_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Return `expression AS name` for each entry, for use in `selectExpr`."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns, for use in `agg` and `groupBy`."""
    return [expr(expression) for expression in aliased_exprs(expressions)]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return named_columns(**{name: f"sum({name})" for name in names})


def all_not_null(*names: str) -> str:
    """Build a predicate that is true if all the columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in names)


def null_safe_join_condition(
    join_keys: Iterable[str], left_alias: str, right_alias: str
) -> str:
    """Build a null-safe equi-join condition between two table aliases."""
    return " AND ".join(
        f"{left_alias}.{key} <=> {right_alias}.{key}" for key in join_keys
    )


def quoted(text: str) -> str:
    """Escape and quote arbitrary text as a Spark SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an IN predicate over string values, or `false` if `values` is empty."""
    literals = ", ".join(map(quoted, sorted(set(values))))
    return f"{expression} IN ({literals})" if literals else "false"


def concat_true_names(conditions: Mapping[str, str]) -> str:
    """Build an expression that lists the names of the true conditions, in order and comma-separated."""
    return f"concat_ws(',', {', '.join(f'if({condition}, {quoted(name)}, NULL)' for name, condition in conditions.items())})"


def create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame of config records as a literal in the query plan, so that it needs no Python worker."""
    rows = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows))
