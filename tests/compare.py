"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deskbook.definitions import render_sql


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in the source directory."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    schema = pa.schema(
        [(field.name, field.type) for field in _stringify_list_columns(actual).schema]
    )
    sort_keys = [
        (name, "ascending")
        for name in sorted(schema.names, key=float_columns.__contains__)
    ]
    left, right = [
        _stringify_list_columns(table).cast(schema).sort_by(sort_keys)
        for table in (actual, expected)
    ]
    assert left.drop(float_columns).equals(right.drop(float_columns)), _format_row_diff(
        left.drop(float_columns), right.drop(float_columns)
    )
    for name in float_columns:
        assert left[name].is_null().equals(right[name].is_null()), name
        np.testing.assert_allclose(
            left[name].to_numpy(),
            right[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )


def assert_matches_definition(
    result: DataFrame, name: str, source_dir: str | Path
) -> None:
    assert_same_rows(result.toArrow(), run_sql(render_sql(name), source_dir))


def values(result: DataFrame, *columns: str) -> list:
    """Collect one column as a sorted list of values, or several columns as a sorted list of tuples."""
    return sorted(
        row[0] if len(columns) == 1 else tuple(row)
        for row in result.select(*columns).collect()
    )


def get_executed_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return result._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(result: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_records = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_records + (metric.get().value() if metric.isDefined() else 0)

    result.collect()
    plan = result._jdf.queryExecution().executedPlan()
    return count_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


class StageMetrics(NamedTuple):
    tasks: int
    shuffled_rows: int
    shuffled_bytes: int


def measure_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run the action and sum the metrics of all its stages, including those from other threads or streaming queries."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    action()
    # Skipped stages may already have been evicted from the status store.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id + 1, run_marker_stage()),
    )
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics = [
        (
            stage.numCompleteTasks(),
            stage.shuffleWriteRecords(),
            stage.shuffleWriteBytes(),
        )
        for stage in stages
    ]
    return StageMetrics(*map(sum, zip(*metrics)))


def _stringify_list_columns(table: pa.Table) -> pa.Table:
    """Convert list columns to strings so that Arrow can sort by them."""
    columns = [
        (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_list(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _format_row_diff(actual: pa.Table, expected: pa.Table) -> str:
    actual_rows, expected_rows = [
        Counter(str(list(row.values())) for row in table.to_pylist())
        for table in (actual, expected)
    ]
    unexpected = sorted(actual_rows - expected_rows)
    missing = sorted(expected_rows - actual_rows)
    return f"{len(unexpected)} surplus: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
