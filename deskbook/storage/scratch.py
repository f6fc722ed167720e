"""Intermediate tables stored in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators.parallel import run_in_parallel
from deskbook.storage.files import FileSystemClient
from deskbook.storage.parquet import parquet_writer

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, deleted when the current scope or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{purpose}-{uuid4().hex}"


def new_application_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory that lasts until the application ends, regardless of scope."""
    return f"{_get_application_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit, so they do not accumulate in a streaming job."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystemClient(spark, scope_dir).remove(scope_dir)


def resolve_output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory: `output_dir` if given, otherwise a new scratch path."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, "output")
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates lineage, avoids recomputation across consumers, and gives Spark accurate size statistics. Joins
    therefore broadcast the result only if it is under `spark.sql.autoBroadcastJoinThreshold`, and shuffle otherwise.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    parquet_writer(rows).save(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_nonempty(rows: DataFrame, purpose: str) -> DataFrame | None:
    """Materialize the DataFrame and return the result, or None if it is empty."""
    materialized_df = materialize(rows, purpose)
    return None if materialized_df.isEmpty() else materialized_df


def materialize_all(dfs: Sequence[DataFrame], purpose: str) -> list[DataFrame]:
    """Materialize several DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, *[partial(materialize, df, purpose) for df in dfs]
    )


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark).rstrip("/")
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    if cache_key not in _application_folders:
        app_dir = f"{checkpoint_dir}/deskbook-{uuid4().hex}"
        fs = FileSystemClient(spark, checkpoint_dir)
        fs.make_folder(app_dir)
        fs.remove_at_exit(app_dir)
        _application_folders[cache_key] = app_dir
    return _application_folders[cache_key]
