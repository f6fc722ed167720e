"""Helpers for running NumPy and Arrow code over DataFrame partitions in size-bounded batches."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from typing import NamedTuple
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import deskbook
from deskbook.storage.files import FileSystemClient
from deskbook.storage.scratch import new_application_path

# Intermediate arrays are many times larger than the input text, so batches are halved until they fit or have one row.
MAX_BATCH_BYTES = 2 << 20

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        package_dir = Path(deskbook.__file__).parent
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_application_path(spark, 'package')}.zip"
        FileSystemClient(spark, path).create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's record batches. It yields any number of column lists matching `schema`."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield pa.record_batch(
                [
                    _to_arrow_array(*pair)
                    for pair in zip(columns, arrow_schema.types, strict=True)
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each record batch. It returns a list of columns matching `schema`."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def add_batch_columns(
    df: DataFrame, input_cols: Sequence[str], func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Append the row-aligned columns that `func` computes from `input_cols`, replacing columns of the same name."""
    added_schema = StructType.fromDDL(schema)
    column_names = [name.lower() for name in df.columns]
    input_indices = list(map(column_names.index, input_cols))
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in added_schema.names
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *added_schema]
    )
    return map_batches(
        df,
        lambda batch: [
            *map(batch.column, passthrough_indices),
            *func(*map(batch.column, input_indices)),
        ],
        output_schema,
    )


class WordBatch(NamedTuple):
    """Flattened words of a batch of texts. The words of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. A null text yields no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    values = token_lists.flatten()
    non_empty_mask = pc.binary_length(values).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy()
    return WordBatch(
        values.filter(non_empty_mask),
        offsets - np.searchsorted(np.flatnonzero(~non_empty_mask), offsets),
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to Arrow-style offsets: the start of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > MAX_BATCH_BYTES:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == data_type else values.cast(data_type)
    return pa.array(values, data_type)
