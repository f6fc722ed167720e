"""On-disk storage for token ids, with each document compressed independently using a shared zstandard dictionary.

A store is a folder containing the `dictionary` file, the shard files under `shards`, and a Parquet `manifest` table
that lists the shards in order. Each task attempt writes to unique file names, and the manifest references only files
from attempts that Spark committed, so a lost executor leaves at most an orphan file.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    lit,
    spark_partition_id,
    xxhash64,
)

from deskbook.llm.batches import MAX_BATCH_BYTES, map_partitions, lengths_to_offsets
from deskbook.llm.rows import hash_fraction
from deskbook.llm.token_shard import ShardReader, ShardWriter, train_dictionary
from deskbook.llm.tokenizing import TextEncoder
from deskbook.operators.skew import get_shuffle_partitions
from deskbook.storage.files import FileSystemClient

_SHARD_SCHEMA = "part int, file_no int, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class TokenStore:
    """A token store rooted at `folder`, which must be accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSystemClient(spark, folder)
        self.folder = self._files.qualified(folder)

    def write(
        self,
        docs_df: DataFrame,
        encoder: TextEncoder,
        shard_bytes: int = 256 << 20,
        dictionary_bytes: int = 110 << 10,
        level: int = 3,
        max_sample_docs: int = 1000,
        max_sample_chars: int = 4096,
    ) -> None:
        """Tokenize each text in full and write the token ids in ascending doc_id order. Fails if the store exists.

        The dictionary mainly benefits short documents, so it is trained on a hash-based sample of up to
        `max_sample_docs` texts of at most `max_sample_chars` characters. The sample affects only file size.

        A null or empty text is stored as just the end token. Null doc_ids sort last. Rows with duplicate doc_ids are
        all stored, ordered by text hash. Other columns are dropped. An empty input produces a store with no shards.
        """
        texts_df = docs_df.select(col("doc_id").cast("long"), "text")
        sample = _sample_texts(texts_df, max_sample_docs, max_sample_chars)
        dictionary = train_dictionary(encoder.encode(sample), dictionary_bytes, level)
        self._files.create(f"{self.folder}/dictionary", dictionary)
        self._files.make_folder(f"{self.folder}/shards")

        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        broadcast_encoder = self._spark.sparkContext.broadcast(encoder)
        write_partition = partial(
            _write_shards,
            self.folder,
            broadcast_encoder,
            dictionary,
            level,
            shard_bytes,
        )
        shards_df = map_partitions(
            sorted_df.withColumn("part", spark_partition_id()),
            write_partition,
            _SHARD_SCHEMA,
        )
        metadata_columns = {
            "start": F.sum("n_tokens").over(Window.orderBy("part", "file_no"))
            - col("n_tokens"),
            "dictionary_sha256": lit(hashlib.sha256(dictionary).hexdigest()),
            "tokenizer_sha256": lit(encoder.sha256),
            "end_id": lit(encoder.end_id),
        }
        shards_df.withColumns(metadata_columns).write.parquet(f"{self.folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return one row per shard with its file name, doc_id range, counts and global token offset (`start`)."""
        return self._spark.read.parquet(f"{self.folder}/manifest")

    def read(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
        shards_df = (
            self.manifest()
            .select("file", "start")
            .repartition(get_shuffle_partitions(self._spark), "file")
        )
        return map_partitions(
            shards_df,
            partial(_read_shards, self.folder, self._dictionary()),
            _DOCUMENT_SCHEMA,
        )

    def fetch(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this doc_id, or raise KeyError if there is none.

        Reads only one shard index and one frame.
        """
        candidates_df = self.manifest().filter(
            lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
        )
        for shard in candidates_df.orderBy("start").take(1):
            fs, path = _resolve_path(self.folder, shard.file)
            with fs.open_input_file(path) as source:
                reader = ShardReader(source, self._dictionary())
                matches = reader.index[
                    (reader.index["doc_id"] == doc_id) & reader.index["has_id"]
                ]
                if len(matches):
                    return reader.read(matches[:1])
        raise KeyError(doc_id)

    def _dictionary(self) -> bytes:
        return self._files.read(f"{self.folder}/dictionary")


def _sample_texts(texts_df: DataFrame, sample_size: int, max_chars: int) -> pa.Array:
    fraction = 2 * sample_size / max(texts_df.count(), 1)
    sampled_df = texts_df.select(
        hash_fraction(0, "doc_id").alias("draw"), "text"
    ).filter(col("draw") < fraction)
    short_df = (
        sampled_df.filter(length("text").between(1, max_chars))
        .orderBy("draw", "text")
        .limit(sample_size)
    )
    return pa.array([row.text for row in short_df.collect()], pa.string())


def _resolve_path(folder: str, file_name: str) -> tuple[FileSystem, str]:
    """Return a shard's PyArrow file system and path, converting Hadoop-style local and S3 URIs."""
    return FileSystem.from_uri(
        f"{folder.removeprefix('file:').replace('s3a://', 's3://', 1)}/shards/{file_name}"
    )


def _write_shards(
    folder: str,
    encoder: Broadcast,
    dictionary: bytes,
    level: int,
    shard_bytes: int,
    slices: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    for file_no, first_batch in enumerate(slices):
        partition_id = first_batch["part"][0].as_py()
        file_name = f"{partition_id:06d}-{file_no:04d}-{uuid4().hex}.tokens"
        fs, path = _resolve_path(folder, file_name)
        with fs.open_output_stream(path) as sink:
            writer = ShardWriter(sink, dictionary, encoder.value.dtype.itemsize, level)
            for batch in chain([first_batch], slices):
                writer.add(batch["doc_id"], encoder.value.encode(batch["text"]))
                if sink.tell() >= shard_bytes:
                    break
            index = writer.finish()
        doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
        yield [
            [partition_id],
            [file_no],
            [file_name],
            doc_ids[:1],
            doc_ids[-1:],
            [len(index)],
            [int(index["n_tokens"].sum())],
        ]


def _read_shards(
    folder: str, dictionary: bytes, slices: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in slices):
        fs, path = _resolve_path(folder, shard["file"])
        with fs.open_input_file(path) as source:
            reader = ShardReader(source, dictionary)
            starts = lengths_to_offsets(reader.index["n_tokens"])[:-1]
            split_points = np.flatnonzero(np.diff(starts * 4 // MAX_BATCH_BYTES)) + 1
            for entries, batch_starts in zip(
                np.split(reader.index, split_points), np.split(starts, split_points)
            ):
                token_ids = np.split(
                    reader.read(entries).astype("<u4"),
                    batch_starts[1:] - batch_starts[0],
                )
                doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
                n_tokens = entries["n_tokens"].astype(np.int64)
                yield [
                    doc_ids,
                    shard["start"] + batch_starts,
                    n_tokens,
                    [ids.tobytes() for ids in token_ids],
                ]
