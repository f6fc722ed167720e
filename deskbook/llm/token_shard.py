"""Reader and writer for the token shard file format. All numbers are little-endian.

frames   one zstandard frame per document, all compressed with the same dictionary
index    one INDEX_ENTRY_DTYPE record per document, in frame order
footer   dictionary SHA-256, document count (8 bytes), bytes per token id (1 byte), MAGIC
"""

import hashlib
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from deskbook.llm.batches import lengths_to_offsets

MAGIC = b"TOKZSTD1"
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_FOOTER = struct.Struct("<32sQB8s")


class ShardWriter:
    """Streams compressed frames to `sink`, buffering only the index until `finish` is called."""

    def __init__(
        self, sink: pa.NativeFile, dictionary: bytes, bytes_per_id: int, level: int
    ):
        self._sink, self._id_bytes = sink, bytes_per_id
        self._digest = hashlib.sha256(dictionary).digest()
        self._compressor = zstandard.ZstdCompressor(
            level, _load_dictionary(dictionary), write_checksum=True
        )
        self._entries: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, serialized_docs: Sequence[bytes]) -> None:
        frames = [self._compressor.compress(doc) for doc in serialized_docs]
        entries = np.empty(len(frames), INDEX_ENTRY_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
        entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        entries["size"] = [len(frame) for frame in frames]
        entries["offset"] = self._sink.tell() + lengths_to_offsets(entries["size"])[:-1]
        entries["n_tokens"] = [len(doc) // self._id_bytes for doc in serialized_docs]
        self._sink.write(b"".join(frames))
        self._entries.append(entries)

    def finish(self) -> np.ndarray:
        """Write the index and the footer, and return the index."""
        index = np.concatenate(self._entries)
        self._sink.write(
            index.tobytes()
            + _FOOTER.pack(self._digest, len(index), self._id_bytes, MAGIC)
        )
        return index


class ShardReader:
    """Reads the `index` at once, and frames on demand. Refuses a file that is cut short or needs another dictionary."""

    def __init__(self, source: pa.NativeFile, dictionary: bytes):
        footer_offset = max(source.size() - _FOOTER.size, 0)
        footer = source.read_at(_FOOTER.size, footer_offset)
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        digest, n_documents, bytes_per_id, _ = _FOOTER.unpack(footer)
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(
                f"the shard was compressed with another dictionary, {digest.hex()}"
            )
        index_size = n_documents * INDEX_ENTRY_DTYPE.itemsize
        self.index = np.frombuffer(
            source.read_at(index_size, footer_offset - index_size), INDEX_ENTRY_DTYPE
        )
        self._source = source
        self._dtype = np.dtype(f"<u{bytes_per_id}")
        self._decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))

    def read(self, entries: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of one or more contiguous documents, using a single read."""
        offsets = lengths_to_offsets(entries["size"]).tolist()
        frames = self._source.read_at(offsets[-1], int(entries["offset"][0]))
        serialized_docs = [
            self._decompressor.decompress(frames[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return np.frombuffer(b"".join(serialized_docs), self._dtype)


def train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a zstandard dictionary. Return empty bytes (no dictionary) if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
