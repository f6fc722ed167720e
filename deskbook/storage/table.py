"""A versioned Parquet table with atomic commits and partition-level reads and updates.

A plain Parquet overwrite deletes the old data before writing, and a plain append duplicates rows when a batch is
replayed. Here each write goes to a new folder and is then published by a small commit file listing the folders and
partitions that make up the table. Data files are immutable. A table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskbook.functions.columns import sum_columns
from deskbook.operators.joins import null_safe_anti_join
from deskbook.operators.sieve import BloomFilter
from deskbook.storage.files import FileSystemClient
from deskbook.storage.parquet import MAX_OPEN_FILES, parquet_writer, write_partitioned
from deskbook.storage.partitions import get_bucket_count, hash_partition_expr
from deskbook.storage.scratch import materialize

log = logging.getLogger(__name__)

# Tiered compaction merges this many append folders of the same tier into one. Data written by `replace` is excluded.
MERGED_AT_ONCE = 16
# A writer deletes folders it created once they have been unreferenced for this many commits.
RETAINED_VERSIONS = 100


class _Folder(NamedTuple):
    name: str
    partitions: list[int]
    appends: int = 0

    def without(self, partitions: Collection[int]) -> "_Folder":
        return self._replace(
            partitions=sorted(set(self.partitions).difference(partitions))
        )


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    progress: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    partition: str | None = None
    folders: list[_Folder] = field(default_factory=list)
    # Folders containing the keys this commit may have changed. None if any row may have changed.
    changed_keys: list[str] | None = None

    def has_reached(self, progress: Mapping[str, int]) -> bool:
        return bool(progress) and all(
            self.progress.get(name, -1) >= offset for name, offset in progress.items()
        )


class Table:
    """A Parquet table at `path`. Tables with a `key` support upserts; others support appends. Keys need not be unique.

    `partition` is an expression from the `partitions` module. For a keyed table it must be derived from the key, and
    defaults to the key's hash. Writes accept input offsets as keyword arguments, such as `batch=7`. Offsets are
    committed atomically with the data, so an append or upsert whose offsets were already reached is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._partition = partition or (
            hash_partition_expr(spark, *key) if key else None
        )
        self._files = FileSystemClient(spark, path)
        self._known = _Commit()
        self._last_used: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits so far."""
        return self._latest().version

    @property
    def progress(self) -> dict[str, int]:
        return self._latest().progress

    def exists(self) -> bool:
        return self.version > 0

    def has_reached(self, **progress: int) -> bool:
        return self._latest().has_reached(progress)

    def read(self) -> DataFrame:
        """Return a snapshot of the latest commit. Later writes do not affect the returned DataFrame."""
        return self._rows(self._latest())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` map to (partition pruning)."""
        latest = self._latest()
        return self._rows(latest, _collect_partition_ids(df, latest))

    def only_upserted_since(self, version: int) -> bool:
        """Return whether every commit after `version` tracks its changed keys, so `changes_since` skips a full diff."""
        return all(
            self._load(v).changed_keys is not None
            for v in range(version + 1, self.version + 1)
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the (removed, added) rows between `version` and the current version.

        If all intervening writes were upserts, only rows with the upserted keys are compared.
        """
        base, latest = self._load(version), self._latest()
        before_df, after_df = self._rows(_diff_commits(latest, base)), self._rows(
            _diff_commits(base, latest)
        )
        if base.folders == latest.folders:
            return before_df, after_df
        key_folders = [
            self._load(v).changed_keys for v in range(version + 1, latest.version + 1)
        ]
        if None not in key_folders:
            key_dfs = [
                self.spark.read.parquet(f"{self.path}/{name}")
                for names in key_folders
                for name in names
            ]
            before_df, after_df = map(
                BloomFilter(reduce(DataFrame.union, key_dfs), latest.key).listed,
                (before_df, after_df),
            )
        signed_df = before_df.selectExpr("*", "-1L AS copies_gained").union(
            after_df.selectExpr("*", "1L")
        )
        net_df = (
            signed_df.groupBy(*before_df.columns)
            .agg(*sum_columns(["copies_gained"]))
            .filter("copies_gained != 0")
        )
        changes_df = materialize(net_df, "changes").selectExpr(
            "*", "explode(sequence(1L, abs(copies_gained))) AS copy_gained"
        )
        removed_df, added_df = (
            changes_df.filter(f"copies_gained {op} 0").select(*before_df.columns)
            for op in "<>"
        )
        return removed_df, added_df

    def replace(self, df: DataFrame, **progress: int) -> DataFrame:
        """Overwrite the table with `df` and return the new snapshot."""
        empty_commit = _Commit(
            self.version, {}, df.schema.jsonValue(), self.key, self._partition
        )
        self._save(empty_commit, [self._write(df, empty_commit)], progress)
        return self.read()

    def append(self, df: DataFrame, **progress: int) -> None:
        """Append rows to an unkeyed table, compacting earlier appends as needed."""
        if latest := self._to_change(df, progress):
            folders = [*latest.folders, self._write(df, latest, appends=1)]
            while [folder.appends for folder in folders[-MERGED_AT_ONCE:]] == [
                folders[-1].appends
            ] * MERGED_AT_ONCE:
                tier_df = self._rows(replace(latest, folders=folders[-MERGED_AT_ONCE:]))
                compacted_folder = self._write(
                    tier_df, latest, MERGED_AT_ONCE * folders[-1].appends, compact=True
                )
                folders[-MERGED_AT_ONCE:] = [compacted_folder]
            self._save(latest, folders, progress)

    def upsert(
        self, df: DataFrame, keys: DataFrame | None = None, **progress: int
    ) -> None:
        """Insert `df`, replacing all existing rows with the same keys. Only the affected partitions are rewritten.

        Pass `keys` to also delete any of those keys that have no rows in `df`.
        """
        if latest := self._to_change(df, progress):
            df = materialize(df, "upserted")
            keys = (
                df.select(*self.key)
                if keys is None
                else df.select(*self.key).union(keys.select(*self.key))
            )
            if affected_partitions := _collect_partition_ids(keys, latest):
                key_folder, keys = self._write_keys(keys.distinct(), latest)
                candidates_df, unchanged_df = BloomFilter(keys, self.key).sift(
                    self._rows(latest, affected_partitions)
                )
                merged_df = null_safe_anti_join(
                    candidates_df, keys, self.key
                ).unionByName(df)
                new_folder = self._write(
                    merged_df, latest, kept=unchanged_df, compact=True
                )
                retained_folders = [
                    folder.without(affected_partitions) for folder in latest.folders
                ]
                self._save(
                    latest, [*retained_folders, new_folder], progress, [key_folder]
                )
            elif progress:
                self.mark(**progress)

    def mark(self, **progress: int) -> None:
        """Commit offsets without changing any data."""
        latest = self._latest()
        self._save(latest, latest.folders, progress, [])

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or failed writes. They are safe to delete while no job uses the table."""
        latest = self._latest()
        referenced = {
            "commits",
            *(folder.name for folder in latest.folders),
            *(latest.changed_keys or []),
        }
        return [
            f"{self.path}/{name}"
            for name in self._files.names(self.path)
            if name not in referenced
        ]

    def _to_change(self, df: DataFrame, progress: dict[str, int]) -> _Commit | None:
        """Return the base commit for a write, or None if the write has already been committed.

        If the table does not exist yet, create it from `df` and return None.
        """
        latest = self._latest()
        if not latest.version:
            self.replace(df, **progress)
            return None
        if latest.key != self.key:
            raise ValueError(f"{self.path} has the key {latest.key}, not {self.key}")
        return None if latest.has_reached(progress) else latest

    def _rows(
        self, commit: _Commit, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        paths = [
            (
                f"{self.path}/{folder.name}/partition={partition_id}"
                if commit.partition
                else f"{self.path}/{folder.name}"
            )
            for folder in commit.folders
            for partition_id in folder.partitions
            if partition_ids is None or partition_id in partition_ids
        ]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def _write(
        self,
        df: DataFrame,
        commit: _Commit,
        appends: int = 0,
        kept: DataFrame | None = None,
        compact: bool = False,
    ) -> _Folder:
        """Write a new data folder, shuffling only if the partition count is high or unbounded, or `compact` is set.

        `kept` rows are read directly from the table's existing partitions, so they are never shuffled.
        """
        name, partitions = f"data-{uuid4().hex}", [0]
        if commit.partition:
            partition_expr = f"{commit.partition} AS partition"
            num_buckets = get_bucket_count(commit.partition)
            within_open_file_limit = (
                num_buckets is not None and num_buckets <= MAX_OPEN_FILES
            )
            output_df = df.selectExpr("*", partition_expr)
            if compact or not within_open_file_limit:
                output_df = output_df.hint("rebalance", "partition")
            if kept is not None:
                output_df = output_df.unionByName(kept.selectExpr("*", partition_expr))
            if within_open_file_limit:
                write_partitioned(output_df, "partition", f"{self.path}/{name}")
            else:
                parquet_writer(output_df).partitionBy("partition").save(
                    f"{self.path}/{name}"
                )
            partitions = [
                int(entry.removeprefix("partition="))
                for entry in self._files.names(f"{self.path}/{name}")
            ]
        else:
            parquet_writer(df).save(f"{self.path}/{name}")
        self._last_used[name] = commit.version
        return _Folder(name, partitions, appends)

    def _write_keys(self, keys: DataFrame, commit: _Commit) -> tuple[str, DataFrame]:
        """Write the keys to a new folder and return its name and a DataFrame that reads from it."""
        name = f"keys-{uuid4().hex}"
        parquet_writer(keys).save(f"{self.path}/{name}")
        self._last_used[name] = commit.version
        return name, self.spark.read.schema(keys.schema).parquet(f"{self.path}/{name}")

    def _save(
        self,
        base: _Commit,
        folders: list[_Folder],
        progress: dict[str, int],
        changed_keys: list[str] | None = None,
    ) -> None:
        version, folders = base.version + 1, [
            folder for folder in folders if folder.partitions
        ]
        progress = base.progress | progress
        commit = replace(
            base,
            version=version,
            progress=progress,
            folders=folders,
            changed_keys=changed_keys,
        )
        self._files.create_text(self._commit_path(version), json.dumps(asdict(commit)))
        log.info("%s is at version %d", self.path, version)
        self._last_used |= {
            folder.name: version for folder in folders if folder.name in self._last_used
        }
        for name in [
            name
            for name, last_used in self._last_used.items()
            if last_used < version - RETAINED_VERSIONS
        ]:
            del self._last_used[name]
            self._files.remove(f"{self.path}/{name}")

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search from the cached one, to avoid listing the commit directory."""
        version, stride = self._known.version, 1
        while stride:
            found = self._files.exists(self._commit_path(version + stride))
            version, stride = (
                (version + stride, 2 * stride) if found else (version, stride // 2)
            )
        if version != self._known.version:
            self._known = self._load(version)
        return self._known

    def _load(self, version: int) -> _Commit:
        fields = json.loads(self._files.read_text(self._commit_path(version)))
        return _Commit(
            **fields | {"folders": [_Folder(*folder) for folder in fields["folders"]]}
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"


def _collect_partition_ids(df: DataFrame, commit: _Commit) -> set[int]:
    """Collect the distinct partition IDs of `df`. The result is bounded by the number of buckets or calendar days."""
    return {
        row[0] for row in df.selectExpr(commit.partition or "0").distinct().collect()
    }


def _diff_commits(commit: _Commit, other: _Commit) -> _Commit:
    """Return `other` restricted to the files that `commit` does not reference."""
    referenced = {folder.name: folder.partitions for folder in commit.folders}
    return replace(
        other,
        folders=[
            folder.without(referenced.get(folder.name, [])) for folder in other.folders
        ],
    )
