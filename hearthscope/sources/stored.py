"""Plain Parquet tables with atomic commits, so an interrupted job can't leave them partially written.

Spark's overwrite mode deletes the old files before it writes the new ones. Here a write is staged in a hidden folder
and committed with a small commit file. Only then are the old files moved out of the table's folder and the new ones
moved in, so any Parquet reader sees exactly the current rows there. If a job is interrupted during those moves, `read`
still returns the complete new table, and the next run finishes publishing it.

Nothing is deleted; `unused_folders` lists what a retention job can remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthscope.operators.joins import skew_join
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.schemas import SEGMENT_SCHEMA, check_schema, empty_table

# `MergedTable` metadata columns: a row's write version (higher is newer) and its hash bucket.
VERSION, BUCKET = "version", "bucket"

# Matches data files and partition folders. Anything else in a table's folder is left in place.
_TABLE_DATA_PATTERN = re.compile(r"part-.*|.*\.parquet|.+=.*")


@dataclass(frozen=True)
class Commit:
    """A committed write. `replaces` lists the partition folders it overwrites, or is None for a full overwrite.

    `note` holds writer-defined metadata, such as parameters or progress.
    """

    write: str
    replaces: list[str] | None
    partition_by: list[str]
    schema: dict
    note: dict


class StoredTable:
    """A Parquet table at `path`, optionally partitioned by the `partition_by` columns."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = list(partition_by)
        self._files = FileSystem(spark, self.path)
        self._writes = f"{self.path}/_writes"
        self._commits = f"{self.path}/_commits"

    def exists(self) -> bool:
        return bool(self._files.names(self._commits))

    def is_started(self) -> bool:
        """Return whether any write has started, committed or not."""
        return self._files.exists(self._writes)

    def is_published(self) -> bool:
        """Return whether the latest commit's files have all been moved into the table's folder."""
        commit = self.last_commit()
        return commit is not None and self._has_reached(commit, "published")

    def last_commit(self) -> Commit | None:
        names = self._files.names(self._commits)
        return (
            Commit(**json.loads(self._files.read_text(f"{self._commits}/{names[-1]}")))
            if names
            else None
        )

    def note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits yet."""
        commit = self.last_commit()
        return commit.note if commit else {}

    def unused_folders(self) -> list[str]:
        """List the folders of overwritten data and uncommitted writes. Call only while no job is writing."""
        pending_write_id = (
            self.last_commit().write
            if self.exists() and not self.is_published()
            else None
        )
        return [
            f"{self._writes}/{name}"
            for name in self._files.names(self._writes)
            if name != pending_write_id
        ]

    def read(self) -> DataFrame:
        return self._read_stored()

    def replace(
        self, df: DataFrame, metadata: dict | None = None, count_rows: bool = False
    ) -> Commit:
        """Overwrite the table with `df`. With `count_rows`, add the written row count to the metadata as `n_rows`."""
        write_id = self._write(df)
        if count_rows:
            metadata = {
                **(metadata or {}),
                "n_rows": self._scan(self._new_rows(write_id), df.schema).count(),
            }
        return self._commit(write_id, None, df.schema, metadata)

    def append(self, df: DataFrame, metadata: dict | None = None) -> Commit:
        """Append `df` without modifying existing files."""
        return self._commit(self._write(df), [], df.schema, metadata)

    def replace_partitions(
        self, df: DataFrame, values: Iterable[Sequence], metadata: dict | None = None
    ) -> Commit:
        """Overwrite the partitions identified by `values` with `df`, leaving other partitions' files untouched."""
        return self._commit(
            self._write(df), self._partition_folders(values), df.schema, metadata
        )

    def publish(self) -> None:
        """Finish publishing the latest commit if its file moves were interrupted."""
        if commit := self.last_commit():
            self._publish(commit)

    def _partition_folders(self, values: Iterable[Sequence]) -> list[str]:
        return sorted(
            {
                "/".join(map("{}={}".format, self.partition_by, partition))
                for partition in values
            }
        )

    def _new_rows(self, write_id: str) -> str:
        return f"{self._writes}/{write_id}/new"

    def _has_reached(self, commit: Commit, phase: str) -> bool:
        folder = f"{self._writes}/{commit.write}"
        return self._files.exists(f"{folder}/_{phase}") or not self._files.exists(
            folder
        )

    def _read_stored(self, partitions: Sequence[str] | None = None) -> DataFrame:
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(commit.schema)
        df = self._scan(self.path, schema, partitions)
        if self._has_reached(commit, "published"):
            return df
        if not self._has_reached(commit, "cleared"):
            partition_path = F.concat_ws(
                "/",
                *(F.concat(F.lit(f"{name}="), name) for name in commit.partition_by),
            )
            df = (
                df.limit(0)
                if commit.replaces is None
                else df.filter(~partition_path.isin(commit.replaces))
            )
        return df.union(self._scan(self._new_rows(commit.write), schema, partitions))

    def _scan(
        self, root: str, schema: StructType, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        folders = (
            [root]
            if partitions is None
            else [f"{root}/{partition}" for partition in partitions]
        )
        if not (folders := list(filter(self._files.exists, folders))):
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*folders)
            .select(*schema.names)
        )

    def _next_number(self) -> str:
        names = self._files.names(self._commits)
        return f"{int(names[-1].removesuffix('.json')) + 1 if names else 1:010d}"

    def _write(self, df: DataFrame) -> str:
        write_id = f"{self._next_number()}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(self.partition_by).parquet(self._new_rows(write_id))
        return write_id

    def _commit(
        self,
        write_id: str,
        replaces: list[str] | None,
        schema: StructType,
        metadata: dict | None,
    ) -> Commit:
        self.publish()
        previous_commit_files = self._files.names(self._commits)
        commit = Commit(
            write_id, replaces, self.partition_by, schema.jsonValue(), metadata or {}
        )
        self._files.create_text(
            f"{self._commits}/{self._next_number()}.json", json.dumps(asdict(commit))
        )
        self._publish(commit)
        for name in previous_commit_files:
            self._files.move(
                f"{self._commits}/{name}", f"{self._writes}/{write_id}/{name}"
            )
        return commit

    def _publish(self, commit: Commit) -> None:
        if self._has_reached(commit, "published"):
            return
        folder = f"{self._writes}/{commit.write}"
        if not self._has_reached(commit, "cleared"):
            replaced_entries = commit.replaces
            if replaced_entries is None:
                replaced_entries = filter(
                    _TABLE_DATA_PATTERN.fullmatch, self._files.names(self.path)
                )
            for name in replaced_entries:
                if self._files.exists(f"{self.path}/{name}"):
                    self._files.move(f"{self.path}/{name}", f"{folder}/old/{name}")
            self._files.create_text(f"{folder}/_cleared", "")
        self._files.move_contents(self._new_rows(commit.write), self.path)
        self._files.create_text(f"{folder}/_published", "")


class MergedTable(StoredTable):
    """A merge-on-read table whose upserts and key lookups access only the hash buckets of the affected keys.

    The folder stores change records, and `merge` resolves them into current rows at read time. It receives all stored
    rows for a set of `key` values, including `version`, and returns the same columns without `version`. A bucket is
    compacted once it exceeds `compact_after` writes, which bounds its file count. `within` lists key columns, such as
    the month, to partition by before bucketing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        n_buckets: int = 16,
        compact_after: int = 32,
        within: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, [*within, BUCKET])
        self._merge = merge
        self._key = list(key)
        self._compact_after = compact_after
        # The first write fixes the bucket count, because lookups must hash to the buckets the rows were written to.
        self._n_buckets = self.note().get("n_buckets", n_buckets)

    def read(self) -> DataFrame:
        return self._merge(self._read_stored().drop(BUCKET))

    def read_for(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys` without listing or opening other buckets. Evaluates `keys` twice."""
        keys = keys.select(*self._key)
        partitions = (
            keys.withColumn(BUCKET, self._bucket())
            .select(*self.partition_by)
            .distinct()
            .collect()
        )
        stored_df = self._read_stored(self._partition_folders(partitions)).drop(BUCKET)
        return self._merge(
            skew_join(stored_df, keys.distinct(), self._key, "left_semi").select(
                *stored_df.columns
            )
        )

    def upsert(self, changes_df: DataFrame, metadata: dict | None = None) -> None:
        write_counts = Counter(self.note().get("n_changes", {}))
        metadata = {**(metadata or {}), "n_buckets": self._n_buckets}
        bucketed_df = self._in_buckets(changes_df)
        write_id = self._write(bucketed_df)
        write_counts.update(
            self._files.folders_below(self._new_rows(write_id), len(self.partition_by))
        )
        self._commit(
            write_id,
            [],
            bucketed_df.schema,
            {**metadata, "n_changes": dict(write_counts)},
        )

        if to_compact := [
            bucket
            for bucket, count in write_counts.items()
            if count > self._compact_after
        ]:
            merged_df = self._in_buckets(
                self._merge(self._read_stored(to_compact).drop(BUCKET))
            )
            write_counts = {**write_counts, **dict.fromkeys(to_compact, 1)}
            self._commit(
                self._write(merged_df),
                to_compact,
                merged_df.schema,
                {**metadata, "n_changes": write_counts},
            )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(self._n_buckets))

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumns(
            {VERSION: F.lit(self._next_number()), BUCKET: self._bucket()}
        )
        return bucketed_df.hint("rebalance", *self.partition_by)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the segment table at `path`, either a `StoredTable` or a plain Parquet folder, and validate its schema."""
    table = StoredTable(spark, path)
    is_plain_parquet = not table.is_started() and FileSystem(spark, path).exists(path)
    df = spark.read.parquet(path) if is_plain_parquet else table.read()
    check_schema(df.schema, SEGMENT_SCHEMA, path)
    return df.select(*SEGMENT_SCHEMA.names)
