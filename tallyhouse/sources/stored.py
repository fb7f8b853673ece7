"""Parquet sinks that stay consistent when a job is interrupted or retried.

Parquet has neither transactions nor MERGE, so all sinks here use the same commit protocol: write to a new
folder under ``data/``, then record a commit. Readers see only committed folders. Nothing is overwritten or
deleted, so an existing DataFrame keeps reading the same snapshot. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Container, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import cached
from tallyhouse.runtime.session import fits_broadcast, run_concurrently
from tallyhouse.sources.commits import (
    Commit,
    CommitLog,
    Manifest,
    parse_sequence_number,
)

COMPACT_AFTER_BATCHES = 30

_PART, _SEQUENCE = "_part", "_sequence"
_NULL_PARTITION = -(2**63)


class StoredTable:
    """A Parquet table with atomic batch appends. It reads as empty until the first commit.

    ``partition`` maps each row to an integer period, such as a day or an hour, so a job can read only the partitions
    that a batch affects. Every ``compact_after`` writes, the small files from recent writes are compacted
    per partition. Compaction is tiered, with each tier running ``compact_after`` times less often than the previous
    one, so both file count and write amplification grow only logarithmically with the number of writes.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition: Column | None = None,
        compact_after: int = COMPACT_AFTER_BATCHES,
    ):
        if compact_after < 2:
            raise ValueError(
                f"Compaction needs at least 2 batches, not {compact_after}"
            )
        self.folder, self.spark = folder, folder.spark
        self.schema = StructType.fromDDL(schema)
        self.commits = CommitLog(folder)
        self._partition = (
            None
            if partition is None
            else F.coalesce(partition.cast("long"), F.lit(_NULL_PARTITION))
        )
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.commits.newest().sequence > 0

    def has(self, batch_name: str | None) -> bool:
        """Return whether the named batch has been committed."""
        return self.commits.of_batch(batch_name) is not None

    def is_empty(self) -> bool:
        """Return whether the table is empty, reading at most one row."""
        return self._scan(self.commits.newest().live).isEmpty()

    def partitions(self, before: str | None = None) -> set[int]:
        """Return the table's partitions from the commit log, without scanning data."""
        return {part for parts in self._state(before).live.values() for part in parts}

    def partitions_of_batch(self, batch_name: str) -> set[int]:
        """Return the partitions that a committed batch wrote to."""
        return {
            part
            for parts in self.commits.of_batch(batch_name).added.values()
            for part in parts
        }

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        partition_col = F.lit(0) if self._partition is None else self._partition
        return {row[0] for row in df.select(partition_col).distinct().collect()}

    def read(
        self, before: str | None = None, partitions: Container[int] | None = None
    ) -> DataFrame:
        """Read the table or selected partitions. Pass a batch name as ``before`` so retries see the same snapshot."""
        return self._contents(_prune_partitions(self._state(before).live, partitions))

    def read_last_batch(self, before: str | None = None) -> DataFrame:
        """Read the rows written by the latest batch, or by the batch preceding ``before``."""
        return self._scan(self._state(before).added)

    def append(
        self, df: DataFrame, batch_name: str | None = None, is_small: bool = False
    ) -> DataFrame:
        """Append a batch and return its committed rows. Appends are idempotent by batch name.

        Set ``is_small`` to write the batch in a single task and avoid shuffling it by partition.
        """
        commit = self.commits.of_batch(batch_name)
        if not commit:
            last_commit = self._compacted(self.commits.newest())
            added = self._write(df, last_commit, is_small)
            commit = Commit(
                last_commit.sequence + 1, last_commit.live | added, added, batch_name
            )
            self.commits.record(commit)
        return self._scan(commit.added)

    def append_if_any(self, df: DataFrame, batch_name: str) -> None:
        """Append a batch only if it has rows, so sparse outputs such as rejected records create no empty folders."""
        if not df.isEmpty():
            self.append(df, batch_name)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the committed rows."""
        last_commit = self.commits.newest()
        added = self._write(df, last_commit)
        self.commits.record(Commit(last_commit.sequence + 1, added, added))
        return self._scan(added)

    def superseded(self) -> list[str]:
        """List the data paths that the latest commit no longer references, for a retention policy to expire."""
        last_commit = self.commits.newest()
        data_dir = self.folder / "data"
        referenced_paths = {
            *self._paths(last_commit.live),
            *self._paths(last_commit.added),
        }
        folders = (
            data_dir / name
            for name in data_dir.names()
            if parse_sequence_number(name) <= last_commit.sequence
        )
        paths = (
            (folder / entry).path for folder in folders for entry in folder.names()
        )
        return [path for path in paths if path not in referenced_paths]

    def _state(self, before: str | None) -> Commit:
        batch_commit = self.commits.of_batch(before)
        return (
            self.commits.at(batch_commit.sequence - 1)
            if batch_commit
            else self.commits.newest()
        )

    def _compacted(self, last_commit: Commit) -> Commit:
        """If compaction is due, compact the partitions fragmented across recent writes. Return the latest commit."""
        sequence, span = last_commit.sequence + 1, 1
        while sequence % (span * self._compact_after) == 0:
            span *= self._compact_after
        recent = {
            name: parts
            for name, parts in last_commit.live.items()
            if parse_sequence_number(name) > sequence - span
        }
        write_counts = Counter(part for parts in recent.values() for part in parts)
        fragmented = {part for part, count in write_counts.items() if count > 1}
        if not fragmented:
            return last_commit
        compacted = self._write(
            self._contents(_prune_partitions(recent, fragmented)), last_commit
        )
        older = {
            name: parts
            for name, parts in last_commit.live.items()
            if name not in recent
        }
        commit = Commit(
            sequence,
            older
            | _prune_partitions(recent, write_counts.keys() - fragmented)
            | compacted,
            last_commit.added,
        )
        self.commits.record(commit)
        return commit

    def _write(
        self, df: DataFrame, last_commit: Commit, is_small: bool = False
    ) -> Manifest:
        name = last_commit.next_folder()
        target = self.folder / "data" / name
        versioned_df = df.to(self.schema).selectExpr(
            "*", f"{parse_sequence_number(name)}L as {_SEQUENCE}"
        )
        if self._partition is None:
            versioned_df.write.parquet((target / f"{_PART}=0").path)
            return {name: [0]}
        output_df = versioned_df.withColumn(_PART, self._partition)
        (
            output_df.coalesce(1) if is_small else output_df.hint("rebalance", _PART)
        ).write.parquet(target.path, None, _PART)
        parts = [
            int(entry.removeprefix(f"{_PART}="))
            for entry in target.names()
            if entry.startswith(_PART)
        ]
        return {name: parts} if parts else {}

    def _contents(self, manifest: Manifest) -> DataFrame:
        return self._scan(manifest)

    def _scan(self, manifest: Manifest, *extra_fields: StructField) -> DataFrame:
        schema = StructType([*self.schema, *extra_fields])
        if not manifest:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*self._paths(manifest))

    def _paths(self, manifest: Manifest) -> list[str]:
        return [
            f"{self.folder.path}/data/{name}/{_PART}={part}"
            for name, parts in manifest.items()
            for part in parts
        ]


class UpsertTable(StoredTable):
    """A keyed table with last-write-wins semantics. A row's partition must be determined by its key.

    Upserts are merge-on-read: each writes only its own rows, and readers keep the latest row per key. If the data
    defines its own version order, pass ``resolve`` to deduplicate by key. A batch may then have several rows per key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = COMPACT_AFTER_BATCHES,
    ):
        super().__init__(folder, schema, partition, compact_after)
        self.key = list(key)
        self._resolve = resolve

    def upsert(
        self, df: DataFrame, batch_name: str | None = None, is_small: bool = False
    ) -> DataFrame:
        """Insert rows with new keys, replace rows with existing keys, and return the batch's committed rows."""
        return self.append(df, batch_name, is_small)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_name: str | None = None,
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``merge_fn`` to the changes and the existing rows that match them, then upsert the result.

        The join key is the table key, or the subset of it given in ``on``. Only the affected partitions are read.
        """
        manifest = self.commits.newest().live
        if not manifest:
            return self.upsert(merge_fn(changes_df, self._scan(manifest)), batch_name)
        with cached(changes_df):
            if self._partition is not None:
                manifest = _prune_partitions(manifest, self.partitions_of(changes_df))
            existing_df = self._newest(
                self._versions(manifest).join(
                    changes_df, list(on or self.key), "left_semi"
                ),
                manifest,
            )
            return self.upsert(merge_fn(changes_df, existing_df), batch_name)

    def _contents(self, manifest: Manifest) -> DataFrame:
        return self._newest(self._versions(manifest), manifest)

    def _versions(self, manifest: Manifest) -> DataFrame:
        return self._scan(manifest, StructField(_SEQUENCE, LongType()))

    def _newest(self, versions_df: DataFrame, manifest: Manifest) -> DataFrame:
        if self._resolve:
            versions_df = self._resolve(versions_df)
        elif len(manifest) > 1:
            versions_df = last_per_key(versions_df, self.key, [_SEQUENCE])
        return versions_df.to(self.schema)


class InsertOnlyTable(StoredTable):
    """A keyed table with first-write-wins semantics. A row's partition must be determined by its key."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
    ):
        super().__init__(folder, schema, partition)
        self.key = list(key)

    def insert_new(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Insert and return the rows whose key is not in the table yet. ``df`` must have one row per key.

        Only the affected partitions are read, and nothing is written if there are no new keys. Pass
        ``partitions`` covering every input row to skip the scan that computes them.
        """
        if self.has(batch_name):
            return self.append(df, batch_name)
        if partitions is not None:
            with cached(
                self._absent_from(
                    _prune_partitions(self.commits.newest().live, partitions), df
                )
            ) as new_df:
                return (
                    self._scan({})
                    if new_df.isEmpty()
                    else self.append(new_df, batch_name, fits_broadcast(new_df))
                )
        with cached(df):
            affected_partitions = self.partitions_of(df)
            manifest = _prune_partitions(
                self.commits.newest().live, affected_partitions
            )
            if not manifest:
                return (
                    self.append(df, batch_name)
                    if affected_partitions
                    else self._scan({})
                )
            with cached(self._absent_from(manifest, df)) as new_df:
                # Rows in a partition that does not exist yet must be new, so the count can be skipped.
                has_new_rows = (
                    bool(affected_partitions.difference(*manifest.values()))
                    or new_df.count() > 0
                )
                return (
                    self.append(new_df, batch_name) if has_new_rows else self._scan({})
                )

    def _absent_from(self, manifest: Manifest, df: DataFrame) -> DataFrame:
        join_condition = F.expr(
            " and ".join(f"new.{name} <=> stored.{name}" for name in self.key)
        )
        return df.alias("new").join(
            self._scan(manifest).alias("stored"), join_condition, "left_anti"
        )


class ReleaseStore:
    """A set of tables replaced together atomically, using the write-audit-publish pattern."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._commits = CommitLog(folder)

    def exists(self) -> bool:
        """Return whether any release has been published."""
        return self._commits.newest().sequence > 0

    def draft(self) -> DraftRelease:
        """Create a draft release that is hidden from readers until it is published."""
        last_commit = self._commits.newest()
        name = last_commit.next_folder()
        commit = Commit(last_commit.sequence + 1, live={name: []}, added={})
        return DraftRelease(
            self.folder / "data" / name, partial(self._commits.record, commit)
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Write and publish a release without an audit, and return its tables read back from storage."""
        draft = self.draft()
        written_tables = draft.write(tables, file_format, partition_by)
        draft.publish()
        return written_tables

    def location(self, table: str) -> str:
        """Return the fully qualified path of a table in the latest published release."""
        for name in self._commits.newest().live:
            return (self.folder / "data" / name / table).qualified()
        raise FileNotFoundError(f"Nothing has been published in {self.folder.path}")

    def read(
        self,
        table: str,
        schema: str | StructType | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a table from the latest published release."""
        return self.folder.spark.read.load(self.location(table), file_format, schema)

    def superseded(self) -> list[str]:
        """List the paths of superseded releases and drafts, for a retention policy to expire."""
        last_commit = self._commits.newest()
        data_dir = self.folder / "data"
        names = (
            name
            for name in data_dir.names()
            if name not in last_commit.live
            and parse_sequence_number(name) <= last_commit.sequence
        )
        return [(data_dir / name).path for name in names]


class DraftRelease(NamedTuple):
    """An unpublished release."""

    folder: Folder
    publish: Callable[[], None]

    def write(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Write tables to the draft concurrently and return them read back from storage."""
        spark = self.folder.spark

        def write_table(name: str) -> DataFrame:
            path = (self.folder / name).path
            tables[name].write.save(
                path,
                file_format,
                partitionBy=list(partition_by),
                ignoreNullFields=False,
            )
            return spark.read.load(path, file_format, tables[name].schema)

        return dict(
            zip(
                tables,
                run_concurrently(
                    spark, [partial(write_table, name) for name in tables]
                ),
            )
        )


def _prune_partitions(
    manifest: Manifest, partitions: Container[int] | None
) -> Manifest:
    if partitions is None:
        return manifest
    pruned = {
        name: [part for part in parts if part in partitions]
        for name, parts in manifest.items()
    }
    return {name: parts for name, parts in pruned.items() if parts}
