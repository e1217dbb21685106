"""Parquet tables with atomic multi-table commits, so readers never see a partial write."""

import json
import math
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.concurrency import run_together
from cowatch.sources.folders import (
    last_glob_match,
    list_names,
    write_file_atomically,
    read_file,
)

DELETED = "deleted"
MERGES_PER_SNAPSHOT = 20
BUCKETS_SETTING = "spark.cowatch.storeBuckets"


class Table(NamedTuple):
    """A table definition. Changes are upserted by ``key``, or appended if there is no key.

    Rows are bucketed by the first column of ``schema``, which must be immutable for a given key.
    ``compacted`` can be disabled for an output log that no job reads back.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    compacted: bool = True

    @property
    def divided_by(self) -> str:
        """The name of the bucketing column."""
        return self.schema.split()[0]


Changes = Mapping[Table, DataFrame]


@dataclass
class _Manifest:
    """The snapshot commits and subsequent merge commits for each table and bucket."""

    buckets: int
    version: int = 0
    last_batch: int = -1
    snapshots: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    merges: dict[str, dict[str, list[str]]] = field(default_factory=dict)


class TableStore:
    """A directory of merge-on-read tables that supports one writer at a time.

    A commit writes new subdirectories and then publishes one small manifest that references them.
    An interrupted write therefore leaves existing tables intact and is safe to retry. Merges write
    only changed rows, lookups read only the buckets for their keys, and a bucket is compacted into
    a new snapshot only after it has accumulated many merges.
    """

    def __init__(self, spark: SparkSession, path: str, frozen: bool = False):
        """Open a store. A ``frozen`` store is for reading, pinned to the current version."""
        self.spark = spark
        self.path = path
        self._frozen = self._latest_manifest() if frozen else None

    def exists(self) -> bool:
        """Return whether the store has any commits."""
        return self._manifest().version > 0

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the table's current version. Later commits don't affect the returned DataFrame.

        ``matching`` filters the table with a semi join. It must contain the bucketing column, and
        may contain other columns that are immutable for a key. Only matching buckets are read, and
        the filter is applied at the scan, so the other rows in those buckets aren't shuffled.
        """
        manifest = self._manifest()
        if matching is None or not self._live_folders(table, manifest):
            return self._resolve(table, manifest)
        lookup_keys = broadcast_if_small(matching.distinct())
        bucket_ids = lookup_keys.agg(F.collect_set(_bucket(table, manifest))).first()[0]
        return self._resolve(
            table, manifest, {f"bucket={i}" for i in bucket_ids}, lookup_keys
        )

    def last_batch(self) -> int:
        """Return the ID of the last merged micro-batch, or -1 if there is none."""
        return self._manifest().last_batch

    def replace(
        self, table_data: Changes, truncated_tables: Iterable[Table] = ()
    ) -> None:
        """Overwrite the tables in ``table_data`` and empty ``truncated_tables`` in one commit."""
        manifest = self._latest_manifest()
        empty_snapshots = {table.name: {} for table in truncated_tables}
        for name, new_commits in (
            empty_snapshots | self._write(table_data, manifest)
        ).items():
            manifest.snapshots[name], manifest.merges[name] = new_commits, {}
        self._publish(manifest)

    def merge(self, changes: Changes, batch_id: int | None = None) -> None:
        """Commit changes to the given tables. Changes must contain at most one row per key.

        A row whose optional ``deleted`` column is true is a tombstone that deletes its key.
        """
        manifest = self._latest_manifest()
        version = F.lit(manifest.version + 1)
        versioned = {
            table: df.withColumn("version", version) for table, df in changes.items()
        }
        for name, new_commits in self._write(versioned, manifest).items():
            _extend_layers(manifest.merges.setdefault(name, {}), new_commits)
        if batch_id is not None:
            manifest.last_batch = batch_id
        self._publish(manifest)
        for table in changes:
            if table.compacted:
                self._compact(table, manifest)

    def superseded(self, table: Table) -> list[str]:
        """Return table directories that new readers don't need, for a retention job to delete."""
        manifest = self._manifest()
        table_dir = f"{self.path}/{table.name}"
        live_paths = set(self._live_folders(table, manifest))
        candidate_paths = (
            f"{table_dir}/{commit}/{bucket}"
            for commit in list_names(self.spark, table_dir)
            if commit < f"{manifest.version + 1:09d}"
            for bucket in self._buckets_in(f"{table_dir}/{commit}")
        )
        return [path for path in candidate_paths if path not in live_paths]

    def _resolve(
        self,
        table: Table,
        manifest: _Manifest,
        buckets: set[str] | None = None,
        lookup_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Apply merge commits on top of the snapshots of the given buckets (all by default)."""
        snapshot_paths = self._folders(table, manifest.snapshots, buckets)
        merge_paths = self._folders(table, manifest.merges, buckets)

        def scan(paths: list[str], schema: str) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(*paths)
            if lookup_keys is None:
                return df
            return df.join(lookup_keys, lookup_keys.columns, "left_semi").select(
                *df.columns
            )

        if not (table.key and merge_paths):
            return scan(snapshot_paths + merge_paths, table.schema)
        key = list(table.key)
        base = scan(snapshot_paths, table.schema)
        latest_changes = changes = scan(
            merge_paths, f"{table.schema}, {DELETED} boolean, version int"
        )
        if any(len(commits) > 1 for commits in manifest.merges[table.name].values()):
            agg_exprs = (
                F.max_by(name, "version").alias(name)
                for name in changes.drop(*key).columns
            )
            latest_changes = changes.groupBy(*key).agg(*agg_exprs)
        upserts = latest_changes.filter(~F.col(DELETED).eqNullSafe(True)).select(
            *base.columns
        )
        return (
            upserts.unionByName(base.join(changes, key, "left_anti"))
            if snapshot_paths
            else upserts
        )

    def _compact(self, table: Table, manifest: _Manifest) -> None:
        """Compact the buckets with the most merges, a few at a time to avoid a full table rewrite.

        Tables without a key are append-only, so their existing snapshots are not rewritten.
        """
        merges = manifest.merges[table.name]
        snapshots = manifest.snapshots.setdefault(table.name, {})
        eligible = [
            bucket
            for bucket, commits in merges.items()
            if len(commits) >= MERGES_PER_SNAPSHOT
        ]
        eligible.sort(key=lambda bucket: -len(merges[bucket]))
        selected = set(eligible[: math.ceil(manifest.buckets / MERGES_PER_SNAPSHOT)])
        if not selected:
            return
        input_manifest = (
            manifest
            if table.key
            else _Manifest(manifest.buckets, merges=manifest.merges)
        )
        new_commits = self._write(
            {table: self._resolve(table, input_manifest, selected)}, manifest
        )
        for bucket in selected:
            del merges[bucket]
            if table.key:
                snapshots.pop(bucket, None)
        _extend_layers(snapshots, new_commits[table.name])
        self._publish(manifest)

    def _write(
        self, table_data: Changes, manifest: _Manifest
    ) -> dict[str, dict[str, list[str]]]:
        """Write the next commit's files and return its ID for each table and non-empty bucket."""
        commit = f"{manifest.version + 1:09d}-{uuid.uuid4().hex[:8]}"

        def write_table(table: Table) -> tuple[str, dict[str, list[str]]]:
            commit_dir = f"{self.path}/{table.name}/{commit}"
            df = table_data[table].withColumn("bucket", _bucket(table, manifest))
            df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
                commit_dir
            )
            return table.name, {
                bucket: [commit] for bucket in self._buckets_in(commit_dir)
            }

        return dict(run_together(self.spark, write_table, table_data))

    def _buckets_in(self, commit_dir: str) -> list[str]:
        return [
            name
            for name in list_names(self.spark, commit_dir)
            if name.startswith("bucket=")
        ]

    def _folders(
        self, table: Table, commits_by_table: dict, buckets: set[str] | None = None
    ) -> list[str]:
        return [
            f"{self.path}/{table.name}/{commit}/{bucket}"
            for bucket, commits in commits_by_table.get(table.name, {}).items()
            if buckets is None or bucket in buckets
            for commit in commits
        ]

    def _live_folders(self, table: Table, manifest: _Manifest) -> list[str]:
        return self._folders(table, manifest.snapshots) + self._folders(
            table, manifest.merges
        )

    def _manifest(self) -> _Manifest:
        return self._frozen or self._latest_manifest()

    def _latest_manifest(self) -> _Manifest:
        if latest_path := last_glob_match(
            self.spark, f"{self.path}/manifests/{'[0-9]' * 9}.json"
        ):
            return _Manifest(**json.loads(read_file(self.spark, latest_path)))
        parallelism = self.spark.sparkContext.defaultParallelism
        return _Manifest(
            buckets=int(self.spark.conf.get(BUCKETS_SETTING, str(parallelism)))
        )

    def _publish(self, manifest: _Manifest) -> None:
        manifest.version += 1
        path = f"{self.path}/manifests/{manifest.version:09d}.json"
        staging_path = f"{self.path}/_{uuid.uuid4().hex}"
        write_file_atomically(
            self.spark, path, json.dumps(asdict(manifest)), staging_path
        )


def _bucket(table: Table, manifest: _Manifest) -> Column:
    # Cast to string so that the hash doesn't depend on the width of the numeric type.
    return F.pmod(
        F.xxhash64(F.col(table.divided_by).cast("string")), F.lit(manifest.buckets)
    )


def _extend_layers(
    bucket_commits: dict[str, list[str]], new_commits: dict[str, list[str]]
) -> None:
    for bucket, commits in new_commits.items():
        bucket_commits.setdefault(bucket, []).extend(commits)
