"""A folder of tables with atomic multi-table commits.

A crawl step dequeues items, stores pages and enqueues new work; a crash between those writes would
lose or duplicate URLs. Each step therefore writes all its tables under `_staging` and publishes them with one rename:

    <folder>/commit-000000007/<table>/[<partition>/]part-*.parquet

Each commit's `_commit.json` manifest lists the folders it adds and the earlier ones it supersedes. Published files
are immutable. A store supports a single writer and any number of readers. Like Spark's streaming checkpoints, it
requires atomic renames.
"""

import json
import time
from collections import defaultdict, deque
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import RLock
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crawlframe.sources.files import FileSystem
from crawlframe.sources.scratch import (
    NO_SUCCESS_FILE,
    observe_metrics,
    new_scratch_path,
)
from crawlframe.sources.tables import conform_to_schema

#: Default retention for superseded rows, so that readers outside the writing job can finish.
READER_GRACE_SECONDS = 600

_COMMIT_FILE = "_commit.json"

# Active folders written by this process. Only these are eligible for deletion once superseded.
_owned_folders: set[str] = set()


def partition_value(folder: str) -> str:
    """Return the partition value after the last `=` in a partition path."""
    return folder.rpartition("=")[2]


class Store:
    """A versioned store for the tables in `schemas`, located in `folder` (a new scratch folder by default)."""

    #: Partition columns by table: extra columns of the rows passed to `commit`, used in paths but not stored as data.
    partitions: Mapping[str, Sequence[str]] = {}
    write_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        schemas: Mapping[str, str],
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark)).rstrip("/")
        self._schemas = schemas
        self._format = file_format
        self._files = FileSystem(spark, self.folder)
        self._contents, self._lock = _Contents(), RLock()
        self._to_free: deque[tuple[float, str]] = deque()

    def version(self) -> int:
        """Return the current version, which is the number of published commits."""
        return self._latest().version

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has been published."""
        return label in self._latest().labels

    def note(self, key: str) -> int:
        """Return the latest commit metadata value for `key`, such as a queue offset, or 0 if unset."""
        return self._latest().notes.get(key, 0)

    def last_written(self, table: str) -> int:
        """Return the version produced by the latest commit with active rows in the table, or 0 if it is empty."""
        with self._lock:
            return next(reversed(self._latest().folders[table].values()), -1) + 1

    def paths(
        self, table: str, version: int | None = None, since: int = 0
    ) -> list[str]:
        """Return the table's data folders as of `version` (latest by default), one per partition, oldest first.

        If `since` is given, return only the folders added after that version.
        """
        with self._lock:
            snapshot = self._latest()
            if version is not None and version < snapshot.stable_from[table]:
                snapshot = _Contents(map(self._record, range(version)))
            commit_ids = range(since, snapshot.version if version is None else version)
            return [
                f"{self.folder}/{rel_path}"
                for rel_path, commit_id in snapshot.folders[table].items()
                if commit_id in commit_ids
            ]

    def is_empty(self, table: str) -> bool:
        """Return whether the table is empty, using only commit metadata."""
        return not self.last_written(table)

    def read(self, table: str, version: int | None = None, since: int = 0) -> DataFrame:
        """Read a snapshot of the table from its `paths`. Later commits do not affect the returned DataFrame."""
        return self.read_folders(table, self.paths(table, version, since))

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read a subset of the table's `paths`."""
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{self._schemas[table]}>>)) LIMIT 0"
            )
        return self.spark.read.load(list(folders), self._format, self._schemas[table])

    def read_stream(self, table: str) -> DataFrame:
        """Stream all existing and future rows written to an unpartitioned table. Each trigger lists all commits."""
        return self.spark.readStream.load(
            f"{self.folder}/commit-*/{table}", self._format, self._schemas[table]
        )

    def commit(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        clear: Iterable[str] = (),
        label: str | None = None,
        retire: Iterable[str] = (),
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically append to, replace or clear tables, and mark the paths in `retire` as superseded.

        `label` is an idempotency key: repeating a labelled commit is a no-op.
        """
        if label and self.has(label):
            return
        version, replace = self.version(), replace or {}
        retired_paths = [
            *retire,
            *(path for table in (*replace, *clear) for path in self.paths(table)),
        ]
        staging_path = f"{self.folder}/_staging/{uuid4().hex}"
        try:
            manifest = {
                "label": label,
                "notes": notes or {},
                "added": self._write_all(
                    {**(append or {}), **replace}, staging_path, set(replace)
                ),
                "retired": [
                    path.removeprefix(f"{self.folder}/") for path in retired_paths
                ],
            }
            self._files.write_text(
                f"{staging_path}/{_COMMIT_FILE}", json.dumps(manifest)
            )
            if self.version() != version:
                raise RuntimeError(f"another writer has changed {self.folder}")
            self._files.rename(staging_path, f"{self.folder}/{_commit_name(version)}")
        finally:
            self._files.remove(staging_path)
        _owned_folders.update(
            f"{self.folder}/{_commit_name(version)}/{rel_path}"
            for rel_path in manifest["added"]
        )
        self._to_free.extend(
            (time.monotonic(), path) for path in retired_paths if path in _owned_folders
        )
        _owned_folders.difference_update(retired_paths)

    def compact(self, *tables: str) -> None:
        """Compact tables fragmented by many small commits. Do not use on tables that are read as a stream."""
        self.commit(
            replace={table: self.read(table).hint("rebalance") for table in tables}
        )

    def free(self, retention_s: float = 0) -> None:
        """Delete folders that this process wrote and then superseded at least `retention_s` seconds ago.

        Any DataFrame still reading them will fail. Folders from earlier runs are retained and listed by `superseded`.
        """
        while self._to_free and self._to_free[0][0] + retention_s <= time.monotonic():
            self._files.remove(self._to_free.popleft()[1])

    def superseded(self) -> list[str]:
        """List superseded folders that are still on disk, for a retention job to delete."""
        retired_paths = (
            rel_path
            for commit_id in range(self.version())
            for rel_path in self._record(commit_id)["retired"]
        )
        return [
            path
            for rel_path in retired_paths
            if self._files.exists(path := f"{self.folder}/{rel_path}")
        ]

    def _record(self, commit_id: int) -> dict[str, Any]:
        return json.loads(
            self._files.read_text(
                f"{self.folder}/{_commit_name(commit_id)}/{_COMMIT_FILE}"
            )
        )

    def _latest(self) -> "_Contents":
        """Refresh and return the cached snapshot. Commits are immutable, so only new manifests are read."""
        with self._lock:
            while self._files.exists(
                f"{self.folder}/{_commit_name(self._contents.version)}"
            ):
                self._contents.apply(self._record(self._contents.version))
        return self._contents

    def _write_all(
        self,
        tables: Mapping[str, DataFrame],
        staging_path: str,
        replaced_tables: set[str],
    ) -> list[str]:
        """Write the tables as concurrent Spark jobs and return the relative paths of the non-empty folders."""
        with ThreadPoolExecutor() as pool:
            inherit_properties = inheritable_thread_target(self.spark)
            futures = [
                pool.submit(
                    inherit_properties(self._write),
                    df,
                    table,
                    f"{staging_path}/{table}",
                    table in replaced_tables,
                )
                for table, df in tables.items()
            ]
        return [
            path.removeprefix(f"{staging_path}/")
            for future in futures
            for path in future.result()
        ]

    def _write(
        self, df: DataFrame, table: str, path: str, is_replacement: bool
    ) -> list[str]:
        """Write one table and return its data folders. If it has no rows, delete the output folder."""
        partition_columns = self.partitions.get(table, ())
        conformed, observation = observe_metrics(
            conform_to_schema(df, self._schemas[table], *partition_columns),
            rows="count(*)",
        )
        conformed.write.partitionBy(*partition_columns).save(
            path, self._format, **NO_SUCCESS_FILE, **self.write_options
        )
        if not observation.get["rows"]:
            self._files.remove(path)
            return []
        return self._files.subfolders(path, len(partition_columns))


class _Contents:
    """A snapshot of the store's state, built by replaying commit manifests."""

    def __init__(self, manifests: Iterable[dict[str, Any]] = ()):
        self.version = 0
        self.labels = set()
        self.notes = {}
        #: Active folders per table, each mapped to the ID of the commit that added it.
        self.folders: dict[str, dict[str, int]] = defaultdict(dict)
        #: The version since which each table has been append-only.
        self.stable_from: dict[str, int] = defaultdict(int)
        for manifest in manifests:
            self.apply(manifest)

    def apply(self, manifest: dict[str, Any]) -> None:
        for rel_path in manifest["added"]:
            self.folders[rel_path.split("/")[0]][
                f"{_commit_name(self.version)}/{rel_path}"
            ] = self.version
        self.version += 1
        for rel_path in manifest["retired"]:
            table = rel_path.split("/")[1]
            self.folders[table].pop(rel_path, None)
            self.stable_from[table] = self.version
        self.labels.add(manifest["label"])
        self.notes |= manifest["notes"]


def _commit_name(commit_id: int) -> str:
    return f"commit-{commit_id:09d}"
