"""Archives stored as one file per page, in nested folders derived from the key.

An object store accepts any key as a name. A file system does not: `a/b` cannot be both a file and a folder,
name length is limited and names may be case-insensitive. Keys are therefore escaped by default; with
`escaped=False` they are used as paths verbatim.

Buckets written by this module get a manifest (a table of their keys) and can be read without a file listing. Other
buckets are listed recursively on the executors, with a shuffle between levels. Spark's `binaryFile` source is not
used because it skips empty files and collects the entire listing in one process.
"""

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.skew import get_target_parallelism
from crawlframe.sources.files import FileSystem, arrow_uri
from crawlframe.sources.objects import load_objects, save_objects
from crawlframe.sources.scratch import (
    materialize,
    materialize_with_metrics,
    write_table,
)
from crawlframe.sources.store import Store

# Escaped names never contain `@`, so these suffixes cannot collide with a folder name or with each other.
_OBJECT_SUFFIX = "@"
_DIGEST_SUFFIX = "@digest"
_KEY_SUFFIX = "@key"
_MANIFEST_FOLDER = "@manifest"
_MAX_NAME_LENGTH = 240
_MAX_PATH_LENGTH = 720

_OBJECT_SCHEMA = pa.schema({"store_key": pa.string(), "body": pa.binary()})
_OBJECTS_PER_BATCH = 256
_LEVELS_PER_JOB = 4

#: SQL predicate matching a `store_key` that is not a valid unescaped path or would resolve outside the bucket.
IS_UNSAFE_KEY = r"""(store_key RLIKE '[\\x00-\\x1f\\x7f]' OR octet_length(store_key) > 1024
    OR exists(split(store_key, '/'), name -> name IN ('', '.', '..') OR octet_length(name) > 255))"""


def object_path(key: str) -> str:
    """Return the relative path of a key's object in an escaped bucket.

    If the key is too long for a path, the object is stored under the key's digest, with the key in a sidecar file.
    """
    segments = [
        re.sub(r"\A[.]|[^a-z0-9._-]", _percent_encode, segment) or "%"
        for segment in key.split("/")
    ]
    if (
        max(map(len, segments)) <= _MAX_NAME_LENGTH
        and len("/".join(segments)) <= _MAX_PATH_LENGTH
    ):
        return "/".join(segments) + _OBJECT_SUFFIX
    digest = hashlib.sha256(key.encode()).hexdigest()
    return f"%long/{digest[:2]}/{digest}{_DIGEST_SUFFIX}"


@dataclass(frozen=True)
class FolderStore:
    """A folder-backed `ObjectStore`, created by `open_bucket`. Without escaping, saving an unsafe key fails."""

    uri: str
    escaped: bool = True

    def save(self, key: str, body: bytes) -> None:
        path = self._path(key)
        self._location[0].create_dir(path.rpartition("/")[0])
        if self.escaped and path.endswith(_DIGEST_SUFFIX):
            self._write(path + _KEY_SUFFIX, key.encode())
        self._write(path, body)

    def load(self, key: str) -> bytes | None:
        try:
            with self._location[0].open_input_stream(
                self._path(key), compression=None
            ) as stream:
                return stream.readall()
        except (OSError, ValueError):
            if self.holds(key):
                raise
            return None

    def holds(self, key: str) -> bool:
        """Return whether a file exists for the key."""
        return (self.escaped or _is_safe_key(key)) and self._location[0].get_file_info(
            self._path(key)
        ).is_file

    def move_out(self, key: str, target: "FolderStore") -> None:
        """Move an object's file to another folder on the same file system, under a new unique name."""
        self._location[0].create_dir(target._location[1])
        self._location[0].move(self._path(key), target._path(uuid4().hex))

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def _path(self, key: str) -> str:
        if not self.escaped and not _is_safe_key(key):
            raise ValueError(f"unsafe key: {key}")
        return f"{self._location[1]}/{object_path(key) if self.escaped else key}"

    def _write(self, path: str, content: bytes) -> None:
        with self._location[0].open_output_stream(path, compression=None) as stream:
            stream.write(content)


def open_bucket(spark: SparkSession, folder: str, escaped: bool = True) -> FolderStore:
    """Open a folder as an object store. Invalidates the bucket's manifest, because direct saves bypass it."""
    if (
        manifest_store := _open_manifest(spark, folder, escaped, None)
    ) and manifest_store.is_complete():
        manifest_store.commit(clear=["keys"], notes={"is_complete": 0})
    return FolderStore(arrow_uri(spark, folder), escaped)


def write_bucket(
    objects: DataFrame, folder: str, escaped: bool = True, manifest: str | None = None
) -> DataFrame:
    """Write `(store_key, body)` rows with unique keys as files, and return `(store_key, save_ms, save_error)`.

    Each task writes its own partition. A failed write does not affect the others, and task retries are idempotent.
    Written keys are recorded in the manifest, which is stored in the `manifest` folder if given, or otherwise inside
    the bucket if it is escaped. No manifest is created for a bucket that already contains files.
    """
    spark = objects.sparkSession
    filesystem = FileSystem(objects.sparkSession, folder)
    filesystem.make_folder(folder)
    manifest_store = _open_manifest(spark, folder, escaped, manifest)
    if manifest_store and not filesystem.has_entries(folder):
        manifest_store.commit(clear=["keys"], notes={"is_complete": 1})
    store = FolderStore(arrow_uri(spark, folder), escaped)
    save_results, metrics = materialize_with_metrics(
        save_objects(objects.select("store_key", "body"), store).drop("body"),
        n_failed="count(save_error)",
    )
    if manifest_store and manifest_store.is_complete():
        manifest_store.add(save_results.where("save_error IS NULL"))
        if metrics["n_failed"]:
            manifest_store.strike(save_results.where("save_error IS NOT NULL"))
    return save_results


def quarantine_objects(
    keys: DataFrame, folder: str, quarantine_folder: str, manifest: str | None = None
) -> None:
    """Move the files for `keys` from an unescaped bucket to `quarantine_folder`, skipping keys with no file."""
    spark = keys.sparkSession
    bucket, quarantine = (
        FolderStore(arrow_uri(spark, path), escaped=False)
        for path in (folder, quarantine_folder)
    )
    if FileSystem(spark, folder).exists(folder):
        if (
            manifest_store := _open_manifest(spark, folder, False, manifest)
        ) and manifest_store.is_complete():
            manifest_store.strike(keys)
        materialize(
            keys.select("store_key").mapInArrow(
                partial(_move_files, bucket, quarantine), "store_key string"
            )
        )


def read_bucket(
    spark: SparkSession, folder: str, escaped: bool = True, manifest: str | None = None
) -> DataFrame:
    """Read a bucket as `(store_key, body)` rows, including empty objects. Raises if the bucket does not exist.

    If there is a manifest, its keys are distributed across tasks and no files are listed. Externally added files are
    then missed, and externally deleted files get a null body; use `walk_bucket` to bypass the manifest.
    """
    if not FileSystem(spark, folder).exists(folder):
        raise FileNotFoundError(f"there is no bucket at {folder}")
    if (
        manifest_store := _open_manifest(spark, folder, escaped, manifest)
    ) and manifest_store.is_complete():
        return load_objects(
            manifest_store.read("keys"), FolderStore(arrow_uri(spark, folder), escaped)
        )
    return walk_bucket(spark, folder, escaped)


def walk_bucket(spark: SparkSession, folder: str, escaped: bool = True) -> DataFrame:
    """Read a bucket like `read_bucket`, but by listing its files instead of using a manifest.

    Folders are listed level by level to any depth, so no task holds more than one folder's entries, and the files
    are repartitioned evenly before being read. An unescaped file name in an escaped bucket raises an error.
    """
    uri = arrow_uri(spark, folder)
    n_partitions = get_target_parallelism(spark)
    entries = spark.sql("SELECT '' AS path, true AS is_folder")
    file_dfs = []
    n_folders = 1
    while n_folders:
        for _ in range(_LEVELS_PER_JOB):
            entries = entries.repartition(n_partitions, "path").mapInArrow(
                partial(_list_folders, uri), entries.schema
            )
        listing, metrics = materialize_with_metrics(
            entries, n_folders="count_if(is_folder)"
        )
        entries = listing.where("is_folder")
        n_folders = metrics["n_folders"]
        file_dfs.append(listing.where("NOT is_folder"))
    all_files = reduce(DataFrame.union, file_dfs).repartition(n_partitions, "path")
    return all_files.mapInArrow(
        partial(_read_files, uri, escaped), "store_key string, body binary"
    )


def import_bucket(
    spark: SparkSession, bucket: str, folder: str | None = None, escaped: bool = True
) -> DataFrame:
    """Scan a bucket once and write its keys and bodies to a single Parquet table in a new `folder`."""
    return write_table(read_bucket(spark, bucket, escaped), folder)


def _percent_encode(match: re.Match) -> str:
    return "".join(f"%{byte:02x}" for byte in match[0].encode())


def _is_safe_key(key: str) -> bool:
    return "\0" not in key and {"", ".", ".."}.isdisjoint(key.split("/"))


class _Manifest(Store):
    """A table of the distinct keys stored in a bucket."""

    def is_complete(self) -> bool:
        return bool(self.note("is_complete"))

    def add(self, keys: DataFrame) -> None:
        self.commit(
            append={"keys": keys.join(self.read("keys"), "store_key", "left_anti")}
        )

    def strike(self, keys: DataFrame) -> None:
        self.commit(
            replace={
                "keys": self.read("keys").join(
                    keys.select("store_key"), "store_key", "left_anti"
                )
            }
        )


def _open_manifest(
    spark: SparkSession, bucket: str, escaped: bool, folder: str | None
) -> _Manifest | None:
    folder = folder or (f"{bucket}/{_MANIFEST_FOLDER}" if escaped else None)
    return _Manifest(spark, folder, {"keys": "store_key string"}) if folder else None


def _move_files(
    bucket: FolderStore, kept: FolderStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key in filter(bucket.holds, batch["store_key"].to_pylist()):
            bucket.move_out(key, kept)
        yield batch


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder into its entries. Listings on a locally mounted file system are streamed lazily."""
    filesystem, root = fs.FileSystem.from_uri(uri)

    def expand_entry(entry: dict) -> Iterator[dict]:
        path = root + entry["path"]
        if not entry["is_folder"]:
            children = [(path, True)]
        elif isinstance(filesystem, fs.LocalFileSystem):
            children = ((child.path, child.is_file()) for child in os.scandir(path))
        else:
            children = (
                (child.path, child.is_file)
                for child in filesystem.get_file_info(fs.FileSelector(path))
            )
        return (
            {"path": child.removeprefix(root), "is_folder": not is_file}
            for child, is_file in children
        )

    entries = (
        child
        for batch in batches
        for entry in batch.to_pylist()
        for child in expand_entry(entry)
    )
    return map(pa.RecordBatch.from_pylist, batched(entries, 10_000))


def _read_files(
    uri: str, escaped: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)

    def read_file(path: str) -> bytes:
        with filesystem.open_input_stream(root + path, compression=None) as stream:
            return stream.readall()

    def resolve_key(path: str) -> str | None:
        if not escaped:
            return path[1:]
        if path.endswith(_DIGEST_SUFFIX):
            return read_file(path + _KEY_SUFFIX).decode()
        if path.endswith(_OBJECT_SUFFIX):
            return "/".join(
                "" if segment == "%" else unquote(segment)
                for segment in path[1:-1].split("/")
            )
        if path.endswith(_KEY_SUFFIX) or path.startswith(f"/{_MANIFEST_FOLDER}/"):
            return None
        raise ValueError(
            f"{path} is not an escaped name; read a bucket of plain keys with escaped=False"
        )

    paths = (path for batch in batches for path in batch["path"].to_pylist())
    objects = (
        {"store_key": key, "body": read_file(path)}
        for path in paths
        if (key := resolve_key(path)) is not None
    )
    return (
        pa.RecordBatch.from_pylist(chunk, _OBJECT_SCHEMA)
        for chunk in batched(objects, _OBJECTS_PER_BATCH)
    )
