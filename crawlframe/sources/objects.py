"""Bulk saving and loading of pages on the executors, using any object store."""

import time
from collections.abc import Iterator
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws
from pyspark.sql.types import StructType

from crawlframe.operators.skew import get_target_parallelism

_OBJECTS_PER_BATCH = 256


class ObjectStore(Protocol):
    """A key-value store for bytes. It is serialized and sent to the executors, so it should connect lazily."""

    def save(self, key: str, body: bytes) -> None:
        """Create or overwrite an object. Raises on failure."""

    def load(self, key: str) -> bytes | None:
        """Return an object's bytes, or None if it does not exist."""


def save_objects(objects: DataFrame, store: ObjectStore, *order_cols: str) -> DataFrame:
    """Save each row's `body` under its `store_key`, and add `save_ms` and `save_error` columns.

    Rows with a null body are passed through. A failed save is not retried and does not affect the others. All saves
    for a key run in one task, sorted by `order_cols`, so the last successful write wins even if the task is retried.
    Without `order_cols`, keys must be unique and no bodies are shuffled. Materialize the result before reusing it:
    every action on it repeats the saves.
    """
    if order_cols:
        # Distribute rows with a null key evenly to avoid skew.
        partition_key = coalesce("store_key", concat_ws(" ", *order_cols))
        objects = objects.repartition(
            get_target_parallelism(objects.sparkSession), partition_key
        ).sortWithinPartitions("store_key", *order_cols)
    schema = StructType(
        [*objects.schema, *StructType.fromDDL("save_ms bigint, save_error string")]
    )
    return objects.mapInArrow(partial(_save_all, store), schema)


def load_objects(keys: DataFrame, store: ObjectStore, strict: bool = True) -> DataFrame:
    """Load `(store_key, body)` for each distinct `store_key`, with a null body for missing objects.

    A failed load fails the task if `strict` is set, and otherwise also produces a null body.
    """
    partitioned_keys = (
        keys.select("store_key")
        .distinct()
        .repartition(get_target_parallelism(keys.sparkSession))
    )
    return partitioned_keys.mapInArrow(
        partial(_load_all, store, strict), "store_key string, body binary"
    )


def _save_all(
    store: ObjectStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def save(key: str, body: bytes | None) -> tuple[int | None, str | None]:
        if body is None:
            return None, None
        start_time, save_error = time.monotonic(), None
        try:
            store.save(key, body)
        except Exception as error:
            save_error = repr(error)
        return round(1000 * (time.monotonic() - start_time)), save_error

    for batch in batches:
        results = [
            save(key.as_py(), body.as_py())
            for key, body in zip(batch["store_key"], batch["body"])
        ]
        timed_batch = batch.append_column(
            "save_ms", pa.array([duration_ms for duration_ms, _ in results], pa.int64())
        )
        yield timed_batch.append_column(
            "save_error",
            pa.array([save_error for _, save_error in results], pa.string()),
        )


def _load_all(
    store: ObjectStore, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def load(key: str) -> bytes | None:
        try:
            return store.load(key)
        except Exception:
            if strict:
                raise
            return None

    for batch in batches:
        for start in range(0, len(batch), _OBJECTS_PER_BATCH):
            keys = batch.slice(start, _OBJECTS_PER_BATCH)
            yield keys.append_column(
                "body", pa.array(map(load, keys["store_key"].to_pylist()), pa.binary())
            )
