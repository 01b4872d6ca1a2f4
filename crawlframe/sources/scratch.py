"""Scratch tables in the shared folder configured by `spark.checkpoint.dir`.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate sizes for join planning.
Each application uses its own unique subfolder, which is deleted on exit.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from crawlframe.sources.files import FileSystem

#: Write option that skips the `_SUCCESS` marker, for tables whose completion is tracked elsewhere.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_TARGET_PARTITION_BYTES = 4 << 20

_application_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit, so long-running jobs do not accumulate them."""
    folder = new_scratch_path(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystem(spark, folder).remove(folder)


def write_table(
    rows: DataFrame, folder: str | None = None, **options: str
) -> DataFrame:
    """Write `rows` as Parquet to a new `folder` (a scratch path by default) and read them back."""
    folder = folder or new_scratch_path(rows.sparkSession)
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Write `rows` to a scratch table to avoid recomputation. If `lasting`, the table outlives any `scratch_scope`."""
    spark = rows.sparkSession
    folder = (
        f"{_application_folder(spark)}/{uuid4().hex}"
        if lasting
        else new_scratch_path(spark)
    )
    materialized = write_table(rows, folder, **NO_SUCCESS_FILE)
    _table_folders[materialized] = folder
    return materialized


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce a result of `materialize` based on its size on disk, to avoid writing many small files."""
    folder = _table_folders[df]
    coalesced = df.coalesce(
        FileSystem(df.sparkSession, folder).size(folder) // _TARGET_PARTITION_BYTES + 1
    )
    _table_folders[coalesced] = folder
    return coalesced


def release(df: DataFrame) -> None:
    """Delete the files of a `materialize` result that is no longer needed. No-op for any other DataFrame."""
    if folder := _table_folders.pop(df, None):
        FileSystem(df.sparkSession, folder).remove(folder)


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates as observed metrics, collected during the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = (
        expr(aggregate).alias(name) for name, aggregate in aggregates.items()
    )
    return rows.observe(observation, *metric_exprs), observation


def materialize_with_metrics(
    rows: DataFrame, /, lasting: bool = False, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return named SQL aggregates over them, without running a second job."""
    observed, observation = observe_metrics(rows, **aggregates)
    return materialize(observed, lasting), observation.get


def _application_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    if root not in _application_folders:
        folder = f"{root}/crawlframe-{uuid4().hex}"
        fs = FileSystem(spark, folder)
        fs.make_folder(folder)
        fs.remove_at_exit(folder)
        _application_folders[root] = folder
    return _application_folders[root]


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
