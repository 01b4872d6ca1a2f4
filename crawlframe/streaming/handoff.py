"""Notify downstream services of new commits through a flat directory of signal files.

A file stream lists all of its directories on every trigger, and a `Store` has one directory per commit. To avoid that
cost, the producer writes one small signal file per commit. The consumer streams these files and reads the commits
after its own cursor. Each signal supersedes the earlier ones, so the directory stays small in long-running services.
"""

from uuid import uuid4

from pyspark.sql import DataFrame

from crawlframe.sources.files import FileSystem
from crawlframe.sources.store import Store

# Path of the latest signal written by this process, keyed by folder. Only these files are ever deleted.
_published_signals: dict[str, str] = {}


def publish_signal(store: Store, topic: str, version: int) -> None:
    """Signal that the store has data as of `version`. Idempotent, and a no-op for version 0."""
    folder = _topic_folder(store, topic)
    fs = FileSystem(store.spark, folder)
    temp_path = f"{folder}/.{uuid4().hex}"
    if version and not fs.exists(f"{folder}/{version}"):
        fs.write_text(temp_path, str(version))
        fs.rename(temp_path, f"{folder}/{version}")
        if folder in _published_signals:
            fs.remove(_published_signals[folder])
        _published_signals[folder] = f"{folder}/{version}"


def stream_signals(store: Store, topic: str) -> DataFrame:
    """Stream the `version` of each signal on a topic, skipping signals that are replaced before being read."""
    folder = _topic_folder(store, topic)
    FileSystem(store.spark, folder).make_folder(folder)
    return (
        store.spark.readStream.option("ignoreMissingFiles", True)
        .text(folder)
        .selectExpr("int(value) AS version")
    )


def _topic_folder(store: Store, topic: str) -> str:
    return f"{store.folder}/signals/{topic}"
