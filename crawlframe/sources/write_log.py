"""A versioned page archive that retains every write until it is pruned."""

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, struct

from crawlframe.functions.times import MICROS_PER_DAY
from crawlframe.operators.pages import WRITE_ORDER, body_sha256
from crawlframe.operators.skew import skew_join
from crawlframe.sources.scratch import new_scratch_path, scratch_scope
from crawlframe.sources.store import Store, partition_value

_WRITE_SCHEMA = (
    "put_id bigint, url string, store_key string, saved_at timestamp, n_bytes bigint"
)

# Large batches are split into several partitions per day, each written by up to this many tasks.
_TASKS_PER_PART = 256
# Maximum number of pruned write IDs to broadcast at once.
_MOST_BROADCAST_IDS = 2_000_000


class WriteLog(Store):
    """A store of page bodies in `writes`, partitioned by batch and day, with metadata of pruned writes in `removed`."""

    partitions = {"writes": ["of_part"]}

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(
            spark,
            folder,
            {
                "writes": f"{_WRITE_SCHEMA}, body binary, part string",
                "removed": _WRITE_SCHEMA,
            },
        )

    def add(self, writes: DataFrame, label: str | None = None) -> None:
        """Append rows of `(put_id, store_key, url, saved_at, body)`. IDs must be new. Idempotent if `label` is set."""
        day_sql = f"unix_micros(saved_at) DIV {MICROS_PER_DAY}"
        task_group_sql = f"spark_partition_id() DIV {_TASKS_PER_PART}"
        partition_key = expr(
            f"concat('batch-{self.version()}-day-', {day_sql}, '-', {task_group_sql})"
        )
        keyed_writes = writes.withColumns(
            {"n_bytes": length("body"), "part": partition_key, "of_part": partition_key}
        )
        self.commit(append={"writes": keyed_writes}, label=label)

    def prune(self, cutoff: datetime | Column) -> None:
        """Delete writes that were superseded by a later write to the same URL and key as of `cutoff`.

        Current pages and snapshots at or after the cutoff are unaffected. Superseded writes are identified without
        reading bodies. Only affected partitions are rewritten, in groups: each group is committed together with its
        `removed` rows, then its old files are deleted where `free` allows. Pruning therefore needs spare storage for
        only one group, and an interruption loses at most one group's work.
        """
        history = self.read("writes").drop("body").where(col("saved_at") <= lit(cutoff))
        history = history.withColumn("written", struct(*WRITE_ORDER))
        latest = history.groupBy("url", "store_key").agg(
            F.max("written").alias("current")
        )
        superseded = (
            skew_join(history, latest, ["url", "store_key"])
            .where("written < current")
            .drop("written", "current")
        )
        with scratch_scope(self.spark):
            scratch_path = new_scratch_path(self.spark)
            superseded.hint("rebalance", "part").write.partitionBy("part").parquet(
                scratch_path
            )
            removed = self.spark.read.schema(superseded.schema).parquet(scratch_path)
            for partitions, n_removed in _group_parts_for_broadcast(
                dict(removed.groupBy("part").count().collect())
            ):
                self._rewrite(
                    partitions, removed.where(col("part").isin(partitions)), n_removed
                )

    def inventory(self) -> DataFrame:
        """Return metadata for every write ever added, with a `kept` flag and the SHA-256 of each retained body."""
        metadata_columns = ("put_id", "url", "store_key", "saved_at")
        retained = self.read("writes").select(
            *metadata_columns, lit(True).alias("kept"), "n_bytes", body_sha256()
        )
        removed = self.read("removed").select(
            *metadata_columns, lit(False), "n_bytes", lit(None)
        )
        return retained.union(removed).toDF(
            *metadata_columns, "kept", "n_bytes", "body_sha256"
        )

    def _rewrite(
        self, partitions: set[str], removed: DataFrame, n_removed: int
    ) -> None:
        """Rewrite `partitions` without the `removed` writes.

        The IDs are broadcast to avoid shuffling bodies, unless a single partition exceeds the broadcast limit.
        """
        folders = [
            folder
            for folder in self.paths("writes")
            if partition_value(folder) in partitions
        ]
        removed_ids = removed.select("put_id").hint(
            "broadcast" if n_removed <= _MOST_BROADCAST_IDS else "merge"
        )
        retained = self.read_folders("writes", folders).join(
            removed_ids, "put_id", "left_anti"
        )
        self.commit(
            append={
                "writes": retained.withColumn("of_part", col("part")),
                "removed": removed,
            },
            retire=folders,
        )
        self.free()


def _group_parts_for_broadcast(
    removal_counts: Mapping[str, int],
) -> Iterator[tuple[set[str], int]]:
    """Yield `(partitions, n_removed)` groups within the broadcast limit. An oversized partition gets its own group."""
    partitions, n_removed = set(), 0
    for partition, count in sorted(removal_counts.items()):
        if partitions and n_removed + count > _MOST_BROADCAST_IDS:
            yield partitions, n_removed
            partitions, n_removed = set(), 0
        partitions.add(partition)
        n_removed += count
    if partitions:
        yield partitions, n_removed
