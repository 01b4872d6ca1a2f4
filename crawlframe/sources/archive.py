"""Page archive table: a key-value store of page bodies with last-write-wins semantics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, max_by, sha2, struct

from crawlframe.functions import urls
from crawlframe.operators.skew import prefilter_by_keys
from crawlframe.sources.keyed import KeyedStore
from crawlframe.sources.store import READER_GRACE_SECONDS

_OBJECT_SCHEMA = (
    "store_key string, saved_at timestamp, generation int, put_id bigint, url string, body binary, "
    "first_generation int, n_writes bigint"
)
_WRITE_SCHEMA = "generation int, put_id bigint"

# A shard is compacted after this many upserts, which bounds the number of versions a read has to merge.
_MAX_VERSIONS = 4


def responses_to_writes(responses: DataFrame) -> DataFrame:
    """Convert each successful response with a complete body to an archive write, timestamped at completion."""
    return responses.where(
        "status_code = 200 AND body IS NOT NULL AND error IS NULL"
    ).select(
        col("response_id").alias("put_id"),
        urls.storage_key("url").alias("store_key"),
        "url",
        expr(
            "timestamp_micros(unix_micros(started_at) + duration_ms * 1000) AS saved_at"
        ),
        "body",
    )


class PageArchive(KeyedStore):
    """Objects keyed by `store_key`. The latest version is chosen by `saved_at`, then `generation`, then `put_id`.

    The table is merge-on-read: an upsert deduplicates its batch and appends it to the shards, and a read selects the
    latest version across batches without a shuffle. Writes may arrive out of order. Only repeatedly written shards are
    compacted. A later upsert deletes the superseded files after a reader grace period of `readers_s` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        readers_s: float = READER_GRACE_SECONDS,
    ):
        keys = {"objects": "store_key", "writes": "put_id"}
        super().__init__(
            spark, folder, {"objects": _OBJECT_SCHEMA, "writes": _WRITE_SCHEMA}, keys
        )
        self._readers_s = readers_s

    def upsert(
        self, writes: DataFrame, generation: int = 0, label: str | None = None
    ) -> None:
        """Upsert `(put_id, store_key, url, saved_at, body)` rows, ignoring duplicate and already applied writes.

        `put_id` identifies a write within a generation. A batch with a `label` is applied at most once and is assumed
        to contain only new writes.
        """
        if label and self.has(label):
            return
        writes = writes.selectExpr(
            "*",
            f"{generation} AS generation",
            f"{generation} AS first_generation",
            "1L AS n_writes",
        )
        new_writes = writes.select("store_key", "generation", "put_id").distinct()
        if not label:
            applied_writes = self.for_join("writes", new_writes).where(
                f"generation = {generation}"
            )
            new_writes = new_writes.join(applied_writes, "put_id", "left_anti")
        write_counts = new_writes.groupBy("store_key").agg(count("*").alias("n_writes"))
        objects = (
            _get_current_objects(writes)
            .drop("n_writes")
            .join(write_counts, "store_key")
        )
        self.commit(append={"objects": objects, "writes": new_writes}, label=label)
        self.tidy("objects", _get_current_objects, _MAX_VERSIONS)
        self.tidy("writes")
        self.free(self._readers_s)

    def objects(self) -> DataFrame:
        """Return the latest version of each object, including its body."""
        return _get_current_objects(self.read("objects"))

    def load(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up `objects` by `store_key`, reading only the matching partitions. May return a few extra rows."""
        return _get_current_objects(
            prefilter_by_keys(
                self.near("objects", lookup_keys), lookup_keys, "store_key"
            )
        )

    def listing(self) -> DataFrame:
        """Return `objects` with each body replaced by its `n_bytes` and `body_sha256`."""
        return _select_latest_versions(
            self.read("objects"),
            n_bytes=length("body").cast("long"),
            body_sha256=sha2("body", 256),
        )

    def merge_batches(self) -> None:
        """Compact all shards now, keeping only the latest version of each object."""
        self.commit(replace={"objects": self.objects()})
        self.free(self._readers_s)


def _get_current_objects(objects: DataFrame) -> DataFrame:
    return _select_latest_versions(objects, body=col("body"))


def _select_latest_versions(objects: DataFrame, **value_cols: Column) -> DataFrame:
    order_cols = ["saved_at", "generation", "put_id"]
    return (
        objects.withColumns(value_cols)
        .groupBy("store_key")
        .agg(
            max_by(struct(*order_cols, "url", *value_cols), struct(*order_cols)).alias(
                "winner"
            ),
            F.min("first_generation").alias("first_generation"),
            F.sum("n_writes").alias("n_writes"),
        )
        .select("store_key", "winner.*", "first_generation", "n_writes")
    )
