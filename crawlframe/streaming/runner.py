"""Exactly-once delivery of micro-batches into a `Store`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crawlframe.sources.scratch import new_scratch_path, scratch_scope
from crawlframe.sources.store import Store

# Receives a micro-batch and a commit label. It must commit exactly once, using that label.
BatchHandler = Callable[[DataFrame, str], None]

_STATE_SETTINGS = {
    # State that is never evicted must be stored on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output here waits for a watermark, so state eviction can be deferred to the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start_foreach_batch_query(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    trigger_interval: str | None,
    stateful: bool = False,
    afterwards: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler` and checkpoints in the store's folder.

    `trigger_interval` is a duration such as "10 seconds", or None to process the available input and stop. After
    a crash Spark replays the last batch, which is skipped if it was already committed. A `stateful` query uses
    update output mode. The `afterwards` callback runs after every batch, including skipped ones.
    """
    spark = store.spark

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id}"
        with scratch_scope(spark):
            if stateful:
                # Stateful operators must run exactly once per batch, even on replay. Reading the copy through
                # the outer session also re-enables adaptive query execution, which stateful queries disable.
                scratch_path = new_scratch_path(spark)
                batch.write.parquet(scratch_path)
                batch = spark.read.schema(batch.schema).parquet(scratch_path)
            if not store.has(label):
                handler(batch, label)
        if afterwards:
            afterwards()

    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", f"{store.folder}/_checkpoints/{name}")
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _state_defaults(spark) if stateful else nullcontext():
        return writer.start()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state settings, so a query started in the block inherits them."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
