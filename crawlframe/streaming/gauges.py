"""Streaming aggregations for live crawl counters and queue gauges, with updates persisted after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, when, window
from pyspark.sql.streaming import StreamingQuery

from crawlframe.functions.times import floor_to_interval
from crawlframe.sources.scratch import materialize
from crawlframe.sources.store import READER_GRACE_SECONDS, Store
from crawlframe.streaming.events import drop_late_events, deduplicate_stream
from crawlframe.streaming.runner import start_foreach_batch_query

_COUNTER_CONDITIONS = {
    "pages_fetched": "op = 'fetch' AND status_code = 200",
    "fetch_errors": "op = 'fetch' AND NOT ok",
    "robots_blocked": "op = 'robots' AND NOT ok",
    "upload_errors": "op = 'upload' AND NOT ok",
    "download_errors": "op = 'download' AND NOT ok",
    "pages_parsed": "op = 'parse' AND ok",
}
_COUNTERS = {
    **{
        name: f"count_if({condition})"
        for name, condition in _COUNTER_CONDITIONS.items()
    },
    "links_found": f"coalesce(sum(if({_COUNTER_CONDITIONS['pages_parsed']}, n_links, NULL)), 0)",
}


class CrawlCounters(Store):
    """Fetcher and parser counters per tumbling window, stored as a changelog in the `windows` table."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, window_s: int = 5
    ):
        counter_ddl = ", ".join(f"{name} bigint" for name in _COUNTERS)
        schema = (
            f"window_start timestamp, slice_start timestamp, version int, {counter_ddl}"
        )
        super().__init__(spark, folder, {"windows": schema})
        self._window_s = window_s

    def start(
        self, crawl_log: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that aggregates the crawl log in arrival order.

        Event time is capped at arrival time so that a node with a fast clock cannot advance the watermark and
        make on-time events appear late. That node's events form a partial aggregate (slice) of their window.

        Events that match no counter condition only ensure that their window appears in the output. One per window
        is enough, so most are dropped before the shuffle and never enter the deduplication state.
        """
        is_counted = expr(
            " OR ".join(f"({condition})" for condition in _COUNTER_CONDITIONS.values())
        )
        events = drop_late_events(crawl_log).select(
            "event_id",
            expr("least(ts, arrived_at) AS event_time"),
            expr("if(ts > arrived_at, ts, NULL) AS ts_if_ahead"),
            when(is_counted, None)
            .otherwise(floor_to_interval("ts", self._window_s))
            .alias("only_opens"),
            "op",
            "ok",
            "status_code",
            "n_links",
        )
        updates = (
            deduplicate_stream(events, "event_id", "event_time", alike="only_opens")
            .groupBy(
                window("event_time", f"{self._window_s} seconds"),
                floor_to_interval(
                    "coalesce(ts_if_ahead, event_time)", self._window_s
                ).alias("window_start"),
            )
            .agg(*(expr(agg_expr).alias(name) for name, agg_expr in _COUNTERS.items()))
            .selectExpr("window_start", "window.start AS slice_start", *_COUNTERS)
        )

        def write_batch(batch_df: DataFrame, label: str) -> None:
            self.commit(
                append={"windows": batch_df.withColumn("version", lit(self.version()))},
                label=label,
            )

        return start_foreach_batch_query(
            updates, self, "counters", write_batch, trigger_interval, stateful=True
        )

    def result(self) -> DataFrame:
        """Return the latest counters for each window, including windows that are still open."""
        latest_slices = (
            self.read("windows")
            .groupBy("window_start", "slice_start")
            .agg(*(max_by(name, "version").alias(name) for name in _COUNTERS))
        )
        return latest_slices.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in _COUNTERS)
        )


class QueueGauges(Store):
    """Per-queue push/pop counts, backlog and oldest pending entry, stored in `gauges`. Handles out-of-order events.

    The gauges are derived from `ledger`, which holds the pending entries and a totals row per queue (null
    `entry_id`). Its size scales with the backlog rather than the event history: data replaced by one batch is
    vacuumed by a later one, after a grace period of `readers_s` seconds for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        readers_s: float = READER_GRACE_SECONDS,
    ):
        totals_ddl = "queue_name string, n_pushed bigint, n_popped bigint, depth bigint"
        schemas = {
            "ledger": f"{totals_ddl}, entry_id bigint, pushed_at timestamp",
            "gauges": f"{totals_ddl}, n_waiting bigint, oldest_waiting_at timestamp",
        }
        super().__init__(spark, folder, schemas)
        self._readers_s = readers_s

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over `(event_id, ts, queue_name, entry_id, delta)`, deduplicated by `event_id`."""
        updates = (
            deduplicate_stream(events, "event_id")
            .selectExpr(
                "queue_name",
                "explode(array(entry_id, NULL)) AS entry_id",
                "ts",
                "delta",
            )
            .groupBy("queue_name", "entry_id")
            .agg(
                expr("count_if(delta > 0) AS n_pushed"),
                expr("count_if(delta < 0) AS n_popped"),
                expr("sum(delta) AS depth"),
                expr("min(if(delta > 0, ts, NULL)) AS pushed_at"),
            )
        )

        def write_batch(batch_df: DataFrame, label: str) -> None:
            join_condition = expr(
                "old.queue_name = new.queue_name AND old.entry_id <=> new.entry_id"
            )
            unchanged_rows = (
                self.read("ledger")
                .alias("old")
                .join(batch_df.alias("new"), join_condition, "left_anti")
            )
            upsert_rows = batch_df.where(
                "entry_id IS NULL OR (n_pushed > 0 AND n_popped = 0)"
            )
            ledger = materialize(unchanged_rows.unionByName(upsert_rows))
            total_columns = ("n_pushed", "n_popped", "depth")
            gauges = ledger.groupBy("queue_name").agg(
                *(
                    expr(f"sum({name}) FILTER (WHERE entry_id IS NULL) AS {name}")
                    for name in total_columns
                ),
                expr("count(entry_id) AS n_waiting"),
                expr(
                    "min(pushed_at) FILTER (WHERE entry_id IS NOT NULL) AS oldest_waiting_at"
                ),
            )
            self.commit(replace={"ledger": ledger, "gauges": gauges}, label=label)
            self.free(self._readers_s)

        return start_foreach_batch_query(
            updates, self, "gauges", write_batch, trigger_interval, stateful=True
        )

    def result(self) -> DataFrame:
        """Return the current gauges, one row per queue."""
        return self.read("gauges")
