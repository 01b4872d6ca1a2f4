"""Streaming views of the crawl log: host sessions, error alerts and handoff lag.

Spark's session windows and stream-stream outer joins emit a row only after the watermark passes it, so they
omit the last 15 minutes, which matter most for monitoring. These views publish recent rows immediately as
provisional, then move them to the `settled` table once no on-time event can change them.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from crawlframe.functions.times import millis_between
from crawlframe.operators.skew import ChunkedWindow, RunningAggregate
from crawlframe.sources.scratch import materialize
from crawlframe.sources.store import READER_GRACE_SECONDS, Store
from crawlframe.streaming.events import (
    WATERMARK_DELAY,
    drop_late_events,
    deduplicate_stream,
)
from crawlframe.streaming.runner import start_foreach_batch_query

_HOST_FETCH_FILTER = "op = 'fetch' AND host IS NOT NULL"


class Monitor(Store, ABC):
    """Base class for views that store results in `settled` and `provisional`, and cross-batch state in `open`.

    Data replaced by a batch is deleted by a later batch, after a reader grace period of `readers_s` seconds.
    """

    #: SQL predicate that selects the input events, and the columns needed besides the event ID and timestamps.
    events: str
    columns: tuple[str, ...]
    #: Schemas of the result and of the state carried between batches.
    result_schema: str
    open_schema: str
    #: SQL predicate for the `advance` rows that may appear in the result. Other rows are dropped once finalized.
    shown = "TRUE"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        readers_s: float = READER_GRACE_SECONDS,
    ):
        schemas = {
            "settled": self.result_schema,
            "provisional": self.result_schema,
            "open": self.open_schema,
        }
        super().__init__(spark, folder, schemas)
        self._readers_s = readers_s

    @abstractmethod
    def advance(self, events: DataFrame, open_rows: DataFrame) -> DataFrame:
        """Merge events into the open rows and add `reaches`, the latest `ts` that could still affect each row."""

    def publish(self, df: DataFrame) -> DataFrame:
        """Convert the output of `advance` into result rows."""
        return df

    def start(
        self, log: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume the crawl log in arrival order, deduplicated by `event_id`."""

        def process_batch(batch: DataFrame, label: str) -> None:
            latest_arrival = batch.agg(F.max("arrived_at")).scalar()
            state = self.advance(batch, self.read("open"))
            # Apply the delay twice: once for ingestion latency, and once for out-of-order events within the watermark.
            is_settled = coalesce(
                expr(f"reaches + 2 * INTERVAL {WATERMARK_DELAY}") < latest_arrival,
                lit(False),
            )
            state = materialize(
                state.withColumn("is_settled", is_settled).where(
                    f"NOT is_settled OR ({self.shown})"
                )
            )
            open_rows = state.where("NOT is_settled")
            self.commit(
                append={"settled": self.publish(state.where("is_settled"))},
                replace={"open": open_rows, "provisional": self.publish(open_rows)},
                label=label,
            )
            self.free(self._readers_s)

        events = (
            drop_late_events(log)
            .where(self.events)
            .select("event_id", "ts", "arrived_at", *self.columns)
        )
        return start_foreach_batch_query(
            deduplicate_stream(events, "event_id", "arrived_at"),
            self,
            "monitor",
            process_batch,
            trigger_interval,
            stateful=True,
        )

    def result(self) -> DataFrame:
        """Return the union of settled and provisional rows at the current version."""
        version = self.version()
        return self.read("settled", version).union(self.read("provisional", version))


class HostSessions(Monitor):
    """Sessionizes fetches by host, starting a new session after a gap of more than one minute."""

    events = _HOST_FETCH_FILTER
    columns = ("host", "ok")
    result_schema = "host string, started_at timestamp, last_at timestamp, n_fetches bigint, n_failed bigint"
    open_schema = result_schema
    gap = "60 seconds"

    def advance(self, events: DataFrame, open_rows: DataFrame) -> DataFrame:
        aggregates = (
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_fetches").alias("n_fetches"),
            F.sum("n_failed").alias("n_failed"),
        )
        # Fetches in the same tumbling window of length `gap` always share a session. Pre-aggregating them
        # leaves at most one row per host per minute to sort, regardless of traffic.
        partial_sessions = (
            events.selectExpr(
                "host",
                "ts AS started_at",
                "ts AS last_at",
                "1 AS n_fetches",
                "int(NOT ok) AS n_failed",
            )
            .groupBy("host", window("started_at", self.gap))
            .agg(*aggregates)
            .drop("window")
        )
        window_spec = (["host"], ["started_at", "last_at", "n_fetches", "n_failed"])
        return (
            partial_sessions.unionByName(open_rows)
            .withColumn(
                "busy_until",
                RunningAggregate("max", "last_at", include_current=False).over(
                    *window_spec
                ),
            )
            .withColumn(
                "session",
                RunningAggregate(
                    "sum", f"int(started_at > busy_until + INTERVAL {self.gap})"
                ).over(*window_spec),
            )
            .groupBy("host", "session")
            .agg(*aggregates)
            .withColumn("reaches", expr(f"last_at + INTERVAL {self.gap}"))
        )


class ErrorAlerts(Monitor):
    """Flags five-minute sliding windows in which a host had at least ten fetches and at least half failed."""

    events = _HOST_FETCH_FILTER
    columns = ("host", "ok", "status_code")
    result_schema = "host string, window_start timestamp, n_fetches bigint, n_failed bigint, n_throttled bigint"
    open_schema = result_schema
    width, slide = "5 minutes", "1 minute"
    min_fetches = 10

    def advance(self, events: DataFrame, open_rows: DataFrame) -> DataFrame:
        windowed_events = events.withColumn(
            "window", window("ts", self.width, self.slide)
        ).selectExpr(
            "host",
            "window.start AS window_start",
            "1 AS n_fetches",
            "int(NOT ok) AS n_failed",
            "if(status_code IN (429, 503), 1, 0) AS n_throttled",
        )
        return (
            windowed_events.unionByName(open_rows)
            .groupBy("host", "window_start")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_fetches", "n_failed", "n_throttled")
                )
            )
            .withColumn("reaches", expr(f"window_start + INTERVAL {self.width}"))
        )

    def publish(self, df: DataFrame) -> DataFrame:
        return df.where(
            f"n_fetches >= {self.min_fetches} AND 2 * n_failed >= n_fetches"
        )


class HandoffLag(Monitor):
    """Measures the lag from page upload to parser download; `stalled` means no download within five minutes."""

    events = "url IS NOT NULL AND (op = 'download' OR (op = 'upload' AND ok))"
    columns = ("url", "op")
    result_schema = "event_id bigint, url string, lag_ms bigint, stalled boolean"
    open_schema = "event_id bigint, url string, ts timestamp, is_download boolean"
    shown = "NOT is_download"
    patience = "5 minutes"

    def advance(self, events: DataFrame, open_rows: DataFrame) -> DataFrame:
        # A single backward scan per URL finds the next download for each upload, avoiding a join.
        transfers = events.selectExpr(
            "event_id", "url", "ts", "op = 'download' AS is_download"
        ).unionByName(open_rows)
        return (
            ChunkedWindow.of_stored(
                transfers, ["url"], ["ts", "is_download", "event_id"]
            )
            .with_running(
                pickup_at=RunningAggregate(
                    "min", "if(is_download, ts, NULL)", backward=True
                )
            )
            .rows.withColumn("reaches", expr(f"ts + INTERVAL {self.patience}"))
        )

    def publish(self, df: DataFrame) -> DataFrame:
        lag_ms = when(expr("pickup_at <= reaches"), millis_between("ts", "pickup_at"))
        return df.where(self.shown).withColumns(
            {"lag_ms": lag_ms, "stalled": lag_ms.isNull()}
        )
