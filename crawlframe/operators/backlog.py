"""Completed and pending bulk download work, partitioned so that a pass's cost depends only on its own requests.

Each host serves a limited number of URLs per pass, and a per-host cursor tracks how far ahead it is scheduled. New
URLs are scheduled after the cursor and written once, to their pass's partition. A pass reads and retires its partition.

A single host can be scheduled years ahead, so distant passes share a partition (64 passes, then 4,096 and so on),
which is split when it becomes due.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, least, lit
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframe.operators.frontier import unseen
from crawlframe.operators.skew import (
    ChunkedWindow,
    RunningAggregate,
    chunk_rows,
    skew_join,
)
from crawlframe.sources.keyed import KeyedStore
from crawlframe.sources.store import partition_value
from crawlframe.sources.tables import conform_to_schema

ATTEMPT_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "attempt": pa.int32(),
        "host": pa.string(),
        "delay_ms": pa.int64(),
        "depth": pa.int32(),
        "origin": pa.string(),
        "start_ms": pa.int64(),
        "duration_ms": pa.int64(),
        "status_code": pa.int32(),
        "body": pa.binary(),
        "content_type": pa.string(),
        "error": pa.string(),
        "redirects": pa.list_(
            pa.struct({"status_code": pa.int32(), "location": pa.string()})
        ),
        # When the URL's next attempt is due; null for its final attempt.
        "retry_ms": pa.int64(),
    }
)

_REQUEST_SCHEMA = "url string, host string, delay_ms bigint, depth int, origin string"
_TABLE_SCHEMAS = {
    "backlog": f"{_REQUEST_SCHEMA}, attempt int, retry_ms bigint, due_pass bigint",
    "hosts": "host string, lane string, booked_until bigint, free_ms bigint",
}

# Cursors are measured in ticks, each one millionth of a pass.
_TICKS_PER_PASS = 1_000_000
_MAX_SLOT_TICKS = 100 * _TICKS_PER_PASS
_FAN_OUT_BITS = 6


class DownloadStore(KeyedStore):
    """Stores the request `backlog` and the full attempt history, partitioned by the `batch` that completed each URL.

    Failed attempts stay in `unsettled` until their URL's final attempt. A `lane` is a backlog with its own passes.
    `hosts` logs each host's per-lane cursor and its next available time across all lanes; the maximum values apply.
    """

    partitions = {"backlog": ["lane", "passes"], "attempts": ["of_batch"]}

    def __init__(self, spark: SparkSession, folder: str | None = None):
        attempt_ddl = from_arrow_schema(ATTEMPT_SCHEMA).toDDL()
        schemas = {
            "attempts": f"batch string, {attempt_ddl}",
            "unsettled": f"{attempt_ddl}, lane string",
            **_TABLE_SCHEMAS,
        }
        super().__init__(spark, folder, schemas, {"hosts": "host"})

    def attempts(self, batch: str | None = None) -> DataFrame:
        """Return the attempts for all completed URLs, optionally limited to one batch."""
        return self.read_folders(
            "attempts",
            self.paths("attempts") if batch is None else self.batch_folders(batch),
        )

    def batch_folders(self, batch: str, since: int = 0) -> list[str]:
        """List a batch's partitions of `attempts`, optionally only those added after the first `since` commits."""
        return [
            folder
            for folder in self.paths("attempts", since=since)
            if partition_value(folder) == batch
        ]

    def backlog(self, lane: str) -> DataFrame:
        """Return the pending requests in a lane."""
        return self.read_folders("backlog", self.lane_folders(lane))

    def lane_folders(self, lane: str) -> list[str]:
        """List a lane's partitions of `backlog`."""
        return [
            folder
            for folder in self.paths("backlog")
            if folder.split("/")[-2] == f"lane={lane}"
        ]

    def submit(
        self, requests: DataFrame, lane: str, batch: str, pass_s: float, all_new: bool
    ) -> None:
        """Schedule distinct requests, skipping those already pending in the lane or completed in the batch.

        Set `all_new` if there are none to skip. This avoids scanning the lane, unless the batch was already submitted.
        """
        if not re.fullmatch(r"[\w-]+ [\w-]+", f"{lane} {batch}", re.ASCII):
            raise ValueError(
                "lanes and batches are named by letters, digits, '-' and '_'"
            )
        is_resubmission = self.has(f"submit-{batch}")
        if is_resubmission or not all_new:
            requests = unseen(
                requests,
                self.attempts(batch)
                .select("url")
                .union(self.backlog(lane).select("url")),
            )
        self.enqueue(
            requests, lane, pass_s, label=None if is_resubmission else f"submit-{batch}"
        )

    def enqueue(
        self, requests: DataFrame, lane: str, pass_s: float, label: str | None = None
    ) -> None:
        """Schedule distinct requests that are known to be new, without deduplicating against earlier ones."""
        next_pass = self.note(f"next_pass:{lane}")
        if schedule := self._book(requests, lane, next_pass, pass_s):
            schedule["backlog"] = _with_partition_columns(
                schedule["backlog"], lane, next_pass
            )
            self.commit(append=schedule, label=label)

    def due(self, lane: str) -> DataFrame:
        """Return the requests for a lane's next pass, with each host's `free_ms`. The lane must not be empty."""
        while True:
            first_pass, last_pass, folders = self._earliest(lane)
            requests = self.read_folders("backlog", folders)
            if first_pass == last_pass:
                availability = (
                    self.for_join("hosts", requests)
                    .groupBy("host")
                    .agg(F.max("free_ms").alias("free_ms"))
                )
                return skew_join(requests, availability, "host", "left").fillna(
                    0, ["free_ms"]
                )
            self.commit(
                {"backlog": _with_partition_columns(requests, lane, first_pass)},
                retire=folders,
                notes={f"next_pass:{lane}": first_pass},
            )

    def finish_pass(
        self,
        attempts: DataFrame,
        lane: str,
        batch: str,
        pass_s: float,
        is_complete: bool,
    ) -> None:
        """Commit the materialized attempts for the `due` requests. Set `is_complete` if they complete every request.

        URLs awaiting a retry move to the next pass. URLs that were not attempted, because their host was slower than
        scheduled, move to the end of that host's queue so that overdue requests do not accumulate.
        """
        current_pass, _, folders = self._earliest(lane)
        attempts = attempts.withColumn("lane", lit(lane))
        final_attempts = attempts.where("retry_ms IS NULL")
        failures = attempts.where("retry_ms IS NOT NULL").union(self.read("unsettled"))
        completed = final_attempts.unionByName(
            failures.join(final_attempts, ["url", "lane"], "left_semi")
        )
        awaiting_retry = failures.join(final_attempts, ["url", "lane"], "left_anti")
        availability = attempts.groupBy("host", "lane").agg(
            expr("max(start_ms + delay_ms) AS free_ms")
        )
        tables = {
            "attempts": completed.withColumns(
                dict.fromkeys(["batch", "of_batch"], lit(batch))
            ),
            "hosts": availability.withColumn("booked_until", lit(0)),
        }
        if not is_complete:
            retries = awaiting_retry.where(col("lane") == lane).groupBy(
                conform_to_schema(attempts, _REQUEST_SCHEMA).columns
            )
            pending = retries.agg(
                expr("max(attempt) + 1 AS attempt"), F.max("retry_ms").alias("retry_ms")
            )
            pending = pending.withColumn("due_pass", lit(current_pass + 1))
            unattempted = unseen(
                self.read_folders("backlog", folders).where("attempt = 0"), attempts
            )
            if schedule := self._book(unattempted, lane, current_pass + 1, pass_s):
                pending = pending.unionByName(schedule["backlog"])
                tables["hosts"] = tables["hosts"].unionByName(schedule["hosts"])
            tables["backlog"] = _with_partition_columns(pending, lane, current_pass + 1)
        metadata = {
            f"next_pass:{lane}": current_pass + 1,
            "n_passes": self.note("n_passes") + 1,
        }
        self.commit(
            append=tables,
            replace={"unsettled": awaiting_retry},
            retire=folders,
            notes=metadata,
        )
        self.tidy("hosts", _get_latest_host_state)
        self.free()

    def _earliest(self, lane: str) -> tuple[int, int, list[str]]:
        """Return the first pass, last pass and folders of the earliest partition, breaking ties by widest range."""
        spans = {
            folder: tuple(map(int, partition_value(folder).split("-")))
            for folder in self.lane_folders(lane)
        }
        earliest = min(spans.values(), key=lambda span: (span[0], -span[1]))
        return *earliest, [folder for folder, span in spans.items() if span == earliest]

    def _book(
        self, requests: DataFrame, lane: str, next_pass: int, pass_s: float
    ) -> dict[str, DataFrame]:
        """Assign each request a `due_pass`. Return backlog rows and new host cursors by table name, or `{}` if none."""
        min_slot_ticks = -(-_TICKS_PER_PASS // chunk_rows(self.spark))
        slot_ticks = greatest(
            ceil(col("delay_ms") * (_TICKS_PER_PASS / 1000 / pass_s)),
            lit(min_slot_ticks),
        )
        with_slots = conform_to_schema(requests, _REQUEST_SCHEMA).withColumn(
            "turn", least(slot_ticks, lit(_MAX_SLOT_TICKS))
        )
        host_queues = ChunkedWindow.of(with_slots, ["host"], ["depth", "url"])
        if not host_queues.n_rows:
            return {}
        host_state = self.for_join("hosts", host_queues.rows).where(col("lane") == lane)
        cursors = host_state.groupBy("host").agg(
            F.max("booked_until").alias("booked_until")
        )
        with_offsets = host_queues.with_running(
            ahead=RunningAggregate("sum", "turn", include_current=False)
        ).rows
        start_expr = (
            f"greatest(booked_until, {next_pass * _TICKS_PER_PASS}L) + ahead AS start"
        )
        scheduled = skew_join(with_offsets, cursors, "host", "left").selectExpr(
            *with_slots.columns, start_expr
        )
        backlog = scheduled.selectExpr(
            "*",
            "0 AS attempt",
            "0L AS retry_ms",
            f"start DIV {_TICKS_PER_PASS} AS due_pass",
        )
        updated_cursors = scheduled.groupBy("host").agg(
            expr("max(start + turn) AS booked_until")
        )
        return {
            "backlog": conform_to_schema(backlog, _TABLE_SCHEMAS["backlog"]),
            "hosts": updated_cursors.withColumns(
                {"lane": lit(lane), "free_ms": lit(0)}
            ),
        }


def _with_partition_columns(
    requests: DataFrame, lane: str, next_pass: int
) -> DataFrame:
    """Add the partition columns. Partitions further ahead of `next_pass` cover wider ranges of passes."""
    bits = f"int((length(bin(due_pass ^ {next_pass}L)) - 1) DIV {_FAN_OUT_BITS} * {_FAN_OUT_BITS})"
    mask = f"shiftleft(-1L, {bits})"
    pass_range = expr(f"concat(due_pass & {mask}, '-', due_pass | ~{mask})")
    return requests.withColumns({"lane": lit(lane), "passes": pass_range}).hint(
        "rebalance", "passes"
    )


def _get_latest_host_state(hosts: DataFrame) -> DataFrame:
    return hosts.groupBy("host", "lane").agg(
        *(F.max(name).alias(name) for name in ("booked_until", "free_ms"))
    )
