"""Queue depth and wait time reports, computed from push and pop events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crawlframe.functions.times import millis_between, floor_to_utc_hour
from crawlframe.operators.skew import ChunkedWindow, RunningAggregate, skew_join
from crawlframe.reports.metrics import deduplicate_events


def queue_depth(events: DataFrame, interval: str = "5 seconds") -> DataFrame:
    """Compute each queue's net change and depth at the end of every interval with activity."""
    changes = (
        deduplicate_events(events, "true", "queue_name", "ts", "delta")
        .groupBy("queue_name", F.window("ts", interval).end.alias("interval_end"))
        .agg(F.sum("delta").alias("net_change"))
    )
    window = ChunkedWindow.of(changes, ["queue_name"], ["interval_end"])
    return window.with_running(depth=RunningAggregate("sum", "net_change")).rows


def queue_wait_times(events: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum wait time per queue and UTC hour of the push.

    Wait time runs from an entry's first push to its first pop at or after that push. Percentiles are derived
    from a cumulative histogram to avoid collecting all of an hour's wait times in a single task.
    """
    entry_keys = ["queue_name", "entry_id"]
    hour_keys = ["queue_name", "hour_start"]
    first_pushes = (
        events.where("delta > 0")
        .groupBy(entry_keys)
        .agg(F.min("ts").alias("pushed_at"))
    )
    entries = (
        skew_join(events, first_pushes, entry_keys)
        .groupBy(*entry_keys, "pushed_at")
        .agg(expr("min(ts) FILTER (WHERE delta < 0 AND ts >= pushed_at) AS popped_at"))
        .withColumns(
            {
                "hour_start": floor_to_utc_hour("pushed_at"),
                "wait_ms": millis_between("pushed_at", "popped_at"),
            }
        )
    )
    histogram = entries.groupBy(*hour_keys, "wait_ms").agg(
        expr("count(*) AS n_entries"), expr("count(popped_at) AS n_popped")
    )
    cumulative = ChunkedWindow.of(histogram, hour_keys, ["wait_ms"]).with_running(
        n_within=RunningAggregate("sum", "n_popped"),
        n_beyond=RunningAggregate(
            "sum", "n_popped", backward=True, include_current=False
        ),
    )
    return cumulative.rows.groupBy(hour_keys).agg(
        expr("sum(n_entries) AS n_entries"),
        expr("sum(n_entries - n_popped) AS n_waiting"),
        expr("min(wait_ms) FILTER (WHERE n_within >= n_beyond) AS p50_ms"),
        expr("min(wait_ms) FILTER (WHERE n_within >= 19 * n_beyond) AS p95_ms"),
        expr("max(wait_ms) AS max_ms"),
    )
