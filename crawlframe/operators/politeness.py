"""Per-host rate limiting, computed as a request schedule instead of enforced by sleeping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from crawlframe.operators.addresses import with_host
from crawlframe.operators.robots import with_policy
from crawlframe.operators.skew import ChunkedWindow, RunningAggregate


def host_delays(frontier: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute each queued host's delay between requests and the minimum time to fetch its distinct URLs."""
    valid_urls = with_host(frontier.select("url").distinct()).where("host IS NOT NULL")
    backlog = valid_urls.groupBy("host").agg(count("*").alias("n_urls"))
    return with_policy(backlog, policies).selectExpr(
        "host",
        "crawl_delay_ms",
        "delay_ms",
        "n_urls",
        "try_multiply(n_urls - 1, delay_ms) AS drain_ms",
    )


def politeness_slots(
    items: DataFrame, ready_at: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each item's `slot` within its `host` and the earliest `start_at` that respects the host's `delay_ms`.

    The recurrence `start[i] = max(ready[i], start[i-1] + delay)` unrolls to
    `i * delay + max(ready[j] - j * delay for j <= i)`: two running aggregates, which parallelize across tasks
    even for very large hosts. `start_at` is null if an extreme crawl delay overflows the timestamp range.
    """
    offset = "try_multiply(slot, delay_ms * 1000)"
    return (
        ChunkedWindow.of(items, ["host"], order_by)
        .with_running(slot=RunningAggregate("sum", "1", include_current=False))
        .with_running(
            anchor=RunningAggregate(
                "max", f"try_subtract(unix_micros({ready_at}), {offset})"
            )
        )
        .rows.withColumn(
            "start_at", expr(f"timestamp_micros(try_add(anchor, {offset}))")
        )
        .drop("anchor")
    )
