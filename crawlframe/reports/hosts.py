"""Host reports: outages, crawl delay violations and robots.txt changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from crawlframe.functions.times import millis_between
from crawlframe.operators.robots import (
    USER_AGENT,
    apply_robots,
    build_host_policies,
    with_policy,
)
from crawlframe.operators.skew import ChunkedWindow, RunningAggregate
from crawlframe.reports.metrics import deduplicate_events


def host_outages(crawl_log: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find runs of at least `min_failures` consecutive failed fetches per host, with their recovery times."""
    # Gaps and islands: a run of failures and the success that ends it share the same count of prior successes.
    window = _build_fetch_window(crawl_log, "ok", "duration_ms").with_running(
        run=RunningAggregate("sum", "int(ok)", include_current=False)
    )
    runs = window.rows.groupBy("host", "run").agg(
        expr("min_by(event_id, struct(ts, event_id)) AS first_event_id"),
        expr("min(ts) AS started_at"),
        expr("max(ts) FILTER (WHERE NOT ok) AS last_failed_at"),
        expr("count_if(NOT ok) AS n_failures"),
        expr("coalesce(sum(duration_ms) FILTER (WHERE NOT ok), 0) AS wasted_ms"),
        expr("max(ts) FILTER (WHERE ok) AS recovered_at"),
    )
    return runs.where(f"n_failures >= {min_failures}").select(
        "first_event_id",
        "host",
        "started_at",
        "last_failed_at",
        "n_failures",
        "wasted_ms",
        "recovered_at",
    )


def politeness_audit(crawl_log: DataFrame, policies: DataFrame) -> DataFrame:
    """Count crawl delay violations per host, and how many of them followed a fetch on a different node."""
    window = _build_fetch_window(crawl_log, "node")
    gaps = window.with_running(before=window.previous("node")).rows.select(
        "host",
        millis_between("before.ts", "ts").alias("gap_ms"),
        expr("node != before.node AS crosses"),
    )
    return (
        with_policy(gaps, policies)
        .groupBy("host", "delay_ms")
        .agg(
            expr("count(*) AS n_fetches"),
            expr("count_if(gap_ms < delay_ms) AS n_violations"),
            expr("count_if(gap_ms < delay_ms AND crosses) AS n_cross_node"),
            expr("min(gap_ms) AS min_gap_ms"),
        )
    )


def robots_change_audit(
    writes: DataFrame, robots_files: DataFrame, user_agent: str = USER_AGENT
) -> DataFrame:
    """Find archived URLs whose allowed status differs between their host's first and latest robots.txt."""
    archived_urls = writes.groupBy("url").agg(count("*").alias("n_captures"))
    initial_checks = apply_robots(
        archived_urls, build_host_policies(robots_files, user_agent)
    )
    latest_checks = apply_robots(
        initial_checks.selectExpr("url", "n_captures", "allowed AS allowed_then"),
        build_host_policies(robots_files, user_agent, newest=True),
    )
    return latest_checks.where("allowed != allowed_then").selectExpr(
        "url", "host", "allowed AS allowed_now", "rule_line", "n_captures"
    )


def _build_fetch_window(crawl_log: DataFrame, *columns: str) -> ChunkedWindow:
    fetches = deduplicate_events(
        crawl_log, "op = 'fetch' AND host IS NOT NULL", "host", "ts", *columns
    )
    return ChunkedWindow.of(fetches, ["host"], ["ts", "event_id"])
