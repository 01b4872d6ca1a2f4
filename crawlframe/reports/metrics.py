"""Dashboard metrics computed from the crawl event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from crawlframe.functions.times import to_utc_date, floor_to_utc_hour

# Upper bounds of the conventional default latency buckets, in milliseconds.
LATENCY_BUCKETS_MS = (5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000)

# Maps each funnel stage to the operation that must succeed for a URL to reach it.
_STAGES = {
    "allowed": "robots",
    "fetched": "fetch",
    "stored": "upload",
    "loaded": "download",
    "parsed": "parse",
}


def deduplicate_events(events: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Filter and deduplicate events. Duplicates are exact copies, so only the selected columns are shuffled."""
    return events.where(condition).selectExpr("event_id", *columns).distinct()


def count_events(crawl_log: DataFrame, queue_events: DataFrame) -> DataFrame:
    """Count events and links found by `kind` (an operation, or a queue push or pop), host, success and status."""
    detail_cols = (
        "coalesce(host, '') AS host",
        "ok",
        "coalesce(status_code, 0) AS status_code",
        "n_links",
    )
    crawl_ops = deduplicate_events(crawl_log, "true", "op AS kind", *detail_cols)
    queue_ops = deduplicate_events(
        queue_events,
        "true",
        "concat(queue_name, if(delta > 0, '_push', '_pop')) AS kind",
    )
    all_ops = crawl_ops.union(
        queue_ops.selectExpr(
            "*", "'' AS host", "true AS ok", "0 AS status_code", "0 AS n_links"
        )
    )
    return all_ops.groupBy("kind", "host", "ok", "status_code").agg(
        expr("count(*) AS n_events"), expr("coalesce(sum(n_links), 0) AS links_found")
    )


def pages_fetched(crawl_log: DataFrame) -> DataFrame:
    """Count responses with status 200 per node and UTC hour, with a running total per node."""
    fetches = deduplicate_events(
        crawl_log, "op = 'fetch' AND status_code = 200", "node", "ts"
    )
    hourly_counts = fetches.groupBy(
        "node", floor_to_utc_hour("ts").alias("hour_start")
    ).agg(count("*").alias("n_fetched"))
    return hourly_counts.selectExpr(
        "*",
        "sum(n_fetched) OVER (PARTITION BY node ORDER BY hour_start) AS running_total",
    )


def fetch_errors(crawl_log: DataFrame) -> DataFrame:
    """Count final fetch failures by host, status and error type. Null keys become 0 or an empty string."""
    failures = deduplicate_events(
        crawl_log,
        "op = 'fetch' AND NOT ok",
        "coalesce(host, '') AS host",
        "coalesce(status_code, 0) AS status_code",
        "coalesce(error_type, '') AS error_type",
        "url",
        "ts",
    )
    return failures.groupBy("host", "status_code", "error_type").agg(
        expr("count(*) AS n_errors"),
        expr("count(DISTINCT url) AS n_urls"),
        expr("max(ts) AS last_at"),
    )


def robots_blocked(crawl_log: DataFrame) -> DataFrame:
    """Count total and blocked robots.txt checks per host."""
    checks = deduplicate_events(
        crawl_log, "op = 'robots'", "coalesce(host, '') AS host", "ok"
    )
    counts = checks.groupBy("host").agg(
        expr("count(*) AS n_checked"), expr("count_if(NOT ok) AS n_blocked")
    )
    return counts.selectExpr("*", "n_blocked / n_checked AS blocked_share")


def parse_yield(crawl_log: DataFrame) -> DataFrame:
    """Count parsed pages, in-scope links before deduplication, and pages without links per host and UTC day."""
    parses = deduplicate_events(
        crawl_log, "op = 'parse' AND ok", "coalesce(host, '') AS host", "ts", "n_links"
    )
    return parses.groupBy("host", to_utc_date("ts").alias("day")).agg(
        expr("count(*) AS pages_parsed"),
        expr("coalesce(sum(n_links), 0) AS links_found"),
        expr("count_if(n_links = 0) AS linkless_pages"),
    )


def storage_errors(crawl_log: DataFrame) -> DataFrame:
    """Count total and failed archive uploads and downloads per UTC hour."""
    calls = deduplicate_events(
        crawl_log, "op IN ('upload', 'download')", "op", "ts", "ok"
    )
    counts = calls.groupBy("op", floor_to_utc_hour("ts").alias("hour_start")).agg(
        expr("count(*) AS n_calls"), expr("count_if(NOT ok) AS n_errors")
    )
    return counts.selectExpr("*", "n_errors / n_calls AS error_share")


def latency_histogram(
    crawl_log: DataFrame, buckets_ms: Sequence[int] = LATENCY_BUCKETS_MS
) -> DataFrame:
    """Build a cumulative latency histogram per node and operation. Failures are included, except failed parses."""
    timed_condition = "duration_ms IS NOT NULL AND (op IN ('fetch', 'upload', 'download') OR (op = 'parse' AND ok))"
    bucket_entries = [
        f"'{bound}', count_if(duration_ms <= {bound})" for bound in buckets_ms
    ] + ["'+Inf', count(*)"]
    return (
        deduplicate_events(crawl_log, timed_condition, "node", "op", "duration_ms")
        .groupBy("node", "op")
        .agg(
            expr(f"map({', '.join(bucket_entries)}) AS buckets"),
            expr("count(*) AS total_count"),
            expr("sum(duration_ms) AS sum_ms"),
        )
        .selectExpr(
            "node",
            "op",
            "explode(buckets) AS (le, bucket_count)",
            "total_count",
            "sum_ms",
        )
    )


def crawl_funnel(crawl_log: DataFrame) -> DataFrame:
    """Count each host's distinct URLs that passed each stage, and those stored but never parsed."""
    url_stages = (
        crawl_log.where("host IS NOT NULL AND url IS NOT NULL")
        .groupBy("host", "url")
        .agg(
            *(
                expr(f"bool_or(ok AND op = '{op}') AS {stage}")
                for stage, op in _STAGES.items()
            )
        )
    )
    return url_stages.groupBy("host").agg(
        expr("count(*) AS n_seen"),
        *(expr(f"count_if({stage}) AS n_{stage}") for stage in _STAGES),
        expr("count_if(stored AND NOT parsed) AS n_stranded"),
    )
