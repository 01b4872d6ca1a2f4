"""Build crawl events for the `crawl_log` and `queue_events` tables.

Events are written in the same commit as the work they describe, so none is lost or duplicated. Pages are stored,
loaded and parsed in bulk, so the duration of each such event is the job's average time per page. Only writes
to an object store are timed individually.
"""

import math
import time

from pyspark.sql import DataFrame

from crawlframe.operators.addresses import with_host
from crawlframe.operators.outcomes import claim_checks, dead_letters
from crawlframe.sources.scratch import materialize_with_metrics, coalesce_by_size

_NOW = "current_timestamp()"

# Columns that uniquely identify an entry in each queue.
_QUEUE_KEY_COLUMNS = {
    "frontier": "url",
    "parser_queue": "url, store_key, depth, saved_at",
    "dlq": "url, letter_no",
}


def materialize_timed(df: DataFrame, lasting: bool = False) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the average elapsed milliseconds per row."""
    start_time = time.monotonic()
    materialized, metrics = materialize_with_metrics(df, lasting, n_rows="count(*)")
    return coalesce_by_size(materialized), math.ceil(
        1000 * (time.monotonic() - start_time) / max(metrics["n_rows"], 1)
    )


def build_push_events(df: DataFrame, queue: str, ts: str = _NOW) -> DataFrame:
    """Build an enqueue event for each row added to `queue`."""
    return _build_queue_events(df, queue, 1, ts)


def build_pop_events(df: DataFrame, queue: str, ts: str = _NOW) -> DataFrame:
    """Build a dequeue event for each row removed from `queue`."""
    return _build_queue_events(df, queue, -1, ts)


def build_fetch_events(outcomes: DataFrame, page_ms: int) -> dict[str, DataFrame]:
    """Build events, keyed by table name, for moving URLs from the frontier to the parser or dead-letter queue."""
    requested_at = "coalesce(requested_at, finished_at)"
    robots_checked_at = f"{requested_at} - INTERVAL 1 MICROSECOND"
    log_events = _build_log_events(
        outcomes,
        "fetcher",
        _build_event_sql(
            "robots",
            "outcome != 'invalid_url'",
            robots_checked_at,
            "outcome != 'robots_blocked'",
        ),
        _build_event_sql(
            *(
                "fetch",
                "n_attempts > 0",
                requested_at,
                "outcome NOT IN ('fetch_failed', 'nil_body')",
                "coalesce(total_ms, 0)",
            ),
            status_code="status_code",
            error_type="CASE outcome WHEN 'fetch_failed' THEN 'network' WHEN 'nil_body' THEN 'nil body' END",
        ),
        _build_event_sql(
            *(
                "upload",
                "outcome IN ('fetched', 'store_failed')",
                "finished_at + INTERVAL 1 MICROSECOND",
            ),
            ok="outcome = 'fetched'",
            duration_ms="save_ms" if "save_ms" in outcomes.columns else page_ms,
        ),
    )
    queue_events = (
        build_pop_events(outcomes, "frontier", "finished_at")
        .union(build_push_events(claim_checks(outcomes), "parser_queue", "saved_at"))
        .union(build_push_events(dead_letters(outcomes), "dlq", "recorded_at"))
    )
    return {"crawl_log": log_events, "queue_events": queue_events}


def build_parse_events(parsed: DataFrame, page_ms: int) -> dict[str, DataFrame]:
    """Build events, keyed by table name, for dequeuing claim checks and loading and parsing their pages."""
    is_loaded = "targets IS NOT NULL"
    n_links = "if(parse_error IS NULL, size(targets), NULL)"
    loaded_at = f"{_NOW} + INTERVAL {page_ms} MILLISECONDS"
    log_events = _build_log_events(
        parsed if "host" in parsed.columns else with_host(parsed),
        "parser",
        _build_event_sql("download", "true", _NOW, is_loaded, page_ms),
        _build_event_sql(
            "parse",
            is_loaded,
            loaded_at,
            "parse_error IS NULL",
            page_ms,
            n_links=n_links,
        ),
    )
    return {
        "crawl_log": log_events,
        "queue_events": build_pop_events(parsed, "parser_queue"),
    }


def _build_event_sql(
    op: str,
    condition: str,
    ts: str,
    ok: str,
    duration_ms: str | int = "NULL",
    status_code: str = "NULL",
    error_type: str = "NULL",
    n_links: str = "NULL",
) -> str:
    return f"""struct({condition} AS happened, '{op}' AS op, {ts} AS ts, {ok} AS ok,
        bigint({duration_ms}) AS duration_ms, int({status_code}) AS status_code,
        string({error_type}) AS error_type, int({n_links}) AS n_links)"""


def _build_log_events(df: DataFrame, node: str, *event_exprs: str) -> DataFrame:
    events = df.selectExpr(
        "url", "host", "depth", f"inline(array({', '.join(event_exprs)}))"
    ).where("happened")
    return events.selectExpr(
        "*",
        "xxhash64(url, depth, op, ts) AS event_id",
        "ts AS arrived_at",
        f"'{node}' AS node",
    )


def _build_queue_events(df: DataFrame, queue: str, delta: int, ts: str) -> DataFrame:
    return df.selectExpr(
        f"xxhash64({_QUEUE_KEY_COLUMNS[queue]}, '{queue}', {delta}, {ts}) AS event_id",
        f"{ts} AS ts",
        f"'{queue}' AS queue_name",
        f"xxhash64({_QUEUE_KEY_COLUMNS[queue]}) AS entry_id",
        f"{delta} AS delta",
    )
