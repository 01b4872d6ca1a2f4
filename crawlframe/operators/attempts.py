"""Compute retry outcomes and backoff from a table of captured HTTP attempts.

Only status 200 counts as a success. Every failure is retried until the attempt limit is reached.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, struct

from crawlframe.operators.frontier import deduplicate_by_min_depth
from crawlframe.operators.pages import body_sha256
from crawlframe.operators.skew import ChunkedWindow, RunningAggregate

# Retry policy: maximum attempts per URL, and the initial and maximum backoff after a failure.
MAX_ATTEMPTS = 3
FIRST_BACKOFF_MS = 1000
MAX_BACKOFF_MS = 32_000

# Status returned during crawl replay for a URL that was never captured.
UNCAPTURED_STATUS = 404


def get_first_captures(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by `url` and `attempt`, taking `columns` from the capture with the lowest `response_id`."""
    return (
        responses.groupBy("url", "attempt")
        .agg(min_by(struct(*columns), "response_id").alias("capture"))
        .select("url", "attempt", "capture.*")
    )


def settle_attempts(
    responses: DataFrame, keep: Sequence[str] = (), max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each URL's final attempt: the first success within `max_attempts`, otherwise the last failure.

    `n_attempts` and `total_ms` cover all attempts up to and including the final one, which supplies the `keep` columns.
    """
    capture = f"struct({', '.join(['attempt', 'duration_ms', 'response_id', 'status_code', 'error', *keep])})"
    first_captures = (
        f"min_by({capture}, response_id) FILTER (WHERE attempt = {n})"
        for n in range(max_attempts)
    )
    final_attempt = "coalesce(get(filter(tried, t -> t.status_code = 200), 0), element_at(tried, -1))"
    return (
        _filter_within_attempt_limit(responses, max_attempts)
        .groupBy("url")
        .agg(expr(f"array_compact(array({', '.join(first_captures)})) AS tried"))
        .selectExpr("*", f"{final_attempt} AS deciding")
        .selectExpr(
            "url",
            "deciding.*",
            "filter(tried, t -> t.attempt <= deciding.attempt) AS made",
        )
        .selectExpr(
            "url",
            "response_id",
            "status_code <=> 200 AS succeeded",
            "status_code",
            "error",
            "size(made) AS n_attempts",
            "aggregate(made, 0L, (total, t) -> total + t.duration_ms) AS total_ms",
            *keep,
        )
    )


def retry_backoff(responses: DataFrame) -> DataFrame:
    """Compute the exponential backoff after each failure, with and without jitter, and its running total per URL.

    Jitter adds up to 50%. It is derived from a hash, so results are deterministic when a task is recomputed.
    """
    failures = (
        get_first_captures(responses.where("attempt >= 0"), ["status_code"])
        .where("NOT status_code <=> 200")
        .selectExpr(
            "url",
            "attempt",
            f"bigint(least({FIRST_BACKOFF_MS} * pow(2, attempt), {MAX_BACKOFF_MS})) AS base_ms",
        )
        .selectExpr(
            "*", "base_ms + pmod(xxhash64(url, attempt), base_ms DIV 2) AS wait_ms"
        )
    )
    totals = ChunkedWindow.of(failures, ["url"], ["attempt"]).with_running(
        total_base_ms=RunningAggregate("sum", "base_ms"),
        total_wait_ms=RunningAggregate("sum", "wait_ms"),
    )
    return totals.rows.select(
        "url", "attempt", "base_ms", "total_base_ms", "wait_ms", "total_wait_ms"
    )


def fetch_archived(
    frontier: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the captured attempts for each frontier URL, or one synthetic 404 row if it has no captures."""
    hashed_responses = _filter_within_attempt_limit(responses, max_attempts).withColumn(
        "body_sha256", body_sha256()
    )
    captures = get_first_captures(
        hashed_responses, ["status_code", "content_type", "body_sha256", "error"]
    )
    return (
        deduplicate_by_min_depth(frontier)
        .join(captures, "url", "left")
        .selectExpr(
            "url",
            "coalesce(attempt, 0) AS attempt",
            "depth",
            "attempt IS NOT NULL AS captured",
            f"if(attempt IS NULL, {UNCAPTURED_STATUS}, status_code) AS status_code",
            "content_type",
            "body_sha256",
            "error",
        )
    )


def _filter_within_attempt_limit(responses: DataFrame, max_attempts: int) -> DataFrame:
    return responses.where(f"attempt >= 0 AND attempt < {max_attempts}")
