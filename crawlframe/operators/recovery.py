"""Find work left incomplete by failures and crashes.

Dead letters are rows of `(letter_no, url, depth, reason, recorded_at)`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from crawlframe.functions import urls
from crawlframe.operators.addresses import filter_requestable_urls
from crawlframe.operators.frontier import unseen
from crawlframe.operators.outcomes import (
    BAD_STATUS_REASON,
    NIL_BODY_REASON,
    STORE_FAILED_REASON,
)
from crawlframe.operators.pages import get_latest_writes
from crawlframe.operators.robots import apply_robots

_FAILURE_CAUSE_SQL = rf"""CASE
    WHEN reason RLIKE '\\A{BAD_STATUS_REASON}[0-9]{{3}}\\z' THEN concat('http_', right(reason, 3))
    WHEN reason = '{NIL_BODY_REASON}' THEN 'nil_body'
    WHEN reason = '{STORE_FAILED_REASON}' THEN 'store_failed'
    WHEN reason != '' THEN 'transport'
    ELSE 'unknown' END"""
_IS_TEMPORARY = "cause IN ('transport', 'store_failed', 'nil_body', 'http_429') OR startswith(cause, 'http_5')"


def dead_letter_triage(dead_letters: DataFrame) -> DataFrame:
    """Aggregate dead-letter count, distinct URLs and time range by host and cause. Invalid URLs get an empty host."""
    host = coalesce(urls.host("url"), lit("")).alias("host")
    return dead_letters.groupBy(host, expr(f"{_FAILURE_CAUSE_SQL} AS cause")).agg(
        expr("count(*) AS n_letters"),
        expr("count(DISTINCT url) AS n_urls"),
        expr("min(recorded_at) AS first_at"),
        expr("max(recorded_at) AS last_at"),
    )


def find_replayable_urls(
    dead_letters: DataFrame, frontier: DataFrame, writes: DataFrame
) -> DataFrame:
    """Return URLs whose latest failure looks transient, excluding those already queued or archived since then."""
    latest_failures = dead_letters.groupBy("url").agg(
        expr(
            f"max_by(struct(depth, {_FAILURE_CAUSE_SQL} AS cause, recorded_at), letter_no) AS letter"
        ),
        expr("count(*) AS n_letters"),
    )
    retryable = filter_requestable_urls(
        latest_failures.select("url", "letter.*", "n_letters").where(_IS_TEMPORARY)
    )
    return (
        unseen(retryable, frontier.select("url").distinct())
        .join(
            writes.groupBy("url").agg(F.max("saved_at").alias("saved_at")),
            "url",
            "left",
        )
        .where("saved_at IS NULL OR saved_at <= recorded_at")
        .select("url", "depth", "cause", "n_letters")
    )


def find_unfetched_urls(
    visited: DataFrame,
    frontier: DataFrame,
    writes: DataFrame,
    dead_letters: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """Return `(url, depth)` for visited URLs that robots.txt allows but are not queued, archived or dead-lettered."""
    tracked_urls = (
        frontier.select("url")
        .union(writes.select("url"))
        .union(dead_letters.select("url"))
        .distinct()
    )
    missing_urls = apply_robots(unseen(visited, tracked_urls), policies).where(
        "allowed"
    )
    return missing_urls.selectExpr("url", "coalesce(depth, 0) AS depth")


def find_unparsed_pages(
    visited: DataFrame, writes: DataFrame, claim_checks: DataFrame, crawl_log: DataFrame
) -> DataFrame:
    """Build claim checks for archived pages that have none and have not been parsed since their latest write."""
    pages = get_latest_writes(
        writes, "url", store_key=col("store_key"), saved_at=col("saved_at")
    )
    latest_parses = (
        crawl_log.where("op = 'parse' AND ok")
        .groupBy("url")
        .agg(F.max("ts").alias("parsed_at"))
    )
    return (
        unseen(pages, claim_checks.select("url").distinct())
        .join(latest_parses, "url", "left")
        .where("parsed_at IS NULL OR parsed_at < saved_at")
        .join(visited, "url", "left")
        .selectExpr("url", "store_key", "coalesce(depth, 0) AS depth", "saved_at")
    )
