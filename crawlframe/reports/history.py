"""Archive history reports. `writes` is the archive's write log: `(put_id, store_key, url, saved_at, body)`.

Bodies are compared by SHA-256 to avoid shuffling them when sorting a URL's captures.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros

from crawlframe.functions.times import MICROS_PER_DAY, millis_between
from crawlframe.operators.pages import WRITE_ORDER, body_sha256, with_targets
from crawlframe.operators.skew import ChunkedWindow, RunningAggregate


def last_write_time(writes: DataFrame) -> Column:
    """Return the maximum `saved_at` as a scalar subquery."""
    return writes.agg(F.max("saved_at")).scalar()


def get_snapshot_as_of(writes: DataFrame, as_of: Column | datetime) -> DataFrame:
    """Return each URL's last capture at or before `as_of`, with its body and whether the current body differs."""
    hashed_writes = writes.withColumns(
        {"body_sha256": body_sha256(), "is_past": col("saved_at") <= lit(as_of)}
    )
    versions = hashed_writes.groupBy("url").agg(
        expr(
            "max(struct(saved_at, put_id, body_sha256, body)) FILTER (WHERE is_past) AS past"
        ),
        expr("max(struct(saved_at, put_id, body_sha256)) AS present"),
    )
    return versions.where("past IS NOT NULL").selectExpr(
        "url",
        "past.put_id",
        "past.saved_at",
        "past.body_sha256",
        "past.body_sha256 != present.body_sha256 AS changed_since",
        "past.body",
    )


def build_page_versions(writes: DataFrame) -> DataFrame:
    """Collapse consecutive identical captures of each URL into versions with validity periods (SCD Type 2)."""
    window = _build_digest_window(writes)
    versioned_window = window.with_running(
        before=window.previous("body_sha256"), after=window.following()
    ).with_running(
        version=RunningAggregate("sum", "int(NOT body_sha256 <=> before.body_sha256)")
    )
    versions = versioned_window.rows.groupBy("url", "version", "body_sha256").agg(
        expr("min(saved_at) AS valid_from"),
        expr("if(bool_or(after IS NULL), NULL, max(after.saved_at)) AS valid_to"),
        expr("count(*) AS n_captures"),
    )
    return versions.selectExpr(
        "url",
        "int(version) AS version",
        "valid_from",
        "valid_to",
        "n_captures",
        "body_sha256",
    )


def get_distinct_bodies(writes: DataFrame) -> DataFrame:
    """Return `(body_sha256, body)` for each distinct body ever written to the archive."""
    return writes.select(body_sha256().alias("body_sha256"), "body").dropDuplicates(
        ["body_sha256"]
    )


def recrawl_priority(writes: DataFrame) -> DataFrame:
    """Estimate each page's change rate and the probability that it has changed since its last capture.

    The rate uses the estimator of Cho and Garcia-Molina (2003), which accounts for unobserved changes between
    captures. It requires at least two distinct capture times.
    """
    window = _build_digest_window(writes)
    captures = window.with_running(before=window.previous("body_sha256")).rows
    page_stats = captures.groupBy("url").agg(
        expr("count(*) - 1 AS n_checks"),
        expr("count_if(body_sha256 != before.body_sha256) AS n_changes"),
        expr("unix_micros(min(saved_at)) AS first_us"),
        expr("unix_micros(max(saved_at)) AS last_us"),
    )
    days_between_checks_sql = f"((last_us - first_us) / {MICROS_PER_DAY} / n_checks)"
    change_rate_sql = f"ln((n_checks + 0.5D) / (n_checks - n_changes + 0.5D)) / {days_between_checks_sql}"
    return (
        page_stats.where("last_us > first_us")
        .withColumns(
            {
                "changes_per_day": expr(change_rate_sql),
                "now_us": unix_micros(last_write_time(writes)),
            }
        )
        .selectExpr(
            "url",
            "n_checks",
            "n_changes",
            "changes_per_day",
            f"1 - exp(-changes_per_day * ((now_us - last_us) / {MICROS_PER_DAY})) AS p_stale",
        )
    )


def link_changes(writes: DataFrame) -> DataFrame:
    """Find the link targets `added` or `removed` in each capture relative to the URL's previous capture."""
    window = ChunkedWindow.of(
        with_targets(writes.drop("store_key")), ["url"], WRITE_ORDER
    )
    changes_sql = """concat(
        transform(array_except(targets, before.targets), t -> struct(t AS dst_url, 'added' AS change)),
        transform(array_except(before.targets, targets), t -> struct(t AS dst_url, 'removed' AS change)))"""
    return (
        window.with_running(before=window.previous("targets"))
        .rows.selectExpr(
            "put_id",
            "url AS src_url",
            "saved_at AS changed_at",
            f"inline({changes_sql})",
        )
        .select("put_id", "dst_url", "src_url", "changed_at", "change")
    )


def match_links_to_captures(writes: DataFrame) -> DataFrame:
    """Match each captured link to the target's capture nearest in time (a nearest as-of join).

    A target's links and captures are unioned into one timeline, where each link looks up the previous and next
    capture. This avoids an all-pairs join. Ties are broken by the earlier time, then the greater `put_id`.
    """
    links = with_targets(writes).selectExpr(
        "explode(targets) AS dst_url", "saved_at", "put_id", "true AS is_link"
    )
    captures = writes.selectExpr(
        "url AS dst_url", "saved_at", "put_id", "false AS is_link"
    )
    timeline = ChunkedWindow.of(
        links.union(captures), ["dst_url"], ["saved_at", "is_link", "put_id"]
    ).with_running(
        before=RunningAggregate(
            "max", "if(is_link, NULL, struct(saved_at, put_id AS tie, put_id))"
        ),
        after=RunningAggregate(
            "min",
            "if(is_link, NULL, struct(saved_at, ~put_id AS tie, put_id))",
            backward=True,
        ),
    )
    next_gap_sql = "unix_micros(after.saved_at) - unix_micros(saved_at)"
    prev_gap_sql = "unix_micros(saved_at) - unix_micros(before.saved_at)"
    return (
        timeline.rows.where("is_link")
        .withColumn(
            "nearest",
            expr(
                f"if(before IS NULL OR {next_gap_sql} < {prev_gap_sql}, after, before)"
            ),
        )
        .select(
            "put_id",
            "dst_url",
            col("nearest.put_id").alias("target_put_id"),
            millis_between("saved_at", "nearest.saved_at").alias("skew_ms"),
        )
    )


def _build_digest_window(writes: DataFrame) -> ChunkedWindow:
    digests = writes.select("url", *WRITE_ORDER, body_sha256().alias("body_sha256"))
    return ChunkedWindow.of(digests, ["url"], WRITE_ORDER)
